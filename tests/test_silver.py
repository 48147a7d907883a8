import pytest

from leadlake.plans import reference_sql, silver
from leadlake.spec import ENTITIES
from tests.oracle import assert_same


@pytest.mark.parametrize("name", list(ENTITIES))
def test_silver_matches_reference(spark, sf01, name):
    df = getattr(silver, f"silver_{name}")(spark, sf01)
    assert_same(df, reference_sql(f"silver_{name}"), sf01)


def test_refund_repeat_summary(spark, sf01):
    df = silver.refund_repeat_summary(spark, sf01)
    assert_same(df, reference_sql("refund_repeat_summary"), sf01)
