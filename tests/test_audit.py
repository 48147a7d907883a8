import pytest

from leadlake.plans import audit, reference_sql
from tests.oracle import assert_same

QUERIES = ["table_row_counts", "high_watermark", "run_metrics", "duplicate_rows_report",
           "late_arrivals_report", "watermark_current", "watermark_monotone",
           "data_quality_profile", "referential_integrity"]


@pytest.mark.parametrize("name", QUERIES)
def test_audit_matches_reference(spark, sf01, name):
    assert_same(getattr(audit, name)(spark, sf01), reference_sql(name), sf01)


def test_missing_table_is_reported(spark, sf01):
    rows = {r.table_name: r for r in audit.table_row_counts(
        spark, sf01, tables=("users", "no_such_table")).collect()}
    assert rows["no_such_table"].status == "MISSING" and rows["no_such_table"].row_count is None
    assert rows["users"].status == "OK" and rows["users"].row_count > 0
