import os

import pytest

from leadlake.plans import erasure, reference_sql
from leadlake.sources.landed import read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no tables {folder}")
    assert_same(erasure.erase_user(spark, root), reference_sql("erase_user"), root)
