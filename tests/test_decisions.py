"""Jobs that decide for single accounts, leads and months: reference SQL and brute force."""

import datetime as dt
import os
import random

import pytest

from leadlake.plans import people, reference_sql
from tests.oracle import assert_same

QUERIES = {"same_person_accounts": people.same_person_accounts
           }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference(spark, data_root, name, folder):
    root = os.path.join(data_root, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no tables {folder}")
    assert_same(QUERIES[name](spark, root), reference_sql(name), root)


def test_long_chains_and_a_common_address_join_accounts(spark):
    # addresses made up for the test
    rows = [(i, f"a{j}@x") for i in range(2, 60) for j in (i, i + 1)] + [(i, " Common@X ") for i in range(100, 400)]
    rows += [(400, "common@x"), (500, None), (501, ""), (501, "  "), (502, ""), (None, "a3@x")]
    got = {r.user_id: (r.person_id, r.accounts) for r in people.accounts_by_person(spark.createDataFrame(rows, "user_id long, email string")).collect()}
    assert got == {**{i: (2, 58) for i in range(2, 60)}, **{i: (100, 301) for i in range(100, 401)}, **{i: (i, 1) for i in (500, 501, 502)}}
