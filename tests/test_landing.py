import datetime as dt

from leadlake.plans import landing, reference_sql
from tests.oracle import assert_same


def test_bronze_csv_roundtrip_matches_reference(spark, sf01):
    assert_same(landing.bronze_csv_roundtrip(spark, sf01), reference_sql("bronze_csv_roundtrip"), sf01)


def test_feed_land_hourly_matches_reference(spark, sf01):
    assert_same(landing.feed_land_hourly(spark, sf01), reference_sql("feed_land_hourly"), sf01)


def test_run_feeds_fetches_and_delivers(spark, scratch):
    import json
    import os

    # made-up endpoint bodies for the test, served as file:// URLs
    urls = []
    for i, n in enumerate((3, 700)):
        path = os.path.join(scratch, f"body{i}.json")
        with open(path, "w") as fh:
            json.dump([{"payment_id": k if k % 100 else None, "amount": 5} for k in range(n)], fh)
        urls.append("file://" + path)

    def send(entity, lines):
        return sum(1 for ln in lines if json.loads(ln)["payment_id"] is None)

    res = landing.run_feeds(spark, {"payments": urls}, send).collect()
    assert all(r.records <= 500 for r in res)
    assert sum(r.records for r in res) == 703
    assert sum(r.failed for r in res) == 1 + 7
