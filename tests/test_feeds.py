import pathlib
from datetime import datetime

import pytest

from leadlake.plans import feeds
from tests.oracle import assert_same

QUERIES = ["payments_current", "campaigns_current", "feed_payments_to_silver",
           "feed_campaigns_to_silver", "feed_quarantine", "feed_schema_drift",
           "delivery_totals"]


def test_per_file_outputs_are_replaced_on_rerun(spark, sf001, scratch):
    for entity in ("payments", "campaigns"):
        lines = feeds.feed_lines(spark, sf001, entity)
        for _ in range(2):
            feeds.write_feed_files(lines, entity, f"{scratch}/silver", f"{scratch}/errors")
        back = spark.read.parquet(f"{scratch}/silver").where(f"entity = '{entity}'")
        files = feeds.payment_files(lines) if entity == "payments" else feeds.campaign_files(lines)
        assert back.count() == files.count()
    bad = spark.read.parquet(f"{scratch}/errors")
    assert bad.count() == feeds.feed_quarantine(spark, sf001).count()
    assert {r.error_type for r in bad.collect()} <= {"MALFORMED_JSON"}


def test_tasks_write_each_output_at_its_place(spark, scratch):
    """No output is moved afterwards, one by one; Spark reads the folders back as columns."""
    hour = "year=2025/month=01/day=02/hour=03"
    names = ["a.json", "50% [b]=c:ü 1.json"]
    lines = spark.createDataFrame([(f"payments/{hour}/{n}", datetime(2025, 1, 2), i, line) for n in names for i, line in
                                   enumerate(['{"payment_id": 1, "new": "x"}', '{"payment_id": 2}', "cut off"], 1)],
                                  "object_key string, arrived_at timestamp_ntz, line_no int, line string")
    for _ in range(2):
        feeds.write_feed_files(lines, "payments", f"{scratch}/silver", f"{scratch}/errors")
    assert pathlib.Path(scratch, "silver/entity=payments", hour, "batch_id=a.json/rows.parquet").is_file()
    back = spark.read.parquet(f"{scratch}/silver")
    assert {(r.batch_id, r.payment_id): r.new for r in back.collect()} == {(n, i): "x" if i == 1 else None for n in names for i in (1, 2)}
    assert back.count() == 4
    bad = spark.read.parquet(f"{scratch}/errors")
    assert sorted((r.batch_id, r.line_no, r.line) for r in bad.collect()) == sorted((n, 3, "cut off") for n in names)
