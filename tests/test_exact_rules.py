"""Hand-written expectations for parsing rules and for tables with unusual rows."""

import datetime as dt

from leadlake.functions.columns import is_blank, is_json_object, to_id
from leadlake.plans import audit, feeds, gold
from leadlake.plans.churn import roc_auc


def test_one_json_object_in_a_line(spark):
    lines = {'{"a":1}': True, ' {"a":1}\t': True, '{"a":{"b":"}"}}\r': True, "{}": True, '{"a":1} {"b":2}': False, '{"a":1}x}': False,
             '{"a":1}}': False, '{"a":1}]': False, '{"a":1},"after":1,"x":{}': False, '{"a":1},{"b":1}': False, "[1]": False, "3": False,
             '{"a":': False, "  ": False}
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select("line", is_json_object("line"), is_blank("line")).collect()
    assert {r[0]: r[1] for r in rows} == lines and not any(r[2] for r in rows)


def test_ids_end_with_the_text(spark):
    rows = spark.createDataFrame([("582",), ("582.0",), ("582\n",)], "v string").select(to_id("v")).collect()
    assert [r[0] for r in rows] == [582, 582, None]


def test_extra_feed_fields_with_odd_names(spark):
    line = '{"payment_id":1,"Currency":"x","line_no":7,"it\'s":"y","source":"z"}'
    lines = spark.createDataFrame([("payments/f.json", dt.datetime(2025, 1, 1), 1, line)],
                                  "object_key string, arrived_at timestamp_ntz, line_no int, line string")
    row = feeds.payment_files(lines, extras=feeds.extra_fields(lines, "payments")).first()
    assert (row.extra_Currency, row.line_no, row["it's"], row.extra_source, row.source) == ("x", "7", "y", "z", "api_payments")


def test_status_moves_without_opportunity_count_as_one(spark):
    at = dt.datetime(2025, 1, 1)
    rows = [(1, None, "NEW", at), (2, None, "WON", at + dt.timedelta(hours=2)), (3, 5, "NEW", at)]
    history = spark.createDataFrame(rows, "id long, opportunity_id long, status string, updated_at timestamp_ntz")
    assert [tuple(r) for r in gold.stage_transitions_df(history).collect()] == [("NEW", "WON", 1, 2.0)]


def test_near_equal_scores_are_no_ties(spark):
    rows = spark.createDataFrame([(0.5 + 1e-9, 1), (0.5, 0), (0.5, 1), (0.1, 0)], "s double, l int")
    assert roc_auc(rows, "s", "l") == 3.5 / 4 and roc_auc(rows.where("l = 1"), "s", "l") is None


def test_quality_profile_of_an_empty_table(spark, sf001, monkeypatch):
    read = audit.read_table
    monkeypatch.setattr(audit, "read_table", lambda s, r, n: read(s, r, n).limit(0) if n == "refunds" else read(s, r, n))
    rows = audit.data_quality_profile(spark, sf001).where("table_name = 'refunds'").collect()
    assert rows and all(r.rows == 0 and r.null_rate is None and not r.over_threshold for r in rows)
