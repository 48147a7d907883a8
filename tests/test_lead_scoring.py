import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from leadlake.plans.churn import roc_auc
from leadlake.plans.lead_scoring import FEATURES, lead_features, lead_win_model, score_leads

NOW = dt.datetime(2025, 6, 1)


def at(days):
    return NOW + dt.timedelta(days=days)


def test_scores_tell_won_leads_from_others(spark, sf01):
    found = lead_win_model(spark, sf01).persist()
    assert found.where("score IS NULL OR score < 0 OR score > 1").isEmpty()
    assert found.count() == found.select("opportunity_id").distinct().count() > 100
    assert roc_auc(found.withColumn("won", F.col("won").cast("int")), "score", "won") > 0.8
    found.unpersist()


def test_later_events_do_not_count(spark):
    history = [(1, 10, "NEW", at(-9)), (2, 10, "CONTACTED", at(-5)), (3, 10, "WON", at(0)), (4, 20, "NEW", at(-3)), (5, 30, "WON", at(-1)), (6, 40, "NEW", at(1))]
    later = [(7, 20, "QUALIFIED", at(2)), (8, 10, "QUALIFIED", at(3))]
    versions = [(10, "5", None, at(-9), at(-8)), (20, None, "1", at(-3), at(-2))]
    later_versions = [(20, "5", "1", at(1), at(2)), (20, "5", "1", at(-1), at(2))]
    events, later_events = [(1, 10, at(-4), at(-3)), (1, 10, at(-4), at(-2))], [(2, 10, at(1), at(2)), (3, 20, at(-1), at(1))]

    def features(history, versions, events):
        return lead_features(
            spark.createDataFrame(history, "id long, opportunity_id long, status string, updated_at timestamp_ntz"),
            spark.createDataFrame(versions, "opportunity_id long, assigned_counselor_id string, campaign_id string, updated_at timestamp_ntz, run_timestamp timestamp_ntz"),
            spark.createDataFrame(events, "activity_id long, opportunity_id long, activity_date timestamp_ntz, run_timestamp timestamp_ntz"),
            spark.createDataFrame(events, "call_id long, opportunity_id long, call_datetime timestamp_ntz, run_timestamp timestamp_ntz"), NOW).collect()

    known = features(history, versions, events)
    assert {r.opportunity_id: r.won for r in known} == {10: True, 20: False}
    assert sorted(features(history + later, versions + later_versions, events + later_events)) == sorted(known)


def test_without_both_outcomes_all_leads_are_equal(spark):
    past = spark.createDataFrame([(1, False)], "opportunity_id long, won boolean")
    assert score_leads(past, past).first().score == 0.0 and score_leads(past.limit(0), past).first().score == 0.5


def test_leads_are_scored_in_a_session_with_observed_queries(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
    assert seen.get == {"n": 3}
    leads = spark.range(40).select(F.col("id").alias("opportunity_id"), (F.col("id") % 2 == 0).alias("won"),
                                   *[(F.col("id") % 2 + F.col("id") / 100).alias(c) for c in FEATURES])
    scores = {r.won: r.score for r in score_leads(leads, leads).collect()}
    assert scores[False] < 0.5 < scores[True]
