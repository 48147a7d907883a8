"""How likely each open lead is to be won, so that counselors call the best first.

The model learns from the leads that were open some time before the cut-off and from which of them were won until
it. It then scores those open at the cut-off. In both cases a lead is described only by what had happened, and
had been extracted, by then: later events, later versions and the outcome itself stay out.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.columns import ntz_literal
from leadlake.operators.models import fit
from leadlake.session import checkpoint_root
from leadlake.sources.landed import read_table
from leadlake.spec import RUN_TS

WON = "WON"
#: Days before the last status change at which leads are scored, and in which a past lead had to be won.
HORIZON_DAYS = 60

FEATURES = ("age", "quiet", "contacted", "qualified", "owned", "campaign", "activities", "calls", "untouched")


def _days(since, until) -> F.Column:
    return F.timestamp_diff("SECOND", since, until) / 86_400.0


def lead_features(history: DataFrame, opportunities: DataFrame, activities: DataFrame, calls: DataFrame,
                  at: _dt.datetime) -> DataFrame:
    """One row for each lead with status history, but no win, before ``at``: its features, and if it was ``won`` later.

    All inputs are landed rows. A status change counts by its own time, since the history is the
    record of it. Versions, activities and calls count if they had also been extracted by then.
    """
    now = ntz_literal(at)
    changes = history.where("id IS NOT NULL AND opportunity_id IS NOT NULL AND updated_at IS NOT NULL")
    past, reached = F.col("updated_at") < now, lambda status: F.coalesce(F.max(F.when(F.col("updated_at") < now, F.col("status") == status)), F.lit(False))
    leads = changes.groupBy("opportunity_id").agg(
        F.min("updated_at").alias("first"), F.max(F.when(past, F.col("updated_at"))).alias("last"), reached(WON).alias("over"),
        reached("CONTACTED").alias("contacted"), reached("QUALIFIED").alias("qualified"),
        F.coalesce(F.max(F.when(~past, F.col("status") == WON)), F.lit(False)).alias("won")).where((F.col("first") < now) & ~F.col("over"))

    def known(rows: DataFrame, time: str) -> DataFrame:
        return rows.where((F.col(time) < now) & (F.col(RUN_TS) < now) & F.col("opportunity_id").isNotNull())

    version = known(opportunities, "updated_at").groupBy("opportunity_id").agg(F.max(F.struct(
        "updated_at", RUN_TS, F.col("assigned_counselor_id").isNotNull().alias("owned"), F.col("campaign_id").isNotNull().alias("campaign"))).alias("v"))
    leads = leads.join(version.select("opportunity_id", "v.owned", "v.campaign"), "opportunity_id", "left")
    for name, rows, key, time in (("activities", activities, "activity_id", "activity_date"), ("calls", calls, "call_id", "call_datetime")):
        # distinct events first, so that a lead with very many is counted by many tasks
        events = known(rows, time).groupBy("opportunity_id", key).agg(F.max(time).alias("at"))
        leads = leads.join(events.groupBy("opportunity_id").agg(F.count(F.lit(1)).alias(name), F.max("at").alias(f"{name}_at")), "opportunity_id", "left")
    last_touch = F.greatest("last", "activities_at", "calls_at")
    number = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return leads.select("opportunity_id", "won", F.log1p(_days("first", now)).alias("age"), F.log1p(_days("last", now)).alias("quiet"),
                        F.log1p(_days(last_touch, now)).alias("untouched"), *[F.log1p(number(c)).alias(c) for c in ("activities", "calls")],
                        *[number(c).alias(c) for c in ("contacted", "qualified", "owned", "campaign")])


def score_leads(past: DataFrame, leads: DataFrame) -> DataFrame:
    """Each lead's ``score``, its chance of being won as the ``past`` leads suggest.

    Without both won and lost leads in the past there is nothing to learn, and all leads get the share won (0.5 without any).
    """
    share, lost = past.agg(F.avg(F.col("won").cast("double")), F.min(F.col("won").cast("int"))).first()
    if not share or lost:
        return leads.select("opportunity_id", "won", F.lit(0.5 if share is None else share).alias("score"))
    model = fit(Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ]), past.withColumn("label", F.col("won").cast("double")))
    return model.transform(leads).select("opportunity_id", "won", vector_to_array("probability")[1].alias("score"))


def lead_win_model(spark: SparkSession, root: str) -> DataFrame:
    """Every lead open 60 days before the last status change, with its chance of being won and whether it was."""
    tables = [read_table(spark, root, n) for n in ("lead_status_history", "opportunities", "activities", "calls")]
    last = tables[0].where("id IS NOT NULL AND opportunity_id IS NOT NULL").agg(F.max("updated_at")).first()[0]
    if last is None:
        return spark.createDataFrame([], "opportunity_id long, won boolean, score double")
    cutoff = last - _dt.timedelta(days=HORIZON_DAYS)
    learned = [t.where(F.col(time) < ntz_literal(cutoff)) for t, time in zip(tables, ("updated_at", "updated_at", "activity_date", "call_datetime"))]
    checkpoint_root(spark)
    past = lead_features(*learned, cutoff - _dt.timedelta(days=HORIZON_DAYS)).checkpoint()  # read once for each step of the fit
    return score_leads(past, lead_features(*tables, cutoff))
