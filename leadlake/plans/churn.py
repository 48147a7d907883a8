"""Refund-driven churn risk: features per paying user, a logistic model, a score for everyone.

A paying user has at least one successful payment. Features describe the user's sessions,
activities, calls and payments before a cut-off date; the label looks only at what follows:
refunds from that date on above a tenth of what the user paid. So the model never reads the
outcome that it predicts. Every source is reduced per user before joining. Users are split into
training and held-out sets by a hash of their id (stable across runs); the model is an MLlib
pipeline (assemble, standardise, logistic regression) trained on the cluster on the users
who had paid by the cut-off date, and every paying user is scored. The area under the ROC curve
of the held-out ones is reported with the scores.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators.models import fit
from leadlake.plans import gold, inputs

#: Refunded share of paid amount above which a user counts as churned.
CHURN_RATIO = 0.1
#: Days of refunds that the label looks at.
HORIZON_DAYS = 90
#: Share of users held out for evaluation (by hash of user id).
HOLDOUT_BUCKETS, HOLDOUT_OF = 5, 1

FEATURES = ("payments", "failed_payments", "paid_amount", "calls", "connected_calls",
            "talk_seconds", "sessions_recorded", "sessions_attended", "attendance_rate",
            "activities", "emails_sent")


def cutoff_date(refunds: DataFrame, days: int = HORIZON_DAYS) -> _dt.datetime | None:
    """``days`` before the last refund; None without refunds."""
    last = refunds.agg(F.max("refund_datetime")).first()[0]
    return last and last - _dt.timedelta(days=days)


def churn_features(fact_payments: DataFrame, refunds: DataFrame, calls: DataFrame, attendance: DataFrame,
                   activities: DataFrame, cutoff: _dt.datetime | None) -> DataFrame:
    """One row per paying user: label and features, each source reduced per user first.

    Events from ``cutoff`` on, or without a time, are no features; refunds before it don't count
    for the label. ``known`` tells who had paid by then. Without a cut-off all events are features.
    """
    at = F.lit(cutoff).cast("timestamp_ntz")

    def before(events: DataFrame, time: str) -> DataFrame:
        return events.where(F.col("user_id").isNotNull() & (at.isNull() | (F.col(time) < at)))

    success = F.col("payment_status") == "SUCCESS"
    owned = fact_payments.where(F.col("user_id").isNotNull())
    payers = (owned.groupBy("user_id").agg(F.sum("paid_amount").alias("paid_in_all"), F.max(success).alias("paying"))
              .where("paying").drop("paying"))
    money = (before(fact_payments, "payment_datetime").groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("payments"),
                  F.count_if(F.col("payment_status") == "FAILED").alias("failed_payments"),
                  F.sum("paid_amount").alias("paid_amount"), F.max(success).alias("known")))
    refunded = (refunds.where(F.col("refund_datetime") >= at).groupBy("payment_id")
                .agg(F.sum("refund_amount").alias("amount"))
                .join(owned.select("payment_id", "user_id"), "payment_id")
                .groupBy("user_id").agg(F.sum("amount").alias("refunded")))
    call = (before(calls, "call_datetime").groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_if(F.col("call_outcome") == "CONNECTED").alias("connected_calls"),
                 F.sum(F.coalesce("duration_seconds", F.lit(0))).alias("talk_seconds")))
    att = (before(attendance, "joined_at").groupBy("user_id")
           .agg(F.count("attended_flag").alias("sessions_recorded"),
                F.count_if(F.col("attended_flag")).alias("sessions_attended")))
    act = (before(activities, "activity_date").groupBy("user_id")
           .agg(F.count(F.lit(1)).alias("activities"),
                F.count_if(F.col("activity_type") == "EMAIL_SENT").alias("emails_sent")))
    df = payers
    for part in (money, refunded, call, att, act):
        df = df.join(part, "user_id", "left")
    df = df.withColumn("attendance_rate", F.try_divide("sessions_attended", "sessions_recorded"))
    churned = F.try_divide("refunded", "paid_in_all") > CHURN_RATIO
    return df.select(
        "user_id", F.when(churned, 1.0).otherwise(0.0).alias("label"),
        F.coalesce("known", F.lit(False)).alias("known"),
        (F.abs(F.xxhash64("user_id")) % HOLDOUT_BUCKETS < HOLDOUT_OF).alias("in_holdout"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def train_and_score(features: DataFrame) -> DataFrame:
    """Fit on the training users, score everyone; adds ``risk_score`` and ``holdout_auc``."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    train = features.where(F.col("known") & ~F.col("in_holdout"))
    model = fit(pipeline, train)
    scored = model.transform(features)
    scored = scored.select("user_id", "known", F.col("label").cast("int").alias("churned"), "in_holdout",
                           vector_to_array("probability")[1].alias("risk_score"))
    auc = roc_auc(scored.where(F.col("known") & F.col("in_holdout")), "risk_score", "churned")
    return scored.drop("known").withColumn("holdout_auc", F.lit(auc).cast("double"))


def roc_auc(df: DataFrame, score: str, label: str) -> float | None:
    """Area under the ROC curve: the chance a positive outscores a negative, ties half.

    Scores are compared as they are, sorted on the cluster. None when a class is missing.
    """
    rows = df.select(F.col(score).cast("double").alias("s"), F.col(label).cast("double").alias("l"))
    if rows.agg(F.count_distinct("l")).first()[0] < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="l", numBins=0).evaluate(rows)


def churn_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the refund-churn model and score every paying user."""
    s = lambda n: inputs.silver_table(spark, root, n)
    refunds = s("refunds")
    feats = churn_features(gold.fact_payments(spark, root), refunds, s("calls"),
                           s("session_attendance"), s("activities"), cutoff_date(refunds))
    # the model makes several passes over the features: cut the lineage once
    from leadlake.session import checkpoint_root
    checkpoint_root(spark)
    return train_and_score(feats.checkpoint(eager=True))
