"""Silver snapshots of the nine relational tables.

A snapshot holds one current row per key. New landed rows are conformed once
(typed, cleaned, times shifted to local wall time), stamped with lineage and
upserted: the greatest version wins, then the later run. The stored snapshot
keeps ``run_timestamp`` beside the published columns so that later merges
break ties the same way whatever the grouping of runs into merges.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators.conform import conform, stamp
from leadlake.operators.merge import upsert
from leadlake.sources.landed import read_table
from leadlake.spec import ENTITIES, RUN_TS, EntitySpec


def now_utc() -> _dt.datetime:
    """The processing time of a run, taken once on the driver."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def merge_runs(landed: DataFrame, spec: EntitySpec, current: DataFrame | None = None,
               now: _dt.datetime | None = None) -> DataFrame:
    """Stored snapshot after merging ``landed`` rows into ``current`` (None: first run)."""
    changes = stamp(conform(landed, spec), spec, now or now_utc())
    return upsert(current, changes, spec)


def publish(snapshot: DataFrame, spec: EntitySpec) -> DataFrame:
    """The published Silver columns of a stored snapshot."""
    return snapshot.select(*spec.silver_columns())


def stored_columns(spec: EntitySpec) -> list[str]:
    return spec.silver_columns() + [RUN_TS]


def silver_snapshot(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Published Silver rows of table ``name`` over every run landed under ``root``."""
    spec = ENTITIES[name]
    return publish(merge_runs(read_table(spark, root, name), spec), spec)


def silver_users(spark: SparkSession, root: str) -> DataFrame:
    """Current user rows: normalised email, proper-cased name, local times, lineage."""
    return silver_snapshot(spark, root, "users")


def silver_counselors(spark: SparkSession, root: str) -> DataFrame:
    """Current counselor rows with local update time and lineage."""
    return silver_snapshot(spark, root, "counselors")


def silver_opportunities(spark: SparkSession, root: str) -> DataFrame:
    """Current opportunity rows with typed counselor and campaign ids."""
    return silver_snapshot(spark, root, "opportunities")


def silver_lead_status_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per status-history id with local time and lineage."""
    return silver_snapshot(spark, root, "lead_status_history")


def silver_activities(spark: SparkSession, root: str) -> DataFrame:
    """One row per activity; activity type restricted to the four known values."""
    return silver_snapshot(spark, root, "activities")


def silver_calls(spark: SparkSession, root: str) -> DataFrame:
    """One row per call with a typed counselor id and local call time."""
    return silver_snapshot(spark, root, "calls")


def silver_sessions(spark: SparkSession, root: str) -> DataFrame:
    """One row per session with a typed mentor id and local session time."""
    return silver_snapshot(spark, root, "sessions")


def silver_session_attendance(spark: SparkSession, root: str) -> DataFrame:
    """One row per attendance record with local join time."""
    return silver_snapshot(spark, root, "session_attendance")


def silver_refunds(spark: SparkSession, root: str) -> DataFrame:
    """One row per refund, flagged ``YES`` when it repeats an earlier refund of its payment."""
    return silver_snapshot(spark, root, "refunds")


def refund_repeat_summary(spark: SparkSession, root: str) -> DataFrame:
    """Refund count, amount and latest time by repeat flag, over all merged runs."""
    refunds = silver_refunds(spark, root)
    return (refunds.groupBy("payment_id_discrepancy")
                   .agg(F.count(F.lit(1)).alias("refunds"),
                        F.sum("refund_amount").alias("refund_amount"),
                        F.max("refund_datetime").alias("last_refund")))
