"""Catch up with the source tables after the extraction had stopped for a while.

The watermark only finds rows whose time lies after it. Rows that changed before the outage but were
committed late, corrected without a new time, or never landed would be lost for good, so each
source table is also compared with its landed history, and what is missing there lands too.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.columns import ntz_literal
from leadlake.plans.extract import LOG_NAME, advance_log, export_log, read_log
from leadlake.plans.silver import now_utc
from leadlake.sinks import snapshots
from leadlake.sinks.bronze import complete_runs, write_runs
from leadlake.sources.jdbc import LOOKBACK_HOURS
from leadlake.spec import RUN_ID, RUN_TS

FULL, INCREMENTAL = "FULL", "INCREMENTAL"
REPORT = "table_name string, mode string, selected bigint, missed bigint, new_watermark timestamp_ntz"


def last_logged(log: DataFrame, table: str):
    """The log row of the table's latest run, by its flag; None where it was never logged."""
    return (log.where((F.col("table_name") == table) & F.col("is_latest"))
            .orderBy(F.col(RUN_TS).desc(), F.col("last_watermark").desc_nulls_last()).first())


def changes(source: DataFrame, history: DataFrame, key: str, cursor: str, since: _dt.datetime,
            known_until: _dt.datetime) -> DataFrame:
    """Source rows at or after ``since``, and older ones that no run up to ``known_until`` has landed.

    A row has landed when one with its key and ``cursor`` value has, NULL equal to NULL. The column
    ``_selected`` tells the first kind from the second. The source is read once.
    """
    landed = (history.where(F.col(RUN_TS) <= ntz_literal(known_until))
              .select(F.col(key).alias("_key"), F.col(cursor).alias("_at")).distinct())
    rows = source.withColumn("_selected", F.coalesce(F.col(cursor) >= ntz_literal(since), F.lit(False)))
    seen = ~F.col("_selected") & (F.col(key) == F.col("_key")) & F.col(cursor).eqNullSafe(F.col("_at"))
    return rows.join(landed, seen, "left_anti")


def catch_up(spark: SparkSession, sources: dict[str, DataFrame], history: dict[str, DataFrame], keys: dict[str, str],
             control_root: str, bronze_root: str, seed_log: DataFrame | None = None, cursor: str = "updated_at",
             lookback_hours: int = LOOKBACK_HOURS) -> tuple[DataFrame, dict[str, str]]:
    """Land what each source table has gained since its last logged run; returns a report and the errors.

    ``history`` holds the landed rows of each table and ``keys`` the name of its key. A table without a
    ``cursor`` column or a logged run is read whole. Each table's rows land as one run; only then is its new
    watermark logged, at once, so a stop later costs nothing that has landed. The watermark never moves back.
    A table that fails is left out of the report and named in the errors with the reason; the others go on. The log
    itself lands last and has a row of its own in the report.
    """
    started = now_utc()
    log = read_log(spark, control_root, seed_log)
    entries = log.count()
    report, errors = [], {}
    for name, source in sources.items():
        try:
            last = last_logged(log, name) if cursor in source.columns else None
            if last is None:
                rows = source.withColumn("_selected", F.lit(True))
            else:
                since = last["last_watermark"] - _dt.timedelta(hours=lookback_hours)
                rows = changes(source, history[name], keys[name], cursor, since, last[RUN_TS])
            found = _land(rows, f"{bronze_root}/{name}", started, cursor if cursor in source.columns else None)
            highest = found["highest"] and _dt.datetime.fromisoformat(found["highest"])
            watermark = max((w for w in (highest, last and last["last_watermark"]) if w), default=None)
            if found["selected"] and watermark:
                before = snapshots.latest(spark, control_root, LOG_NAME)
                added = advance_log(read_log(spark, control_root, seed_log), [(name, watermark, found["run_id"], started)])
                snapshots.commit(spark, control_root, LOG_NAME, added, previous=before)
                entries += 1
            report.append((name, FULL if last is None else INCREMENTAL, found["selected"], found["missed"], watermark))
        except Exception as problem:  # the other tables must not wait for this one; the caller gets its name
            errors[name] = str(problem).splitlines()[0][:200]
    export_log(read_log(spark, control_root, seed_log), bronze_root, started)
    report.append((LOG_NAME, FULL, entries, 0, None))
    return spark.createDataFrame(report, REPORT), errors


def _land(rows: DataFrame, path: str, at: _dt.datetime, cursor: str | None) -> dict:
    """Write ``rows`` as one run and count them on the way; without rows there is no run."""
    written, run = Observation(), str(uuid.uuid4())
    highest = F.max(F.when(F.col("_selected"), F.col(cursor))).cast("string") if cursor else F.lit(None).cast("string")
    counted = rows.withColumns({RUN_ID: F.lit(run), RUN_TS: ntz_literal(at)}).observe(
        written, F.count_if("_selected").alias("selected"), F.count_if(~F.col("_selected")).alias("missed"),
        highest.alias("highest"))
    write_runs(counted.drop("_selected"), path, gather=False)
    found = written.get
    if found["selected"] or found["missed"]:
        complete_runs(rows.sparkSession, path, [(run, at)])
    return {**found, "run_id": run}
