"""Audits of the landed tables, the watermark log and the cleaned layers.

Row counts, per-run extraction metrics, repeated and late rows, column
profiles against the known domains, referential integrity, and the extraction
watermarks. Per-table results are unions of one aggregate per table, so each
table is scanned once per audit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.functions.columns import ntz_literal
from leadlake.plans import inputs
from leadlake.sources.landed import read_table, table_exists
from leadlake.spec import ENTITIES, RUN_ID, RUN_TS

#: Tables counted by default: nine landed relational tables, two feeds, the watermark log.
SOURCE_TABLES = (*ENTITIES, "payment_feed", "campaign_feed", "etl_control")

#: NULL-rate threshold above which a column is flagged.
NULL_THRESHOLD = 0.3


def _union(dfs) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def table_row_counts(spark: SparkSession, root: str, tables=SOURCE_TABLES) -> DataFrame:
    """Rows per listed table; a missing table is reported as MISSING, the rest still counted."""
    parts = []
    for name in tables:
        if table_exists(spark, root, name):
            parts.append(read_table(spark, root, name).agg(
                F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                F.lit("OK").alias("status")))
        else:
            parts.append(spark.createDataFrame(
                [(name, None, "MISSING")], "table_name string, row_count bigint, status string"))
    return _union(parts)


def high_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Each landed table's cursor column and its greatest value (source time)."""
    parts = []
    for name in ENTITIES:
        df = read_table(spark, root, name)
        cursor = next((c for c in ("updated_at", "created_at") if c in df.columns), None)
        hw = F.max(cursor) if cursor else F.lit(None).cast("timestamp_ntz")
        parts.append(df.agg(F.lit(name).alias("table_name"),
                            F.lit(cursor).cast("string").alias("cursor_column"),
                            hw.alias("high_watermark"), F.count(F.lit(1)).alias("rows")))
    return _union(parts)


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per table and run: rows landed, distinct non-NULL keys, and NULL-key rows."""
    parts = []
    for name, spec in ENTITIES.items():
        df = read_table(spark, root, name)
        parts.append(df.groupBy(RUN_ID).agg(
            F.max(RUN_TS).alias("run_timestamp"), F.count(F.lit(1)).alias("rows_extracted"),
            F.count_distinct(spec.key).alias("rows_after_dedup"),
            F.count_if(F.col(spec.key).isNull()).alias("null_keys"))
            .select(F.lit(name).alias("table_name"), F.col(RUN_ID).alias("run_id"),
                    "run_timestamp", "rows_extracted", "rows_after_dedup", "null_keys"))
    return _union(parts)


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows, keys landed in several runs, and rows without a key, per table."""
    parts = []
    for name, spec in ENTITIES.items():
        df = read_table(spark, root, name)
        distinct_rows = df.distinct().agg(F.count(F.lit(1))).scalar()
        multi_run = (df.where(F.col(spec.key).isNotNull()).groupBy(spec.key)
                     .agg(F.count_distinct(RUN_ID).alias("_runs"))
                     .where(F.col("_runs") > 1).agg(F.count(F.lit(1))).scalar())
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"),
                            F.count_if(F.col(spec.key).isNull()).alias("null_key_rows"))
                     .select(F.lit(name).alias("table_name"), "rows",
                             distinct_rows.alias("distinct_rows"),
                             (F.col("rows") - distinct_rows).alias("repeated_rows"),
                             multi_run.alias("keys_in_several_runs"), "null_key_rows"))
    return _union(parts)


def next_run_after(runs: DataFrame) -> DataFrame:
    """Per calendar day ``d`` (from the first to the last run day): the sorted run
    times on that day and the first run time after it.

    One row per day: the table grows with the calendar span, not with the data,
    so it is broadcast to the rows that look up their next run.
    """
    days = (runs.groupBy(F.to_date("_rt").alias("d"))
            .agg(F.sort_array(F.collect_list("_rt")).alias("rts")))
    span = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    # one row per calendar day: a small, bounded table, so a global ordering is cheap
    later = Window.orderBy(F.col("d").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (calendar.join(days, "d", "left")
            .withColumn("next_day_run", F.last(F.col("rts")[0], ignorenulls=True).over(later)))


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    """Row versions that landed in a later run than the first run that could carry them.

    A version is late when a run started strictly between its version time and
    the run that landed it, and no earlier landing of the same key and version
    exists: that is, when the first run after the version time started before
    the landing run. The first run after a time comes from an equi-join on the
    calendar day with :func:`next_run_after`.
    """
    tables = {n: read_table(spark, root, n) for n in ENTITIES}
    runs = _union([t.select(F.col(RUN_TS).alias("_rt")) for t in tables.values()]).distinct()
    # one row per calendar day: materialised once, then broadcast to every table
    lookup = next_run_after(runs).checkpoint(eager=True)
    bounds = lookup.agg(F.min(F.col("rts")[0]).alias("first_run"), F.max("d").alias("last_day")).first()
    parts = []
    for name, spec in ENTITIES.items():
        df = tables[name]
        # counted by landing first, so rows without a key or version never meet in one task
        landings = (df.select(F.col(spec.key).alias("_k"), F.col(spec.version).alias("_v"), F.col(RUN_TS).alias("_t"))
                    .groupBy("_k", "_v", "_t").agg(F.count(F.lit(1)).alias("_n")))
        first = F.min(F.when(F.col("_t").isNotNull(), F.struct("_t", "_n")))
        rows = (landings.groupBy("_k", "_v").agg(first.alias("_first"), F.sum("_n").alias("_rows"))
                .select("_k", "_v", "_rows", F.col("_first._t").alias("_landed"), F.col("_first._n").alias("_n")))
        found = rows.join(F.broadcast(lookup), F.to_date("_v") == F.col("d"), "left")
        same_day = F.try_element_at(F.filter("rts", lambda x: x > F.col("_v")), F.lit(1))
        nxt = (F.when(F.col("d").isNotNull(), F.coalesce(same_day, F.col("next_day_run")))
               .when(F.to_date("_v") > F.lit(bounds["last_day"]), F.lit(None))
               .otherwise(ntz_literal(bounds["first_run"])))
        late = F.col("_k").isNotNull() & F.col("_v").isNotNull() & (nxt < F.col("_landed"))
        hours = F.timestamp_diff("MICROSECOND", F.col("_v"), F.col("_landed")) / F.lit(3_600_000_000.0)
        parts.append(found.agg(F.lit(name).alias("table_name"), F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
                               F.coalesce(F.sum(F.when(late, F.col("_n"))), F.lit(0)).alias("late_rows"),
                               F.max(F.when(late, hours)).alias("max_late_hours")))
    return _union(parts)


def watermark_current(spark: SparkSession, root: str) -> DataFrame:
    """Each table's current extraction watermark: its flagged log row of latest run."""
    log = read_table(spark, root, "etl_control")
    cur = F.max(F.when(F.col("is_latest"), F.struct(
        F.col(RUN_TS).alias("t"), F.col("last_watermark").alias("w"), F.col(RUN_ID).alias("r"))))
    return (log.groupBy("table_name").agg(cur.alias("_c"), F.count(F.lit(1)).alias("log_rows"))
               .select("table_name", F.col("_c.w").alias("last_watermark"),
                       F.col("_c.r").alias("run_id"), "log_rows"))


def watermark_monotone(spark: SparkSession, root: str) -> DataFrame:
    """Each logged watermark with the never-decreasing effective watermark and a regression flag.

    The log holds one row per table per run, so a window per table is small.
    """
    log = read_table(spark, root, "etl_control")
    w = Window.partitionBy("table_name").orderBy(RUN_TS, RUN_ID)
    eff = F.max("last_watermark").over(w.rowsBetween(Window.unboundedPreceding, 0))
    out = log.withColumn("effective_watermark", eff)
    prev = F.lag("effective_watermark").over(w)
    return out.select("table_name", "run_id", "run_timestamp", "last_watermark",
                      "effective_watermark",
                      F.coalesce(F.col("last_watermark") < prev, F.lit(False)).alias("regressed"))


def data_quality_profile(spark: SparkSession, root: str, threshold: float = NULL_THRESHOLD) -> DataFrame:
    """Per column of each landed table: NULL rate against a threshold, out-of-domain values,
    and, for the key, the number of values on more than one row.

    One aggregate per table computes every column's counts in a single scan;
    ``unpivot`` turns it into one row per column.
    """
    parts = []
    for name, spec in ENTITIES.items():
        df = read_table(spark, root, name)
        key = df.columns[0]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in df.columns:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
            dom = spec.domains.get(c)
            ood = (F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(list(dom))) if dom
                   else F.lit(None).cast("bigint"))
            aggs.append(ood.alias(f"d__{c}"))
        repeated = (df.where(F.col(key).isNotNull()).groupBy(key).count()
                      .where(F.col("count") > 1).agg(F.count(F.lit(1))).scalar())
        stats = df.agg(*aggs).withColumn("_rep", repeated)
        rows = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("nulls"),
                     F.col(f"d__{c}").alias("out_of_domain"),
                     (F.col("_rep") if c == key else F.lit(None).cast("bigint")).alias("repeated_keys"))
            for c in df.columns]))
        parts.append(stats.select(F.col("_rows").alias("rows"), rows.alias("r")).select(
            F.lit(name).alias("table_name"), "r.column_name", "rows", "r.nulls",
            F.try_divide("r.nulls", "rows").alias("null_rate"),
            (F.col("r.nulls") > threshold * F.col("rows")).alias("over_threshold"),
            "r.out_of_domain", "r.repeated_keys"))
    return _union(parts)


def _orphans(check: str, child: DataFrame, child_key: str, parent: DataFrame,
             parent_key: str) -> DataFrame:
    keys = parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("_pk")).distinct()
    rows = child.where(F.col(child_key).isNotNull()).select(F.col(child_key).alias("_ck"))
    return (rows.join(keys, F.col("_ck") == F.col("_pk"), "left")
                .agg(F.lit(check).alias("check_name"), F.count(F.lit(1)).alias("child_rows"),
                     F.count_if(F.col("_pk").isNull()).alias("orphan_rows")))


def referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Orphaned foreign keys between the cleaned tables, and activities dated before
    their user was created."""
    s = lambda n: inputs.silver_table(spark, root, n)
    users, opps, sessions = s("users"), s("opportunities"), s("sessions")
    acts, calls, att, refunds = s("activities"), s("calls"), s("session_attendance"), s("refunds")
    pays, counselors = inputs.payments(spark, root), s("counselors")
    checks = [
        _orphans("opportunities.user_id", opps, "user_id", users, "user_id"),
        _orphans("activities.opportunity_id", acts, "opportunity_id", opps, "opportunity_id"),
        _orphans("calls.opportunity_id", calls, "opportunity_id", opps, "opportunity_id"),
        _orphans("calls.user_id", calls, "user_id", users, "user_id"),
        _orphans("session_attendance.session_id", att, "session_id", sessions, "session_id"),
        _orphans("session_attendance.user_id", att, "user_id", users, "user_id"),
        _orphans("refunds.payment_id", refunds, "payment_id", pays, "payment_id"),
        _orphans("opportunities.assigned_counselor_id", opps, "assigned_counselor_id",
                 counselors, "counselor_id"),
        _orphans("payments.user_id", pays, "user_id", users, "user_id"),
    ]
    created = users.select("user_id", "created_at")
    early = (acts.select("user_id", "activity_date").join(created, "user_id")
             .agg(F.lit("activities_before_user_created").alias("check_name"),
                  F.count(F.lit(1)).alias("child_rows"),
                  F.count_if(F.col("activity_date") < F.col("created_at")).alias("orphan_rows")))
    return _union(checks + [early])
