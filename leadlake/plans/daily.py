"""The daily chain: extract, merge Silver, snapshot the feeds, rebuild Gold.

Stages run in dependency order. Every table is written as a new committed
snapshot version (atomic replacement), and every finished stage leaves a
marker in the run folder, so a restart with the same folder resumes at the
first unfinished stage without repeating finished ones. A table whose inputs
failed is reported as SKIPPED; the run raises at the end if anything failed.
"""

from __future__ import annotations

import datetime as _dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from leadlake import fs
from leadlake.operators.conform import conform
from leadlake.operators.merge import union_evolving
from leadlake.plans import extract, feeds, gold, refresh
from leadlake.sinks import snapshots
from leadlake.sources.bronze import read_runs
from leadlake.spec import CURSOR_TABLES, ENTITIES, FULL_TABLES, RUN_TS

log = logging.getLogger(__name__)

#: Feeds and how the current snapshot of each is made from its lines.
FEEDS = {"payments": feeds.current_payments, "campaigns": feeds.current_campaigns}

STATUS_DDL = "layer string, table_name string, rows bigint, status string"

#: Gold tables: name -> (inputs, builder over a dict of input DataFrames).
GOLD = {
    "dim_users_scd2": (("silver_users",), lambda t: gold.users_scd2(t["conformed_users"])),
    "dim_counselors_scd2": (("silver_counselors",),
                            lambda t: gold.counselors_scd2(t["conformed_counselors"])),
    "dim_campaigns": (("campaigns_current",), lambda t: gold.campaigns_dim(t["campaigns_current"])),
    "fact_payments": (("payments_current", "silver_refunds"),
                      lambda t: gold.payments_fact(t["payments_current"], t["silver_refunds"])),
    "fact_activities": (("silver_activities", "silver_opportunities", "campaigns_current"),
                        lambda t: gold.activities_fact(t["silver_activities"],
                                                       t["silver_opportunities"],
                                                       t["campaigns_current"])),
    "funnel_velocity": (("silver_lead_status_history",),
                        lambda t: gold.funnel_velocity_df(t["silver_lead_status_history"])),
    "counselor_conversion": (("silver_calls", "payments_current"),
                             lambda t: gold.counselor_conversion_df(t["silver_calls"],
                                                                    t["payments_current"])),
    "payment_failures": (("payments_current",),
                         lambda t: gold.payment_failures_df(t["payments_current"])),
    "net_revenue": (("fact_payments",), lambda t: gold.net_revenue_df(t["fact_payments"])),
    "ltv_by_platform": (("silver_opportunities", "campaigns_current", "fact_payments"),
                        lambda t: gold.ltv_by_platform_df(t["silver_opportunities"],
                                                          t["campaigns_current"],
                                                          t["fact_payments"])),
    "campaign_roi": (("silver_opportunities", "campaigns_current", "fact_payments"),
                     lambda t: gold.campaign_roi_df(t["silver_opportunities"],
                                                    t["campaigns_current"], t["fact_payments"])),
    "churn_signals": (("fact_payments", "silver_refunds", "silver_session_attendance"),
                      lambda t: gold.churn_signals_df(t["fact_payments"], t["silver_refunds"],
                                                      t["silver_session_attendance"])),
}
GOLD_LEVELS = (
    ("dim_users_scd2", "dim_counselors_scd2", "dim_campaigns", "fact_payments", "fact_activities",
     "funnel_velocity", "counselor_conversion", "payment_failures"),
    ("net_revenue", "ltv_by_platform", "campaign_roi", "churn_signals"),
)


class DailyRefreshFailed(RuntimeError):
    pass


class Run:
    """One run folder: stage markers, Bronze, control log, Silver, feeds and Gold."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def done(self, stage: str) -> bool:
        return fs.exists(self.spark, f"{self.root}/_stages/{stage}")

    def mark(self, stage: str, note: str = "") -> None:
        fs.write_marker(self.spark, f"{self.root}/_stages/{stage}", note)


def _commit(spark, root, name, df) -> int:
    snap = snapshots.commit(spark, root, name, df, previous=snapshots.latest(spark, root, name))
    return snapshots.read(spark, snap).count()


def run_daily(spark: SparkSession, root: str, sources: dict[str, DataFrame],
              landed: dict[str, DataFrame], feed_line_frames: dict[str, DataFrame],
              seed_log: DataFrame | None = None, raise_on_failure: bool = True) -> DataFrame:
    """Run (or resume) the daily chain in ``root``; returns one status row per written table.

    ``sources`` are the relational source tables to extract, ``landed`` the
    Bronze rows already landed before this run, ``feed_line_frames`` the
    delivered lines per feed.
    """
    run = Run(spark, root)
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    bronze, silver_root = f"{run.root}/bronze", f"{run.root}/silver"
    feeds_root, gold_root = f"{run.root}/feeds", f"{run.root}/gold"

    # 1. extraction: cursor tables incrementally, the rest whole; a table that fails is
    # tried again by the next run and holds back only what depends on it
    todo = {n: s for n, s in sources.items() if not run.done(f"extract_{n}")}
    cursor = {n: s for n, s in todo.items() if n in CURSOR_TABLES}
    full = {n: s for n, s in todo.items() if n in FULL_TABLES}
    _, errors = extract.extract_cursor_tables_job(spark, cursor, f"{run.root}/control", bronze,
                                                  seed_log=seed_log, run_ts=now)
    errors |= extract.extract_full_tables_job(spark, full, bronze, run_ts=now)[1]
    for name in todo.keys() - errors.keys():
        run.mark(f"extract_{name}")

    def arrived(name: str) -> DataFrame:
        """Rows of a table landed before this run and by it."""
        spec = ENTITIES[name]
        types = {c: ("string" if c in spec.text_ids else t) for c, t in spec.columns}
        types[RUN_TS] = "timestamp_ntz"
        new, base = read_runs(spark, f"{bronze}/{name}", types), landed[name]
        return base if new is None else union_evolving(base, new.select(*base.columns))

    # 2. Silver: everything landed, earlier runs and this run's. Marked done only
    # when every table merged; a rerun merges only what each table still lacks.
    failed = {f"silver_{name}" for name in errors}
    if not run.done("silver"):
        merged_in = {name: arrived(name) for name in ENTITIES if name not in errors}
        status = refresh.run_silver_refresh(spark, merged_in, silver_root, now,
                                            raise_on_failure=False)
        failed |= {f"silver_{r.entity}" for r in status.collect() if r.status != "OK"}
        if not failed:
            run.mark("silver")

    # 3. feed snapshots; a feed that fails holds back only what depends on it
    for entity, current in FEEDS.items():
        name = f"{entity}_current"
        if run.done(f"feed_{entity}"):
            continue
        try:
            _commit(spark, feeds_root, name, current(feed_line_frames[entity]))
            run.mark(f"feed_{entity}")
        except Exception as error:  # the next run tries again
            log.warning("%s failed: %s", name, error)
            failed.add(name)

    def table(name: str) -> DataFrame:
        if name.startswith("silver_"):
            return refresh.read_silver(spark, silver_root, name[len("silver_"):])
        if name.startswith("conformed_"):
            return conform(arrived(name[len("conformed_"):]), ENTITIES[name[len("conformed_"):]])
        if name in ("payments_current", "campaigns_current"):
            return snapshots.read_latest(spark, feeds_root, name)
        return snapshots.read_latest(spark, gold_root, name)

    # 4. Gold, level by level; each table once, skipped when an input failed
    for level, names in enumerate(GOLD_LEVELS):
        stage = f"gold_{level}"
        if run.done(stage):
            continue

        def build(name):
            deps, fn = GOLD[name]
            if any(d in failed for d in deps):
                return name, False
            if snapshots.latest(spark, gold_root, name) is not None and run.done(f"table_{name}"):
                return name, True
            try:
                inputs = {d: table(d) for d in deps}
                for entity in ("users", "counselors"):
                    if f"silver_{entity}" in deps:
                        inputs[f"conformed_{entity}"] = table(f"conformed_{entity}")
                _commit(spark, gold_root, name, fn(inputs))
                run.mark(f"table_{name}")
                return name, True
            except Exception as error:  # reported below, dependants skipped
                log.warning("%s failed: %s", name, error)
                return name, False

        with ThreadPoolExecutor(max_workers=4) as pool:
            results = list(pool.map(build, names))
        level_failed = {n for n, ok in results if not ok}
        failed |= level_failed
        if not level_failed:
            run.mark(stage)

    rows = []
    for name in ENTITIES:
        t = f"silver_{name}"
        df = None if t in failed else refresh.read_silver(spark, silver_root, name)
        rows.append(("silver", t, None if df is None else df.count(), "OK" if df is not None else "SKIPPED"))
    for name in (f"{entity}_current" for entity in FEEDS):
        df = None if name in failed else snapshots.read_latest(spark, feeds_root, name)
        rows.append(("feed", name, None if df is None else df.count(), "OK" if df is not None else "SKIPPED"))
    for name in GOLD:
        df = None if name in failed else snapshots.read_latest(spark, gold_root, name)
        rows.append(("gold", name, None if df is None else df.count(),
                     "OK" if df is not None else "SKIPPED"))
    status = spark.createDataFrame(rows, STATUS_DDL)
    if failed and raise_on_failure:
        raise DailyRefreshFailed("failed or skipped: " + ", ".join(sorted(failed)))
    return status
