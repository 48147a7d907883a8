"""Dimension history: Type 2 versions, those of touched keys after each run, as-of lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.operators.dedup import latest


def observations(df: DataFrame, key: str, version: str, tracked: Sequence[str],
                 run_ts: str = "run_timestamp") -> DataFrame:
    """One observation per ``(key, version)``: the row of the later run.

    Rows lacking the key or the version are not observations. A more complete
    row, then the tracked values in turn, settle rows landed twice in one run.
    """
    obs = df.where(F.col(key).isNotNull() & F.col(version).isNotNull())
    filled = sum(F.col(c).isNotNull().cast("int") for c in tracked)
    return latest(obs, [key, version], [F.col(run_ts).desc_nulls_last(), filled.desc(),
                                        *[F.col(c).desc_nulls_last() for c in tracked]])


#: Observations per key above which a key's history is ordered without a per-key window.
HOT_HISTORY = 1_000_000


def hot_keys(df: DataFrame, key: str, threshold: int) -> DataFrame | None:
    """Keys with more than ``threshold`` rows, or None. There are at most
    rows / threshold of them, so the result is small enough to broadcast."""
    hot = df.groupBy(key).count().where(F.col("count") > threshold).select(key)
    return F.broadcast(hot) if hot.limit(1).count() else None


def _scd2_window(obs: DataFrame, key: str, version: str, tracked: Sequence[str],
                 start: str, end: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(version)
    same = None
    for c in tracked:
        e = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = e if same is None else same & e
    first = F.lag(version).over(w).isNull()
    starts = (obs.select(key, version, *tracked)
                 .withColumn("_new", first | ~same)
                 .where("_new"))
    return (starts.withColumn(end, F.lead(version).over(w))
                  .select(key, *tracked, F.col(version).alias(start), end,
                          F.col(end).isNull().alias("is_active")))


def _scd2_spread(obs: DataFrame, key: str, version: str, tracked: Sequence[str],
                 start: str, end: str) -> DataFrame:
    """The same versions for keys with very long histories, without a per-key window:
    previous and next rows come from range-partitioned sequence numbers and joins."""
    from leadlake.operators.ranking import sequence_within, with_previous

    paired = with_previous(obs.select(key, version, *tracked), [key], [F.col(version).asc()],
                           list(tracked))
    same = None
    for c in tracked:
        e = F.col(c).eqNullSafe(F.col(f"prev_{c}"))
        same = e if same is None else same & e
    starts = paired.where((F.col("_seq") == 1) | ~same).select(key, version, *tracked)
    numbered = sequence_within(starts, [key], [F.col(version).asc()], out="_n")
    nxt = numbered.select(F.col(key).alias("_k"), (F.col("_n") - 1).alias("_m"),
                          F.col(version).alias(end))
    joined = numbered.join(nxt, (F.col(key) == F.col("_k")) & (F.col("_n") == F.col("_m")), "left")
    return joined.select(key, *tracked, F.col(version).alias(start), end,
                         F.col(end).isNull().alias("is_active"))


def scd2(obs: DataFrame, key: str, version: str, tracked: Sequence[str],
         start: str = "effective_start_date", end: str = "effective_end_date",
         hot_threshold: int = HOT_HISTORY) -> DataFrame:
    """Type 2 versions from observations (one row per key and version).

    In version order, an observation opens a new version when any tracked value
    differs from the previous observation's, NULL equal to NULL; the first
    always does. A version ends where the next begins (exclusive); the last is
    open (NULL end) and active. Histories are ordered with a window per key;
    keys with more than ``hot_threshold`` observations are split off and
    ordered with range-partitioned sequence numbers instead, so no single key's
    history has to fit one task.
    """
    hot = hot_keys(obs, key, hot_threshold)
    if hot is None:
        return _scd2_window(obs, key, version, tracked, start, end)
    cold = obs.join(hot, key, "left_anti")
    heavy = obs.join(hot, key, "left_semi")
    return _scd2_window(cold, key, version, tracked, start, end).unionByName(
        _scd2_spread(heavy, key, version, tracked, start, end))


def scd2_after_each(rows: DataFrame, key: str, version: str, tracked: Sequence[str], commit: str,
                    since: int) -> DataFrame:
    """Type 2 versions of the keys that each commit from ``since`` on touches, as they stand after it.

    ``rows`` are landed rows with ``run_timestamp`` and the number of the ``commit`` that brought them; those of
    a touched key must be there from the first commit on, because a late observation between two
    that were taken as one brings both back. Returns the columns of :func:`scd2` and ``commit``.
    """
    rows = rows.where(F.col(key).isNotNull() & F.col(version).isNotNull())
    touched = rows.where(F.col(commit) >= since).select(F.col(key).alias("_key"), F.col(commit).alias("_after")).distinct()
    seen = rows.join(touched, (F.col(key) == F.col("_key")) & (F.col(commit) <= F.col("_after")))
    seen = seen.withColumn("_state", F.struct(key, F.col("_after").alias(commit)))
    found = scd2(observations(seen, "_state", version, tracked), "_state", version, tracked)
    return found.select("_state.*", *[c for c in found.columns if c != "_state"])


def as_of(facts: DataFrame, versions: DataFrame, by: str, at: str, start: str,
          end: str | None, take: Sequence[str], prefer: Sequence = ()) -> DataFrame:
    """For each fact, the version of the same ``by`` value valid at time ``at``.

    A version is valid from ``start`` (inclusive) to ``end`` (exclusive; NULL
    or absent end means open). Among several valid versions the latest start
    wins, then ``prefer``. Facts with no valid version get NULLs. Facts are
    matched with an equi-join on ``by`` plus the interval condition; a ``by``
    value with many facts is split across tasks by adaptive skew handling.
    ``facts`` must carry a unique ``_fact_id`` column.
    """
    v = versions.select(F.col(by).alias("_v_by"), F.col(start).alias("_v_start"),
                        *( [F.col(end).alias("_v_end")] if end else [] ),
                        *[F.col(c).alias(f"_v_{c}") for c in take],
                        *[p.alias(f"_v_pref{i}") for i, p in enumerate(prefer)])
    cond = (F.col(by) == F.col("_v_by")) & (F.col("_v_start") <= F.col(at))
    if end:
        cond = cond & (F.col("_v_end").isNull() | (F.col(at) < F.col("_v_end")))
    joined = facts.join(v, cond, "left")
    order = [F.col("_v_start").desc_nulls_last()] + \
            [F.col(f"_v_pref{i}").desc_nulls_last() for i in range(len(prefer))]
    best = latest(joined, ["_fact_id"], order)
    return best.select(*facts.columns, *[F.col(f"_v_{c}").alias(c) for c in take])


def as_of_interval(facts: DataFrame, versions: DataFrame, by: str, at: str, start: str,
                   end: str, take: Sequence[str], prefer: Sequence[str] = ()) -> DataFrame:
    """For each fact, the version valid at ``at`` (``start <= at < end``, NULL end open):
    latest start first, then greatest ``prefer``. Facts with none get NULLs.

    Fast path: the skew-proof :func:`latest_version_before` takes the latest
    version started at or before the fact. When that version is still valid it
    is the answer (no valid version starts later). Facts whose candidate had
    already ended (possible when a key's versions leave gaps, such as an
    opportunity moving to another user) are resolved exactly by the interval
    join :func:`as_of`, which then only sees those few facts.
    """
    from leadlake.operators.ranking import latest_version_before

    extra = [c for c in (start, end) if c not in take]
    # both branches below read the fast result: materialise it once
    fast = latest_version_before(facts, versions.withColumn("_has", F.lit(True)), by, at, start,
                                 [*take, *extra, "_has"], prefer).checkpoint(eager=True)
    valid = F.col("_has").isNull() | F.col(end).isNull() | (F.col(at) < F.col(end))
    done = fast.where(valid).select(*facts.columns, *take)
    rest = fast.where(~valid).select(*facts.columns).withColumn(
        "_fact_id", F.monotonically_increasing_id())
    exact = as_of(rest, versions, by=by, at=at, start=start, end=end, take=list(take),
                  prefer=[F.col(p) for p in prefer]).drop("_fact_id")
    return done.unionByName(exact)
