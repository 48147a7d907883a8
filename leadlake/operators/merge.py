"""Union and upsert of Silver snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.operators.dedup import flag_later_in_group, latest, nulls_first_key
from leadlake.spec import RUN_ID, RUN_TS, EntitySpec


def union_evolving(*dfs: DataFrame) -> DataFrame:
    """Union all by column name; a column missing on one side becomes NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def version_order(spec: EntitySpec):
    """Total order of versions of one key, newest first.

    Greatest version, NULL last; then the later run; then the more complete
    row (a copy landed twice in one run with values lost loses to the full
    copy); then the row's content column by column, so that any grouping of
    runs into merges, and any engine, picks the same winner.
    """
    filled = sum(F.col(c).isNotNull().cast("int") for c in spec.column_names)
    content = [F.col(c).desc_nulls_last() for c in spec.column_names]
    return [F.col(spec.version).desc_nulls_last(), F.col(RUN_TS).desc_nulls_last(),
            filled.desc(), *content, F.col(RUN_ID).desc_nulls_last()]


def flag_repeats(df: DataFrame, spec: EntitySpec) -> DataFrame:
    """Mark each group's earliest row ``NO`` and every later one ``YES``.

    Refunds: grouped by payment (all NULL payments form one group), ordered by
    refund time with NULL first, then by refund id.
    """
    out = "payment_id_discrepancy"
    base = df.drop(out) if out in df.columns else df
    order = [F.struct(*nulls_first_key(spec.version)), F.col(spec.key)]
    return flag_later_in_group(base, spec.repeat_group, order, spec.key, out)


#: Most distinct changed keys broadcast to split a snapshot into touched and untouched rows. Tables are merged
#: side by side, so the driver may hold the keys of all of them at once.
MAX_BROADCAST_KEYS = 200_000


def upsert_latest(current: DataFrame | None, changes: DataFrame, key: str, order,
                  max_broadcast_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Latest row per ``key`` over ``current`` and ``changes``.

    When the changes touch few keys (checked against ``max_broadcast_keys``),
    their keys are broadcast: untouched snapshot rows pass straight through
    without a shuffle and only touched keys are ranked. Otherwise the whole
    union is ranked in one shuffle.
    """
    if current is None:
        return latest(changes, [key], order)
    keys = changes.select(key).distinct()
    if keys.count() > max_broadcast_keys:
        return latest(union_evolving(current, changes), [key], order)
    keys = F.broadcast(keys)
    touched = current.join(keys, key, "left_semi")
    untouched = current.join(keys, key, "left_anti")
    return union_evolving(untouched, latest(union_evolving(touched, changes), [key], order))


def upsert(current: DataFrame | None, changes: DataFrame, spec: EntitySpec,
           max_broadcast_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Fold conformed, stamped ``changes`` into the ``current`` snapshot.

    Latest version per key wins (see :func:`upsert_latest`); inserts and
    updates only, never deletes. Repeat flags, where the spec has them, are
    recomputed over the whole result because a late row can change an older
    row's flag.
    """
    snap = upsert_latest(current, changes, spec.key, version_order(spec), max_broadcast_keys)
    if spec.repeat_group:
        snap = flag_repeats(snap, spec)
    return snap
