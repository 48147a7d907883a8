"""Spec-driven cleaning of landed rows (the per-table refine step)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.functions.columns import (
    ingest_time, normalize_email, proper_name, restrict_domain, to_id, to_local,
)
from leadlake.spec import RUN_ID, RUN_TS, EntitySpec


def require(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def conform(df: DataFrame, spec: EntitySpec) -> DataFrame:
    """Type, clean and shift newly landed rows of one table, exactly once.

    One ``select``: text ids are parsed, emails normalised, the proper name
    derived, restricted enumerations mapped, and the listed times moved from UTC
    to local wall time. Columns the spec does not know pass through unchanged,
    and rules whose column is absent are skipped. Rows with a NULL key (and,
    where the spec asks, a NULL version) are dropped. Run lineage is kept.
    """
    missing = [c for c in (spec.key, spec.version) if c not in df.columns]
    if missing:
        raise ValueError(f"{spec.name}: required columns missing: {missing}")
    if spec.key in spec.text_ids:
        raise ValueError(f"{spec.name}: the key may not be a text id")
    types = dict(spec.columns)
    out = []
    for c in df.columns:
        col = F.col(c)
        if c in spec.text_ids:
            col = to_id(col)
        elif c in types and c not in (RUN_ID, RUN_TS):
            col = col.cast(types[c])
        if c == spec.email:
            col = normalize_email(col)
        if c in spec.restricted:
            allowed, other = spec.restricted[c]
            col = restrict_domain(col, allowed, other)
        if c in spec.shifted:
            col = to_local(col)
        out.append(col.alias(c))
        if c == spec.proper_name_of:
            out.append(proper_name(F.col(c)).alias("proper_name"))
    keep = require(df, spec.key, *( [spec.version] if spec.require_version else []))
    return keep.select(*out)


def stamp(df: DataFrame, spec: EntitySpec, now) -> DataFrame:
    """Add lineage to newly merged rows: ``batch_id`` = run, ``source``, ingest time."""
    return df.withColumns({
        "batch_id": F.col(RUN_ID),
        "source": F.lit(spec.source),
        "ingested_datetime": ingest_time(now),
    })


def refine(df: DataFrame, spec: EntitySpec, extra=None) -> DataFrame:
    """The per-table cleaning step: :func:`conform`, then an optional user transform.

    ``extra`` is any ``DataFrame -> DataFrame`` function (for instance a
    table-specific rule); tables without one are only conformed.
    """
    out = conform(df, spec)
    return out if extra is None else out.transform(extra)
