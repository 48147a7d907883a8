"""Keep-the-latest and first-in-group operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first under ``order`` (give a total order for determinism).

    Plans as a ``row_number`` filter, which Spark turns into a per-partition
    group limit before the shuffle and a final one after it, so repeated keys are
    thinned map-side. NULL keys form one group, as in SQL ``GROUP BY``.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1).drop("_rn"))


def flag_later_in_group(df: DataFrame, group: str, order: Sequence[Column], key: str,
                        out: str, first_value: str = "NO", later_value: str = "YES") -> DataFrame:
    """Mark the first row of each ``group`` (under ``order``) and every later row.

    The group's first row is found with an aggregate (combined map-side), then
    joined back on the group with NULL-safe equality, so a hot group (such as
    all rows with a NULL group value) is never gathered into one task; the join
    itself is split by adaptive skew handling. ``order`` must end with ``key``
    so the first row is unique. Sort specifications are expressed as a struct
    ``min``: NULLs-first ascending columns become ``(is_not_null, value)`` pairs.
    """
    parts = []
    for i, o in enumerate(order):
        parts.append(o.alias(f"_o{i}"))
    firsts = (df.groupBy(F.col(group).alias("_g"))
                .agg(F.min(F.struct(*parts, F.col(key).alias("_k")))["_k"].alias("_first")))
    joined = df.join(firsts, df[group].eqNullSafe(firsts["_g"]), "left")
    return (joined.withColumn(out, F.when(F.col(key) == F.col("_first"), F.lit(first_value))
                                     .otherwise(F.lit(later_value)))
                  .drop("_g", "_first"))


def nulls_first_key(c: str | Column) -> list[Column]:
    """Struct-``min`` key columns that order ``c`` ascending with NULL first."""
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNotNull(), col]
