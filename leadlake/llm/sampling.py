"""Held-out splits and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its doc_id as text (NULL: fold 0)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0)).cast("int")


def bounded(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` of ``rows`` at random by doc_id, or all if there are fewer; the same ones each time."""
    share = most / max(1, rows.count())
    if share >= 1:
        return rows
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))


def bounded_each(rows: DataFrame, most: int, group: str) -> DataFrame:
    """About ``most`` rows of each value of ``group`` at random by doc_id, or all of a value that has fewer."""
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("group_size"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    return rows.join(F.broadcast(sizes), group).where(draw * F.col("group_size") < most * 1_000_000).drop("group_size")
