"""Exact deduplication with an extendible-hash index on shared files.

The index holds one entry for each different text. Entries lie in bucket folders chosen by
the leading bits of the text's hash: the directory doubles until no bucket is overfull,
and a bucket that was not overfull before a doubling stays one folder. Writing tasks own
ranges of hash values. Texts whose hashes collide are chained as separate entries,
told apart by comparing their bytes. A lookup goes from a text's hash to its slot in the directory
and on to the slot's bucket, and reads no other buckets. Only DataFrame functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.llm.batches import whole_rows
from leadlake.session import work_root

#: Entries (about 80 bytes each) that a bucket may hold before it is split.
BUCKET_ENTRIES = 200_000

_ID_SPAN = 2 * 10 ** 19  # more than twice any long


def _whole(number: int) -> Column:
    return F.lit(str(number)).cast("decimal(20,0)")


def _normalised(text: Column) -> Column:
    """The text without spaces, tabs, line feeds, vertical tabs, form feeds and returns."""
    out = F.coalesce(text, F.lit(""))
    for white in " \t\n\x0b\x0c\r":
        out = F.replace(out, F.lit(white), F.lit(""))
    return out


def _keyed(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Per row: hash and digest of the normalised text, and its rank for staying (highest stays)."""
    span = _whole(_ID_SPAN)
    length = F.length(F.coalesce("text", F.lit(""))).cast("decimal(10,0)")
    return (docs.select(*keep, _normalised(F.col("text")).alias("body"),
                        (length * span - F.col("doc_id").cast("decimal(20,0)")).alias("rank"))
            .withColumn("key", F.xxhash64("body"))
            .withColumn("text_sha256", F.sha2("body", 256)))


def _directory(entries: DataFrame, capacity: int) -> DataFrame:
    """For each slot of the directory (leading hash bits), its bucket as ``depth-bits``."""
    depth = max(0, math.ceil(math.log2(max(1, entries.count()) / capacity)))
    while True:
        slots = entries.groupBy(_slot(F.col("key"), depth).alias("slot")).count()
        if depth >= 40 or (slots.agg(F.max("count")).first()[0] or 0) <= capacity:
            break
        depth += 1
    choices = []
    for d in range(depth + 1):
        bits = F.floor(F.col("slot") / (1 << (depth - d))).cast("long")
        inside = F.sum("count").over(Window.partitionBy(bits))
        name = F.concat_ws("-", F.lit(str(d)), bits.cast("string"))
        choices.append(name if d == depth else F.when(inside <= capacity, name))
    return slots.select("slot", F.coalesce(*choices).alias("bucket"), F.lit(depth).alias("depth"))


def _slot(key: Column, depth: int) -> Column:
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def build_index(docs: DataFrame, path: str, capacity: int = BUCKET_ENTRIES) -> None:
    """Write the index of the different texts of ``docs`` to the shared folder ``path``.

    Copies are combined before the shuffle, so one text with a large share of the rows is one
    row from each task.
    """
    spark = docs.sparkSession
    (_keyed(docs).groupBy("key", "text_sha256", "body")
     .agg(F.count(F.lit(1)).alias("group_size"), F.max("rank").alias("best"))
     .drop("body").write.parquet(f"{path}/entries"))
    entries = spark.read.parquet(f"{path}/entries")
    _directory(entries, capacity).write.parquet(f"{path}/directory")
    directory = spark.read.parquet(f"{path}/directory")
    depth = directory.agg(F.max("depth")).first()[0] or 0
    (entries.withColumn("slot", _slot(F.col("key"), depth))
     .join(F.broadcast(directory.drop("depth")), "slot").drop("slot")
     .repartitionByRange("key").sortWithinPartitions("bucket", "key")
     .write.partitionBy("bucket").parquet(f"{path}/buckets"))


def buckets_of(docs: DataFrame, path: str) -> list[str]:
    """The buckets of the index at ``path`` that the texts of ``docs`` lead to, by hash and slot."""
    directory = docs.sparkSession.read.parquet(f"{path}/directory")
    depth = directory.agg(F.max("depth")).first()[0] or 0
    slots = docs.select(_slot(F.xxhash64(_normalised(F.col("text"))), depth).alias("slot")).distinct()
    return sorted(r.bucket for r in slots.join(F.broadcast(directory), "slot").select("bucket").distinct().collect())


def look_up(docs: DataFrame, path: str, keep: Sequence[str] = ("doc_id",), indexed: bool = False) -> DataFrame:
    """Each row of ``docs`` with its entry in the index at ``path``.

    Only the buckets that the rows lead to are read. With ``indexed``, ``docs`` are the rows that the
    index was built from, which lead to all buckets, so that needn't be found out. Returns ``keep``, ``keep_id`` (the document that stays), ``group_size``, ``kept`` and
    ``text_sha256``. Rows whose text isn't in the index are left out.
    """
    entries = docs.sparkSession.read.schema(
        "key long, text_sha256 string, group_size long, best decimal(32,0), bucket string").parquet(f"{path}/buckets")
    if not indexed:
        entries = entries.where(F.col("bucket").isin(buckets_of(docs, path)))
    entries = entries.drop("bucket")
    span = _whole(_ID_SPAN)
    length = F.floor((F.col("best") + _whole(_ID_SPAN // 2)) / span)
    stays = (length.cast("decimal(10,0)") * span - F.col("best")).cast("long")
    return (_keyed(docs, keep).drop("body").join(entries, ["key", "text_sha256"])
            .select(*keep, stays.alias("keep_id"), "group_size",
                    F.col("rank").eqNullSafe(F.col("best")).alias("kept"), "text_sha256"))


def exact_duplicates(docs: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Group documents whose texts are equal apart from white space and choose one of each.

    The row with the longest original text stays, then the smallest doc_id. A NULL text counts
    as empty; all empty texts are one group. A row without doc_id stays only in a group in
    which no row has one, and rows that repeat the one that stays, id and all, are
    kept like it. See :func:`look_up` for the columns.
    """
    path = work_root(docs.sparkSession, "exact-index")
    build_index(docs, path, capacity)
    return look_up(docs, path, indexed=True)


def drop_exact_duplicates(docs: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """One row of ``docs`` for each different text, white space aside; see :func:`exact_duplicates`."""
    path = work_root(docs.sparkSession, "exact-index")
    build_index(docs, path, capacity)
    kept = look_up(whole_rows(docs), path, keep=("row",), indexed=True).where("kept")
    return kept.dropDuplicates(["text_sha256"]).select("row.*")
