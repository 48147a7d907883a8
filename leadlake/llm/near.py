"""Join documents whose word shingles have a high Jaccard similarity, and group them.

Texts are never compared across the whole table. Each different shingle set gets keys made of
its smallest hashes under fixed permutations; similar sets share a key (at the
threshold all but 5 in 100 million pairs do, above it more). Documents connected through
keys form blocks of at most :data:`BLOCK`, and each block is searched as a whole
by :func:`leadlake.llm.overlap.links`. A larger set of connected documents is dealt
into such blocks twice, and its most central documents join every block: copies of one source
differ less from it than from each other, so this connects a large group of near copies. Documents
left outside are then searched against all others that may be similar. So most of a group of
any size costs each document a bounded number of comparisons, and no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.llm import overlap
from leadlake.llm.batches import map_texts, with_texts
from leadlake.operators.components import connected_components
from leadlake.session import work_root

#: Keys of a set, and smallest hashes in each.
KEYS, HASHES = 32, 4
#: Documents searched together in one task.
BLOCK = 512
#: Central documents of a large set that join each of its blocks.
CENTRAL = 16

_rng = np.random.default_rng(5)
_ODD = _rng.integers(0, 1 << 31, KEYS * HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
_FLIP = _rng.integers(0, 1 << 32, KEYS * HASHES, np.uint32)
_KEY = _rng.integers(0, 1 << 63, (KEYS, HASHES + 1), np.uint64) | np.uint64(1)


def _keys(shingles: np.ndarray) -> np.ndarray:
    """A number for each group of smallest hashes."""
    least = np.full(len(_ODD), 0xFFFFFFFF, np.uint32)
    short = shingles.astype(np.uint32)
    for i in range(0, len(short), 2048):
        least = np.minimum(least, ((short[None, i:i + 2048] ^ _FLIP[:, None]) * _ODD[:, None]).min(axis=1))
    mixed = (least.reshape(KEYS, HASHES).astype(np.uint64) * _KEY[:, :HASHES]).sum(axis=1) + _KEY[:, HASHES]
    return (mixed ^ (mixed >> np.uint64(29))).view(np.int64)


def _prints(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a digest of the set and its keys (no digest and keys for an empty set)."""
    def start():
        def work(texts):
            sets = [overlap.shingles(t) for t in texts]
            return ([len(s) for s in sets], [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets],
                    [_keys(s) if len(s) else None for s in sets])

        return work

    return map_texts(docs, "n_shingles long, digest binary, keys array<long>", start)


def _connected(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Links (a, b) found in ``blocks``, rows of block, doc_id and the group it is known to be in."""
    rows = (with_texts(docs, blocks).select("block", "doc_id", "known", "text")
            .repartition("block").sortWithinPartitions("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked():
            found = overlap.links(sets, known)
            return pa.RecordBatch.from_pydict({"a": [ids[q] for q, _ in found], "b": [ids[c] for _, c in found]},
                                              pa.schema([("a", pa.int64()), ("b", pa.int64())]))

        block, ids, known, sets = None, [], [], []
        for batch in batches:
            for b, i, k, text in zip(*(c.to_pylist() for c in batch.columns)):
                if b != block:
                    if ids:
                        yield linked()
                    block, ids, known, sets = b, [], [], []
                ids.append(i)
                known.append(k)
                sets.append(overlap.shingles(text or ""))
        if ids:
            yield linked()

    return rows.mapInArrow(search, "a long, b long")


def _chunks(count: Column) -> Column:
    return F.ceil(count / BLOCK).cast("int")


def _chunk(of: Column, *salt: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", *salt), of).cast("int")


def _stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document with its number of shingles and the group of documents it is connected to.

    Returns doc_id, ``n_shingles`` and ``component_id``, the smallest doc_id that links lead to,
    its own included. Documents without words link with nothing. Rows that share a doc_id count
    as one document with the links of all of them; rows without a doc_id are not linked
    and have no component. There is one row for each input row.
    """
    folder = work_root(docs.sparkSession, "near")
    prints = _stored(_prints(docs), f"{folder}/prints")
    usable = prints.where("digest IS NOT NULL AND doc_id IS NOT NULL")
    sets = usable.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = (usable.select("doc_id", "digest").join(sets, "digest").where("doc_id <> first")
              .select(F.col("doc_id").alias("a"), F.col("first").alias("b")))

    # documents that share a key, without copies of the same set
    firsts = usable.join(sets, "digest").where("doc_id = first").select("doc_id", F.explode("keys").alias("key"))
    leaders = (firsts.groupBy("key").agg(F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("members"))
               .where("members > 1"))
    keyed = _stored(firsts.join(leaders, "key").distinct(), f"{folder}/keyed")
    near = connected_components(keyed.select(F.col("doc_id").alias("a"), F.col("leader").alias("b")))
    near = _stored(near, f"{folder}/near")
    sizes = near.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    near = near.join(sizes, "component").withColumnRenamed("node", "doc_id")

    small = near.where(F.col("size") <= BLOCK).select(F.concat_ws("/", F.lit("c"), "component").alias("block"), "doc_id")
    of_each = keyed.groupBy("doc_id").agg(F.collect_list("key").alias("keys"), F.sum("members").alias("shared"),
                                          F.sum(_chunks(2 * F.col("members"))).alias("by_key"))
    large = _stored(near.where(F.col("size") > BLOCK).join(of_each, "doc_id"), f"{folder}/large")
    # two different deals of a large set of documents connect what is alike throughout
    dealt = large.select(F.explode(F.array(*[
        F.concat_ws("/", F.lit(deal), "component", _chunk(_chunks(2 * F.col("size")), F.lit(deal))) for deal in "rs"
    ])).alias("block"), "doc_id")
    blocks = small.union(dealt).union(_central(large)).withColumn("known", F.col("doc_id"))
    links = _stored(_connected(docs, blocks), f"{folder}/links")
    if not large.isEmpty():
        links = links.union(_connected(docs, _unconnected(docs, large, connected_components(links), f"{folder}/outside")))
    found = connected_components(links.union(copies))
    return (prints.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _central(large: DataFrame) -> DataFrame:
    """Each block of the large sets with the documents that share keys with the most others."""
    best = large.groupBy("component", "size", _chunk(F.lit(CENTRAL))).agg(
        F.max(F.struct("shared", "doc_id")).alias("best"))
    numbers = F.sequence(F.lit(0), _chunks(2 * F.col("size")) - 1)
    return best.select(F.explode(F.flatten(F.array(*[
        F.transform(numbers, lambda n, deal=deal: F.concat_ws("/", F.lit(deal), "component", n)) for deal in "rs"
    ]))).alias("block"), "best.doc_id")


def _may_link(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Those of ``known`` that can link with a document of another group.

    A link takes so many common shingles for the sizes of both sets, and at least as many of a document's must
    occur in other groups. Pages that share a template, but too little for a link, end here, however many there are.
    """
    def start():
        return lambda texts: [[overlap.shingles(t).view(np.int64) for t in texts]]

    sets = map_texts(with_texts(docs, known.select("doc_id", "known")), "shingles array<long>", start, keep=("doc_id", "known"))
    shingles = sets.select("doc_id", "known", F.explode("shingles").alias("shingle"))
    spread = shingles.groupBy("shingle").agg(F.min("known").alias("low"), F.max("known").alias("high"))
    counts = shingles.join(spread, "shingle").groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("low") != F.col("high")).alias("elsewhere"))
    known = known.join(counts, "doc_id")
    known = known.join(known.groupBy("component").agg(F.min("n").alias("least")), "component")
    partner = F.greatest("least", F.col("n") * overlap.SIMILARITY / 100)  # the smallest set that can link
    enough = (100 + overlap.SIMILARITY) * F.col("elsewhere") >= overlap.SIMILARITY * (F.col("n") + partner)
    return known.where(enough).drop("n", "elsewhere", "least", "size").join(
        known.where(enough).groupBy("component").agg(F.count(F.lit(1)).alias("size")), "component")


def _unconnected(docs: DataFrame, large: DataFrame, found: DataFrame, path: str) -> DataFrame:
    """Blocks that search the documents outside the largest group against all that may be similar.

    Those are all of the same connected documents or, where that is less work, all with the same key.
    """
    known = large.join(found.withColumnRenamed("node", "doc_id").withColumnRenamed("component", "known"), "doc_id", "left")
    known = known.withColumn("known", F.coalesce("known", "doc_id"))
    known = _stored(_may_link(docs, known), path)
    outside = (known.groupBy("component", "known", "size").agg(F.count(F.lit(1)).alias("alike"))
               .groupBy("component").agg((F.first("size") - F.max("alike")).alias("outside")).where("outside > 0"))
    rows = known.groupBy("component").agg(F.sum("by_key").alias("rows"))
    known = known.drop("by_key").join(outside, "component").join(rows, "component")
    at_once = F.col("size") * _chunks(2 * F.col("size")) <= F.col("rows")  # rows either way, about
    few = known.where(at_once).select(F.col("component").alias("key"), "doc_id", "known", F.lit("f").alias("by"))
    many = known.where(~at_once).select(F.explode("keys").alias("key"), "doc_id", "known", F.lit("k").alias("by"))
    known = few.union(many).withColumn("key", F.concat_ws("/", "by", "key")).drop("by")
    groups = known.groupBy("key", "known").agg(F.count(F.lit(1)).alias("size"))
    top = groups.groupBy("key").agg(F.max(F.struct("size", "known")).alias("top"), F.sum("size").alias("all"))
    split = top.where("all > top.size").select(
        "key", F.col("top.known").alias("main"), _chunks(2 * F.col("top.size")).alias("inner"),
        _chunks(2 * (F.col("all") - F.col("top.size"))).alias("outer"))
    rows = known.join(split, "key").withColumn("inside", F.col("known") == F.col("main"))
    mine = F.when(F.col("inside"), _chunk(F.col("inner"))).otherwise(_chunk(F.col("outer")))
    rows = rows.withColumn("mine", mine)
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    crossed = F.when(F.col("inside"), F.transform(every("outer"), lambda o: F.concat_ws("/", F.lit("x"), "key", "mine", o)))
    crossed = crossed.otherwise(F.concat(
        F.transform(every("inner"), lambda i: F.concat_ws("/", F.lit("x"), "key", i, "mine")),
        F.transform(every("outer"), lambda o: F.concat_ws("/", F.lit("o"), "key", F.least("mine", o), F.greatest("mine", o)))))
    return rows.select(F.explode(crossed).alias("block"), "doc_id", "known")
