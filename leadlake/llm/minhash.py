"""Group near copies by word pairs: signatures of one shifted permutation, then exact comparison.

Each set of word pairs is put in order by a first permutation. A second one, shifted around its circle by one
step after another, then gives every coordinate of the signature: the smallest number that it
assigns to a member. Sets that agree in a band of coordinates are candidates; of sets exactly at the
threshold, about 1 pair in 10 million agrees in none. Candidates are compared whole: each band's
documents gather around the one that shares most bands, in blocks of bounded size. Where such a gathering
takes several blocks, what they left apart is searched again, but only documents of which enough
word pairs occur outside their own group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.llm.batches import map_texts, with_texts
from leadlake.operators.components import connected_components
from leadlake.session import work_root

#: Two sets link when 100 * intersection >= SIMILARITY * union.
SIMILARITY = 80
#: Bands of a signature, and coordinates in each.
BANDS, ROWS = 40, 5
#: Documents compared with each other in one block, and the word pairs that they may hold in all, about.
BLOCK, BLOCK_PAIRS = 256, 4_000_000

_SHIFTS = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]
_BAND = np.random.default_rng(13).integers(0, 1 << 63, (BANDS, ROWS + 1), np.uint64) | np.uint64(1)


def word_pairs(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct pairs of neighbouring words.

    Words lie between ASCII white space, A-Z in lower case. A single word counts as a pair.
    """
    words = text.encode().lower().split()
    if len(words) < 2:
        return np.array([xxhash.xxh3_64_intdigest(w, 1) for w in words], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def _permuted(numbers: np.ndarray, first: int, second: int) -> np.ndarray:
    """Numbers below 2^32 in another order: each step can be undone, so no two become equal."""
    numbers = (numbers ^ (numbers >> np.uint32(16))) * np.uint32(first)
    numbers ^= numbers >> np.uint32(15)
    numbers *= np.uint32(second)
    return numbers


def signature(pairs: np.ndarray) -> np.ndarray:
    """The smallest number of a set under each shift of the second permutation."""
    least = np.full(len(_SHIFTS), 0xFFFFFFFF, np.uint32)
    placed = _permuted(pairs.astype(np.uint32), 0x85EBCA6B, 0xC2B2AE35)
    for i in range(0, len(placed), 512):
        least = np.minimum(least, _permuted(placed[i:i + 512] + _SHIFTS, 0x7FEB352D, 0x846CA68B).min(axis=1))
    return least


def _keys(pairs: np.ndarray) -> np.ndarray:
    """A number for each band of the signature."""
    mixed = (signature(pairs).reshape(BANDS, ROWS) * _BAND[:, :ROWS]).sum(axis=1) + _BAND[:, ROWS]
    return (mixed ^ (mixed >> np.uint64(29))).view(np.int64)


def _prints(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a digest of the set and its keys (no digest and keys for an empty set)."""
    def start():
        def work(texts):
            sets = [word_pairs(t) for t in texts]
            return ([len(s) for s in sets], [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets],
                    [_keys(s) if len(s) else None for s in sets])

        return work

    return map_texts(docs, "n_shingles long, digest binary, keys array<long>", start)


def groups(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the place of the first one that links lead to."""
    sizes = np.array([len(s) for s in sets])
    members, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(holders > 1, np.cumsum(holders > 1) - 1, -1)[column]  # only shared pairs matter
    row = np.repeat(np.arange(len(sets)), sizes)[column >= 0]
    column = column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, int(column.max(initial=-1)) + 1, 8192):
        part = slice(*np.searchsorted(column, [low, low + 8192]))
        held = np.zeros((len(sets), 8192), np.float32)
        held[row[part], column[part] - low] = 1
        both += held @ held.T
    linked = 100 * both >= SIMILARITY * (sizes[:, None] + sizes - both)
    np.fill_diagonal(linked, True)
    label, before = np.arange(len(sets)), None
    while before is None or (label != before).any():
        before, label = label, np.where(linked, label, len(sets)).min(axis=1)
    return label


def _links(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Edges (a, b) that connect what is similar within each block; ``blocks`` has block and doc_id."""
    rows = (with_texts(docs, blocks).select("block", "doc_id", "text")
            .repartition("block").sortWithinPartitions("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked():
            first = groups(sets)
            apart = np.flatnonzero(first != np.arange(len(sets)))
            return pa.RecordBatch.from_pydict({"a": [ids[i] for i in apart], "b": [ids[i] for i in first[apart]]},
                                              pa.schema([("a", pa.int64()), ("b", pa.int64())]))

        block, ids, sets = None, [], []
        for batch in batches:
            for b, i, text in zip(*(c.to_pylist() for c in batch.columns)):
                if b != block:
                    if len(ids) > 1:
                        yield linked()
                    block, ids, sets = b, [], []
                ids.append(i)
                sets.append(word_pairs(text or ""))
        if len(ids) > 1:
            yield linked()

    return rows.mapInArrow(search, "a long, b long")


def _parts(count: Column, pairs: Column, room: int = 1) -> Column:
    """Blocks needed for so many documents and word pairs, if they fill a ``room``-th of each."""
    return F.ceil(F.greatest(count * room / BLOCK, pairs * room / BLOCK_PAIRS)).cast("int")


def _part(parts: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), parts).cast("int")


def _every(parts: Column) -> Column:
    return F.sequence(F.lit(0), parts - 1)


def _stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def near_copies(docs: DataFrame) -> DataFrame:
    """Each document with its number of word pairs and the group of near copies that it is in.

    Returns doc_id, ``n_shingles``, ``component_id``, the smallest doc_id that links lead to, its own included,
    and ``kept``, true for the document that gives the group its id. Documents without words link with
    nothing. Rows that share a doc_id count as one document with the links of all of them; rows without a
    doc_id are not linked, have no component and are kept. There is one row for each input row.
    """
    folder = work_root(docs.sparkSession, "minhash")
    prints = _stored(_prints(docs), f"{folder}/prints")
    usable = prints.where("digest IS NOT NULL AND doc_id IS NOT NULL")
    sets = usable.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = (usable.select("doc_id", "digest").join(sets, "digest").where("doc_id <> first")
              .select(F.col("doc_id").alias("a"), F.col("first").alias("b")))

    # in each band's documents with the same key, all meet the one that shares keys with the most others
    keyed = usable.join(sets, "digest").where("doc_id = first").select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    keyed = _stored(keyed.join(shared, "key"), f"{folder}/keyed")
    central = keyed.groupBy("doc_id").agg(F.sum("members").alias("others"))
    leaders = keyed.join(central, "doc_id").groupBy("key").agg(F.max(F.struct("others", "doc_id"))["doc_id"].alias("leader"))
    around = _stored(keyed.join(leaders, "key").select("leader", "doc_id", "n_shingles").distinct(), f"{folder}/around")
    parts = around.groupBy("leader").agg(_parts(F.count(F.lit(1)), F.sum("n_shingles")).alias("parts"))
    around = around.join(parts, "leader")
    mine = F.when(F.col("doc_id") == F.col("leader"), _every(F.col("parts"))).otherwise(F.array(_part(F.col("parts"))))
    blocks = around.select(F.explode(F.transform(mine, lambda i: F.concat_ws("/", "leader", i))).alias("block"), "doc_id")
    links = _stored(_links(docs, blocks), f"{folder}/links").union(copies)
    wide = around.where("parts > 1").drop("parts")
    if not wide.isEmpty():
        links = links.union(_links(docs, _left_apart(docs, wide, connected_components(links), f"{folder}/apart")))
    found = connected_components(links).select(F.col("node").alias("doc_id"), "component")
    component = F.coalesce("component", "doc_id")
    return prints.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _left_apart(docs: DataFrame, wide: DataFrame, found: DataFrame, path: str) -> DataFrame:
    """Blocks in which the documents outside the largest group around a leader meet all others there.

    Left out is what can't link with another group: a link needs so many common word pairs for the sizes of both
    sets, and at least as many of a document's must occur in other groups.
    """
    known = (wide.join(found.select(F.col("node").alias("doc_id"), F.col("component").alias("known")), "doc_id", "left")
             .withColumn("known", F.coalesce("known", "doc_id")))
    several = (known.groupBy("leader").agg(F.min("known").alias("low"), F.max("known").alias("high"), F.min("n_shingles").alias("least"))
               .where("low <> high"))
    known = _stored(known.join(several.select("leader", "least"), "leader"), path)

    def start():
        return lambda texts: [[word_pairs(t).view(np.int64) for t in texts]]

    ids = known.select("doc_id", "known").distinct()  # a document has one group, whatever its leaders
    pairs = (map_texts(with_texts(docs, ids), "pairs array<long>", start, keep=("doc_id", "known"))
             .select("doc_id", "known", F.explode("pairs").alias("pair")))
    spread = pairs.groupBy("pair").agg(F.min("known").alias("low"), F.max("known").alias("high")).where("low <> high")
    elsewhere = pairs.join(spread, "pair").groupBy("doc_id").agg(F.count(F.lit(1)).alias("elsewhere"))
    partner = F.greatest("least", F.col("n_shingles") * SIMILARITY / 100)  # the smallest set that can link
    known = known.join(elsewhere, "doc_id").where(
        (100 + SIMILARITY) * F.col("elsewhere") >= SIMILARITY * (F.col("n_shingles") + partner))

    size = known.groupBy("leader", "known").agg(F.count(F.lit(1)).alias("count"), F.sum("n_shingles").alias("pairs"))
    total = size.groupBy("leader").agg(F.max(F.struct("count", "pairs", "known")).alias("main"),
                                       F.sum("count").alias("count"), F.sum("pairs").alias("pairs"))
    total = total.where("count > main.count").select(
        "leader", F.col("main.known").alias("main"), _parts(F.col("main.count"), F.col("main.pairs"), 2).alias("inner"),
        _parts(F.col("count") - F.col("main.count"), F.col("pairs") - F.col("main.pairs"), 2).alias("outer"))
    rows = known.join(total, "leader")
    inside, inner, outer = F.col("known") == F.col("main"), F.col("inner"), F.col("outer")
    rows = rows.withColumn("mine", F.when(inside, _part(inner)).otherwise(_part(outer)))
    crossed = F.when(inside, F.transform(_every(outer), lambda o: F.concat_ws("/", F.lit("x"), "leader", "mine", o)))
    crossed = crossed.otherwise(F.concat(
        F.transform(_every(inner), lambda i: F.concat_ws("/", F.lit("x"), "leader", i, "mine")),
        F.transform(_every(outer), lambda o: F.concat_ws("/", F.lit("o"), "leader", F.least("mine", o), F.greatest("mine", o)))))
    return rows.select(F.explode(crossed).alias("block"), "doc_id").distinct()
