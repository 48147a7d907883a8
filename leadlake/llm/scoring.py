"""Score documents by how well a corpus predicts them: word frequencies and byte contexts."""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.llm.batches import map_texts
from leadlake.llm.ppm import ByteContexts, windows
from leadlake.session import work_root

#: Words sent to every task; all others are looked up with a join.
FREQUENT = 150_000
#: Contexts of three bytes sent to every task, the most frequent ones; all others are looked up with a join.
CONTEXTS = 100_000
#: Different words or byte runs that a task counts before it hands them on.
COUNTED = 400_000


def _words(text: str) -> list[bytes]:
    """The words between ASCII white space, A-Z in lower case."""
    return text.encode().lower().split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def taken():
        out = pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                                         ["word", "n"])
        found.clear()
        return out

    found: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch.column(0):
            found.update(_words(text.as_py() or ""))
            if len(found) > COUNTED:
                yield taken()
    yield taken()


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes, counts = windows([])
    for batch in batches:
        texts = [t.as_py() or "" for t in batch.column(0)]
        for i in range(0, len(texts), 1000):
            new, n = windows(texts[i:i + 1000])
            merged, at = np.unique(np.concatenate((codes, new)), return_inverse=True)
            codes, counts = merged, np.bincount(at, np.concatenate((counts, n)), len(merged)).astype(np.int64)
            if len(codes) > 4 * COUNTED:
                yield pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int64)), pa.array(counts)], ["code", "n"])
                codes, counts = windows([])
    yield pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int64)), pa.array(counts.astype(np.int64))], ["code", "n"])


def _byte_contexts(runs: DataFrame) -> tuple[ByteContexts, DataFrame | None]:
    """A model with the most frequent contexts of ``runs``, and the runs of all others (None without any).

    There are at most 256 ** 3 contexts and runs of three bytes, however long the texts.
    """
    contexts = runs.groupBy("context").agg(F.sum("n").alias("n"))
    kept = contexts.orderBy(F.desc("n"), "context").limit(CONTEXTS).select("context").toArrow()
    frequent = F.broadcast(runs.sparkSession.createDataFrame(kept))
    near, others = (runs.join(frequent, "context", how) for how in ("left_semi", "left_anti"))
    table = near.select("code", "n").toArrow()
    rare = others.select("context").distinct().toArrow()["context"].to_numpy()
    rest = others.groupBy(F.col("code").bitwiseAND((1 << 24) - 1).alias("code")).agg(F.sum("n").alias("n")).toArrow()
    model = ByteContexts(table["code"].to_numpy(), table["n"].to_numpy(), rare, rest["code"].to_numpy(), rest["n"].to_numpy())
    return model, others if len(rare) else None


def _follow(asked: DataFrame, runs: DataFrame, shared: Broadcast) -> DataFrame:
    """The log probability of the last byte of each ``code`` asked for, from the ``runs`` of its context."""
    def logs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value[1]
        for batch in batches:
            found = batch.column(0).flatten()
            codes, counts = (found.field(i).to_numpy(zero_copy_only=False) for i in range(2))
            wanted = counts == 0
            yield pa.RecordBatch.from_arrays([pa.array(codes[wanted]), pa.array(model.follow(codes, counts)[wanted].astype(float))], ["code", "log"])

    codes = asked.select("code").distinct().select("code", F.lit(0).cast("long").alias("n"), F.shiftright("code", 8).alias("context"))
    # at most 256 runs of each kind in a context
    whole = codes.unionByName(runs).groupBy("context").agg(F.collect_list(F.struct("code", "n")).alias("runs"))
    return whole.where(F.exists("runs", lambda r: r["n"] == 0)).select("runs").mapInArrow(logs, "code long, log double")


def score(docs: DataFrame, learned: Column) -> DataFrame:
    """Score every document's whole text by what the rows for which ``learned`` is true contain.

    Returns doc_id, ``learned``, ``n_tokens`` (words and one end), ``n_known`` (those that occur in the
    learned texts), ``train_tokens`` (tokens in the learned texts), ``base_score`` (log10
    probability by smoothed token frequencies) and ``score`` (log10 probability of the text's bytes
    by :class:`leadlake.llm.ppm.ByteContexts`; 0 for an empty text). NULL counts as empty. With no learned
    rows nothing is known and all bytes are equally likely. One row for each input row.
    """
    spark = docs.sparkSession
    folder = work_root(spark, "scores")
    docs = docs.select("doc_id", "text", learned.alias("learned"))
    lesson = docs.where("learned").select("text")
    lesson.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    counts = spark.read.parquet(f"{folder}/words")
    ends = lesson.count()
    n_words, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, kinds = n_words + ends, different + (ends > 0)
    below = math.log10(total + 0.5 * (kinds + 1))
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    logs = {bytes(r.word): math.log10(r.n + 0.5) for r in frequent}
    del frequent
    lesson.mapInArrow(_count_bytes, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs").withColumn("context", F.shiftright("code", 8))
    contexts, rare_runs = _byte_contexts(runs)
    shared = spark.sparkContext.broadcast((logs, contexts))

    def start():
        known, model = shared.value
        draw = random.SystemRandom()

        def one(text: str) -> tuple:
            words = _words(text)
            found = list(map(known.get, words))
            missing = [f is None for f in found]
            rare = list(compress(words, missing))
            score, left = model.log10(text.encode())
            return (draw.getrandbits(63), len(words) + 1, len(words) - len(rare), math.fsum(f for f in found if f is not None),
                    rare, score, left)

        return lambda texts: list(zip(*map(one, texts)))

    first = "row long, n_tokens long, n_frequent long, logs double, rare array<binary>, score double, runs array<long>"
    map_texts(docs, first, start, keep=("doc_id", "learned")).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    rare = (texts.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 0.5) - math.log10(0.5)).alias("more")))
    if rare_runs is not None:
        asked = texts.select("row", F.explode("runs").alias("code"))
        bytes_sum = asked.join(_follow(asked, rare_runs, shared), "code").groupBy("row").agg(F.sum("log").alias("bytes"))
        texts = texts.join(bytes_sum, "row", "left").withColumn("score", F.col("score") + F.coalesce("bytes", F.lit(0.0)))
    end = math.log10(ends + 0.5)
    logs_sum = (F.col("logs") + F.coalesce("more", F.lit(0.0)) + end
                + (F.col("n_tokens") - 1 - F.col("n_frequent")) * math.log10(0.5))
    return texts.join(rare, "row", "left").select(
        "doc_id", "learned", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs_sum - F.col("n_tokens") * below).alias("base_score"), "score")
