"""Turn a table of documents into training tokens: filter, deduplicate, decontaminate, encode.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step
before it kept and the folder of tables, and returns the documents that it keeps, with all
their columns; the last returns token ids. :func:`run` writes each step's result before the next
reads it, so a lost executor costs a part of one step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from leadlake.llm import bpe, contamination, exact, near, quality
from leadlake.llm.batches import whole_rows
from leadlake.session import work_root
from leadlake.sources.landed import read_table


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality network, trained on the labelled ones, doesn't reject; all of them without labels."""
    network = quality.train(docs, read_table(spark, root, "labels"))
    return quality.score(whole_rows(docs), network, keep=("row",)).where("predicted = 1").select("row.*")


def different_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document for each text, white space aside."""
    return exact.drop_exact_duplicates(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest doc_id from each group of near copies."""
    others = near.near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, docs["doc_id"] == others["doc_id"], "left_anti")


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which benchmark passages make up less than 5% of the words."""
    found = contamination.find_passages(whole_rows(docs), read_table(spark, root, "benchmark"), keep=("row",))
    return found.where(~contamination.contaminated()).select("row.*")


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """doc_id, ``n_tokens`` and token ``ids`` of each document."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", good_quality),
    ("exact_duplicates", different_texts),
    ("near_duplicates", one_of_near_copies),
    ("contamination", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in the folder ``root``."""
    folder = work_root(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
