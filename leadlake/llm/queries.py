"""The text operators applied to whole tables: each function takes ``(spark, root)``.

``root`` is the folder that holds the tables ``documents``, ``pages``, ``benchmark`` and
``labels`` as Parquet.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm import (
    alignment, bpe, contamination, exact, html, infill, language, minhash, near, personal, quality, scoring, secrets,
)
from leadlake.llm.sampling import fold
from leadlake.sources.landed import read_table


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bpe.encode(read_table(spark, root, "documents"), ranks, ids=False, digests=True)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another one's text, white space aside, and which one stays."""
    return exact.exact_duplicates(read_table(spark, root, "documents"))


EXACT_DUPLICATES_SQL = resources.files("leadlake.llm").joinpath("exact_duplicates.sql").read_text("utf-8")


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat benchmark items, and digests of which items."""
    found = contamination.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", contamination.words_hit().alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contamination.contaminated().alias("contaminated"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return near.near_duplicates(read_table(spark, root, "documents"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that name theirs."""
    docs, held_out = read_table(spark, root, "documents"), fold(5) == 0
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is to be labelled as of good quality, learned from two thirds of the labels."""
    docs, held_out = read_table(spark, root, "documents"), fold(3) == 1
    network = quality.train(docs, read_table(spark, root, "labels").where(~held_out))
    return quality.score(docs, network).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def corpus_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well four fifths of the documents predict each document's words and bytes."""
    found = scoring.score(read_table(spark, root, "documents"), fold(5) != 1)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts by kind and a digest of the spans that patterns match, and all spans as text."""
    def text(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: ~s["extra"])

    def count(kind):
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, kinds)
    return found.select("doc_id", *counts, F.sha2(text(base), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, those in encoded layers included."""
    return _span_report(secrets.find_secrets(read_table(spark, root, "documents")), secrets.KINDS)


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Email and IP addresses, card and phone numbers in every document."""
    found = personal.find_personal_data(read_table(spark, root, "documents"))
    order = F.array(*map(F.lit, personal.KINDS))
    ordered = F.transform(F.array_sort(F.transform("spans", lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("at"), s["start"].alias("start"), s["end"].alias("end"),
        s["kind"].alias("kind"), s["extra"].alias("extra")))), lambda s: s.dropFields("at"))
    return _span_report(found.withColumn("spans", ordered), personal.KINDS)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = read_table(spark, root, "pages")
    return html.extract(pages, html.train(pages)).withColumn("n_chars", F.length("text").cast("long"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common the matches are."""
    folder = os.environ["TOKENIZER_DIR"]
    found = alignment.align(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"), digests=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for learning to fill in its middle, with digests of it and of the text put back."""
    found = infill.restore(infill.fill_in_middle(read_table(spark, root, "documents")))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2("restored", 256).alias("restored_sha256"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and the one to keep of each."""
    return minhash.near_copies(read_table(spark, root, "documents"))
