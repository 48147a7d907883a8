"""Which tokens of two tokenizers stand for the same text, and how common each pairing is.

A byte-level BPE (side A) and a piece model (side B) cut the same bytes in two ways. An A token and a
B token are linked where their bytes overlap; places where both end cut a text into groups.
Links are counted over the whole corpus with an inverted index: for each pair of ids, every
block of documents has a compressed bitmap of the documents that hold the pair linked, and further
bitmaps that hold, digit by digit, how often it is linked beyond once. Counting bits gives the
documents of a pair without a row for each of its occurrences. The pair's count then goes back
to the blocks, where the same bitmaps deal it out to the documents.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from leadlake.session import work_root

#: Documents and links in a block, about.
DOCUMENTS, LINKS = 1 << 16, 4_000_000
#: Bytes of text aligned at once (a longer text stays whole).
AT_ONCE = 1 << 20

#: How byte-level BPE files of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_TEXTS = "place int, n_a long, n_b long, n_groups long, n_links long, groups string"
_POSTINGS = "pair long, plane int, dense boolean, holders long, members binary"


def byte_tokens(path: str) -> dict[bytes, int]:
    """Bytes and id of each token in a byte-level BPE file (JSON), special tokens aside."""
    with open(path, encoding="utf-8") as file:
        made = json.load(file)
    # printable bytes stand for themselves, the others for the characters from 256 on
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    byte = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(own)))}
    special = {t["content"] for t in made["added_tokens"]}
    return {bytes(byte[c] for c in t): i for t, i in made["model"]["vocab"].items() if t not in special}


class Aligner:
    """Both tokenizers, with the bytes of their tokens."""

    def __init__(self, bytes_file: str, pieces_file: str):
        ranks = byte_tokens(bytes_file)
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.vocab_size())]
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces]
        self.size_a, self.size_b = (np.array([len(t) for t in side]) for side in (self.bytes_a, self.bytes_b))
        self.names = [f"{i}{end}" for i in range(len(self.bytes_a)) for end in ",|"]
        self.names += [f"{i}{end}" for i in range(len(self.bytes_b)) for end in ",;"]

    def tokens(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both sides; none where either doesn't stand for the very bytes of the text."""
        if not text:
            return [], []
        whole = f" {text}"
        a, b = self.a.encode_ordinary(whole), self.b.encode(text)
        same = b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b)) == whole.encode()
        return (a, b) if same else ([], [])

    def align(self, texts: list[str]):
        """Counts of each text (A tokens, B tokens, groups, links), its groups, and the links of all texts.

        A link is the number of its text, with its A id and B id.
        """
        tokens = [self.tokens(t) for t in texts]
        a, b = (np.fromiter((i for t in tokens for i in t[side]), np.int64) for side in (0, 1))
        n_a, n_b = (np.array([len(t[side]) for t in tokens], np.int64) for side in (0, 1))
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        ends, common = np.union1d(ends_a, ends_b), np.intersect1d(ends_a, ends_b, assume_unique=True)
        text_ends = np.concatenate([[0], ends_a])[np.cumsum(n_a)]
        of = np.searchsorted(text_ends, ends)  # two tokens that overlap do so in one stretch between ends
        links = of, a[np.searchsorted(ends_a, ends)], b[np.searchsorted(ends_b, ends)]
        n_groups = np.bincount(np.searchsorted(text_ends, common), minlength=len(texts))
        # tokens in the order of their groups, those of A first; the last of a side ends it
        in_a, in_b, each = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b), np.arange(len(common))
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + np.searchsorted(in_b, each)[in_a]] = 2 * a + (common[in_a] == ends_a)
        codes[np.arange(len(b)) + np.searchsorted(in_a, each, "right")[in_b]] = (
            2 * (b + len(self.bytes_a)) + (common[in_b] == ends_b))
        stops = np.cumsum(n_a + n_b)
        groups = ["".join(map(self.names.__getitem__, codes[stop - n:stop].tolist()))[:-1]
                  for n, stop in zip(n_a + n_b, stops)]
        return (n_a, n_b, n_groups, np.bincount(of, minlength=len(texts))), groups, links


def _planes(pairs: np.ndarray, places: np.ndarray, documents: int) -> Iterator[tuple]:
    """Columns of :data:`_POSTINGS` for the links of a block, given by pair and document."""
    held, times = np.unique(pairs << 16 | places, return_counts=True)
    more = times - 1
    for plane in range(int(more.max(initial=0)).bit_length() + 1):
        chosen = held if plane == 0 else held[(more >> (plane - 1) & 1) == 1]
        pair, place = chosen >> 16, chosen & 0xFFFF
        ids, starts, sizes = np.unique(pair, return_index=True, return_counts=True)
        width = -(-documents // 8)
        dense = 2 * sizes > width  # a bit for each document is shorter than a number for each holder
        in_dense = np.repeat(dense, sizes)
        bits = np.zeros((int(dense.sum()), width), np.uint8)
        row = np.repeat(np.arange(len(bits)), sizes[dense])
        np.bitwise_or.at(bits, (row, place[in_dense] >> 3), (1 << (place[in_dense] & 7)).astype(np.uint8))
        listed = place[~in_dense].astype("<u2")
        for kind, data, ends in ((True, bits, np.arange(len(bits) + 1) * width),
                                 (False, listed, np.concatenate([[0], np.cumsum(2 * sizes[~dense])]))):
            chosen_ids = ids[dense == kind]
            members = pa.Array.from_buffers(pa.binary(), len(chosen_ids), [
                None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())])
            holders = np.bitwise_count(bits).sum(axis=1, dtype=np.int64) if kind else sizes[~dense]
            yield chosen_ids, np.full(len(chosen_ids), plane, np.int32), np.full(len(chosen_ids), kind), holders, members


def _index(docs: DataFrame, bytes_file: str, pieces_file: str, digests: bool) -> DataFrame:
    """A row for each document, and the postings of each block of documents."""
    fields = [docs.select("doc_id").schema[0], *_parse_datatype_string(_TEXTS).fields]
    postings = _parse_datatype_string(_POSTINGS).fields
    out = StructType(_parse_datatype_string("block long").fields + fields + postings)
    arrow = to_arrow_schema(out)

    def rows(block: int, columns: dict) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        made = {"block": np.full(size, block), **columns}
        return pa.RecordBatch.from_arrays([pa.array(made[f.name], f.type) if f.name in made else pa.nulls(size, f.type)
                                           for f in arrow], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = Aligner(bytes_file, pieces_file), TaskContext.get().partitionId() << 32
        pairs, places, documents = [], [], 0

        def finished():
            joined = np.concatenate(pairs), np.concatenate(places)
            for made in _planes(*joined, documents):
                yield rows(block, dict(zip((f.name for f in postings), made)))

        for batch in batches:
            for ids, texts in _portions(batch, AT_ONCE, DOCUMENTS):
                if documents + len(texts) > DOCUMENTS or sum(map(len, pairs)) > LINKS:
                    yield from finished()
                    pairs, places, documents, block = [], [], 0, block + 1
                counts, groups, (of, a, b) = aligner.align(texts)
                if digests:
                    groups = [g and hashlib.sha256(g.encode()).hexdigest() for g in groups]
                yield rows(block, dict(zip((f.name for f in fields),
                                           (ids, np.arange(documents, documents + len(texts)), *counts, groups))))
                pairs.append(a * len(aligner.bytes_b) + b)
                places.append(of + documents)
                documents += len(texts)
        if pairs:
            yield from finished()

    return docs.select("doc_id", "text").mapInArrow(run, out)


def _portions(batch: pa.RecordBatch, characters: int, documents: int) -> Iterator[tuple[pa.Array, list[str]]]:
    """The ids and texts of ``batch``, so many at a time at most (a longer text stays whole)."""
    texts, start, size = [t or "" for t in batch.column(1).to_pylist()], 0, 0
    for i, text in enumerate(texts):
        if i > start and (size + len(text) > characters or i - start == documents):
            yield batch.column(0)[start:i], texts[start:i]
            start, size = i, 0
        size += len(text)
    if texts:
        yield batch.column(0)[start:], texts[start:]


def _dealt(postings: DataFrame) -> DataFrame:
    """What the documents of each block get from the pairs they hold: best links and summed counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def total():
            got = np.flatnonzero(sums[1])
            return pa.RecordBatch.from_pydict({"block": np.full(len(got), block), "place": got.astype(np.int32),
                                               "n_best": sums[0][got], "count_sum": sums[1][got]})

        block, sums = None, None
        for batch in batches:
            for b, plane, dense, members, count, best in zip(*(c.to_pylist() for c in batch.columns)):
                if b != block:
                    if block is not None:
                        yield total()
                    block, sums = b, np.zeros((2, DOCUMENTS), np.int64)
                places = (np.flatnonzero(np.unpackbits(np.frombuffer(members, np.uint8), bitorder="little")) if dense
                          else np.frombuffer(members, "<u2"))
                times = 1 << max(plane - 1, 0)
                sums[1, places] += times * count
                if best:
                    sums[0, places] += times
        if block is not None:
            yield total()

    rows = postings.select("block", "plane", "dense", "members", "count", "best")
    return (rows.repartition("block").sortWithinPartitions("block")
            .mapInArrow(run, "block long, place int, n_best long, count_sum long"))


def align(docs: DataFrame, bytes_file: str, pieces_file: str, digests: bool = False) -> DataFrame:
    """How the tokens of a byte-level BPE (A) and a piece model (B) match in each document.

    Both read a space and then the text, special tokens taken as plain text. Returns doc_id; ``n_a`` and
    ``n_b``, its tokens; ``n_groups`` between places where tokens of both end; ``n_links``; ``n_best``, links
    whose pair of ids is in the most documents among the pairs of its A id, ties included;
    ``count_sum`` over all links of the number of documents with that pair; and ``groups``, such as
    ``a1,a2|b1;a3|b2,b3`` (with ``digests`` its SHA-256). A text that is NULL or empty, or that either
    tokenizer can't give back byte for byte, has no tokens: zeros and no groups. There is one
    row for each input row; repeated rows count as documents of their own.
    """
    folder = work_root(docs.sparkSession, "alignment")
    _index(docs, bytes_file, pieces_file, digests).write.parquet(folder)
    index = docs.sparkSession.read.parquet(folder)
    postings = index.where("pair IS NOT NULL").select("block", *(f.name for f in _parse_datatype_string(_POSTINGS)))
    sizes = sentencepiece.SentencePieceProcessor(model_file=pieces_file).vocab_size()
    counts = (postings.where("plane = 0").groupBy("pair").agg(F.sum("holders").alias("count"))
              .withColumn("best", F.col("count") == F.max("count").over(
                  Window.partitionBy(F.floor(F.col("pair") / sizes)))))
    got = _dealt(postings.join(counts, "pair"))
    texts = index.where("place IS NOT NULL").select("block", "doc_id", *(f.name for f in _parse_datatype_string(_TEXTS)))
    return texts.join(got, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups")
