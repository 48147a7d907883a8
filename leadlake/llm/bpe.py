"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Of all tokens that a byte string can end with, exactly one is the last token of its
encoding. ``last_tokens`` stores that token for every prefix: a token qualifies
when it may follow the last token of the prefix before it. Walking back through
the table gives the encoding. Because every prefix has its own entry, appended bytes
only add entries, and after an edit only the entries near it are computed again.
"""

from __future__ import annotations

import base64
import hashlib
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from leadlake import fs
from leadlake.llm.batches import map_texts

#: How texts are cut before encoding; no token spans two matches.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: Letters, numbers and white space below U+0100, where a plain pattern cuts alike but faster.
_L, _N, _S = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
_LATIN = re.compile(rf" ?[{_L}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+")
_BEYOND_LATIN = re.compile("[^\0-\xff]")

#: Encoded matches, prefixes and token pairs that a Python worker remembers; they only save time, but it holds them for good.
REMEMBERED = 120_000


def split(text: str) -> list[str]:
    """The matches of ``SPLIT``, which together are the text."""
    return (SPLIT if _BEYOND_LATIN.search(text) else _LATIN).findall(text)


class Vocabulary:
    """Tokens with their merge ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        size = max(ranks.values()) + 1
        self.tokens = [b""] * size
        for token, i in ranks.items():
            self.tokens[i] = token
        lengths: dict[bytes, set[int]] = {}
        for token in ranks:
            lengths.setdefault(token[-3:], set()).add(len(token))
        self._lengths = {end: sorted(found, reverse=True) for end, found in lengths.items()}
        self._pairs: dict[tuple[int, int], bool] = {}
        self._edges: dict[int, list[tuple[bytes, int]]] = {}
        self._matches = _Matches(self)
        self._bytes = pa.array(self.tokens, pa.binary())
        self._numbers = pa.array([b"%d " % i for i in range(size)], pa.binary())

    @classmethod
    def parse(cls, lines: str) -> Vocabulary:
        """From lines of a base64 token and its rank."""
        pairs = (line.split() for line in lines.splitlines() if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def merge(self, data: bytes, below: int | None = None) -> list[int]:
        """Encode a short byte string by its definition: merge the lowest-ranked pair, repeat.

        With ``below``, only merges of lower rank take place.
        """
        stop = len(self.tokens) if below is None else below
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], stop), i)
                          for i in range(len(parts) - 1))
            if rank >= stop:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """What lies at one end of a token while it is merged: each part, and the rank that absorbs it."""
        key = 2 * token + (side != 0)
        if key not in self._edges:
            found, part, gone = [], token, len(self.tokens)
            while True:
                found.append((self.tokens[part], gone))
                if len(self.tokens[part]) == 1:
                    break
                part, gone = self.merge(self.tokens[part], part)[side], part
            self._edges[key] = found
        return self._edges[key]

    def follows(self, before: int, token: int) -> bool:
        """Whether the two tokens, side by side, stay as they are when encoded.

        They do unless some merge across their border has its turn while both its parts
        are there; of equal ranks, the merge further left goes first.
        """
        found = self._pairs.get((before, token))
        if found is None:
            if len(self._pairs) >= REMEMBERED:
                self._pairs.clear()
            none = len(self.tokens)
            found = not any((rank := self.ranks.get(x + y, none)) < x_gone and rank <= y_gone and rank < none
                            for x, x_gone in self._edge(before, -1) for y, y_gone in self._edge(token, 0))
            self._pairs[before, token] = found
        return found

    def last_tokens(self, data: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of each non-empty prefix of ``data``; ``known`` holds the first entries."""
        last = list(known or ())
        ranks, lengths, pairs = self.ranks, self._lengths, self._pairs
        for end in range(len(last) + 1, len(data) + 1):
            tail = data[max(0, end - 3):end]
            for n in (*lengths.get(tail, ()), 2, 1) if end > 2 else range(end, 0, -1):
                token = ranks.get(data[end - n:end]) if n <= end else None
                if token is None:
                    continue
                if n == end:
                    break
                before = last[end - n - 1]
                ok = pairs.get((before, token))
                if ok or ok is None and self.follows(before, token):
                    break
            else:
                raise ValueError(f"no token for byte {data[end - 1]}")
            last.append(token)
        return last

    def edited(self, data: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """``data`` with ``[start:end]`` replaced by ``new``, and its table.

        Entries before the edit stay. Behind it, entries are computed until as many
        in a row as the longest token has bytes equal the old ones; an entry depends on
        no more than those, so the rest is taken over.
        """
        made = data[:start] + new + data[end:]
        table, at = last[:start], start + len(new)
        table = self.last_tokens(made[:at], table)
        longest, same = max(map(len, self.ranks)), 0
        while len(table) < len(made) and same < longest:
            table = self._extend(made, table)
            same = same + 1 if table[-1] == last[len(table) - 1 - at + end] else 0
        return made, table + last[len(table) - at + end:]

    def _extend(self, data: bytes, table: list[int]) -> list[int]:
        table.append(self.last_tokens(data[:len(table) + 1], table)[-1])
        return table

    def walk(self, last: list[int]) -> list[int]:
        """The encoding that a table of last tokens stands for."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, each match of the split pattern encoded by itself."""
        return np.frombuffer(b"".join(map(self._matches.__getitem__, split(text))), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for."""
        return _joined(self._bytes, ids)

    def numbers(self, ids: np.ndarray) -> bytes:
        """The ids in decimal, joined by one space."""
        return _joined(self._numbers, ids)[:-1]


class _Matches(dict):
    """Ids of split matches as bytes, encoded on first sight.

    A new match is taken as an append to its longest prefix seen so far. When too many are held, only those
    that come up again stay.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.prefixes: dict[bytes, int] = {}
        self.older: dict[str, bytes] = {}

    def table(self, data: bytes) -> list[int]:
        if len(data) > 64:
            return self.vocabulary.last_tokens(data)
        seen, last = self.prefixes, []
        for end in range(1, len(data) + 1):
            token = seen.get(data[:end])
            if token is None:
                break
            last.append(token)
        start = len(last)
        last = self.vocabulary.last_tokens(data, last)
        if len(seen) >= REMEMBERED:
            seen.clear()
        for end in range(start + 1, len(data)):
            seen[data[:end]] = last[end - 1]
        return last

    def __missing__(self, match: str) -> bytes:
        found = self.older.get(match)
        if found is None:
            v, data = self.vocabulary, match.encode()
            whole = v.ranks.get(data)
            found = np.array(v.walk(self.table(data)) if whole is None else [whole], np.int32).tobytes()
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[match] = found
        return found


def _joined(values: pa.Array, ids: np.ndarray) -> bytes:
    if not len(ids):
        return b""
    taken = values.take(pa.array(ids))
    end = np.frombuffer(taken.buffers()[1], np.int32)[len(ids)]
    return taken.buffers()[2].slice(0, int(end)).to_pybytes()


@lru_cache(maxsize=2)
def _vocabulary(lines: str) -> Vocabulary:
    return Vocabulary.parse(lines)


def encode(docs: DataFrame, ranks_path: str, ids: bool = True, digests: bool = False) -> DataFrame:
    """Token counts of every document's whole text, and on request its ids and digests.

    ``ranks_path`` names a rank file (a base64 token and its rank on each line) that the
    driver reads. Returns doc_id, ``n_tokens``; with ``ids`` the ``ids``
    array; with ``digests`` the SHA-256 of the decimal ids joined by a space
    (``ids_sha256``) and of the bytes decoded from the ids (``decoded_sha256``). A NULL or
    empty text has no tokens. Rows stay apart, so repeated rows give repeated results.
    """
    spark = docs.sparkSession
    lines = spark.sparkContext.broadcast(fs.read_marker(spark, ranks_path))
    schema = "n_tokens long" + ", ids array<int>" * ids + ", ids_sha256 string, decoded_sha256 string" * digests

    def start():
        vocabulary = _vocabulary(lines.value)

        def work(texts):
            made = [vocabulary.encode(t) for t in texts]
            columns = [[len(m) for m in made]]
            if ids:
                ends = np.cumsum([0, *columns[0]], dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(ends, np.concatenate([*made, np.empty(0, np.int32)])))
            if digests:
                columns.append([hashlib.sha256(vocabulary.numbers(m)).hexdigest() for m in made])
                columns.append([hashlib.sha256(vocabulary.decode(m)).hexdigest() for m in made])
            return columns

        return work

    return map_texts(docs, schema, start)
