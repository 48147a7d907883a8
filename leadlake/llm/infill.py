"""Rearrange texts so that a model learns to fill in a missing middle, and put them back.

A text is cut into prefix, middle and suffix between tokens (runs of ASCII letters, or single other
characters). All texts of a batch are moved at once: the cuts give each byte how far it goes, as
differences that are summed up, and one scatter puts every byte in its place. Putting back
gathers the bytes from between the marks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: Percent of texts that are rearranged, and of those with the suffix first.
REARRANGED, SUFFIX_FIRST_SHARE = 90, 20
#: Bytes moved at once (a longer text stays whole).
AT_ONCE = 4 << 20

_MARKS = {m: m.encode() for m in (PREFIX, SUFFIX, MIDDLE)}


def draws(seed: int = 1) -> Column:
    """Four numbers below 2^32 for each document, the same on every run, from its doc_id and ``seed``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


def _sum_up(size: int, at: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """0 to ``size``, each number shifted by all steps at or before it."""
    shift = np.zeros(size + 1, np.int64)
    np.add.at(shift, at, steps)
    return np.cumsum(shift[:-1]) + np.arange(size)


def rearrange(texts: Sequence[str], draws: np.ndarray):
    """Token counts, forms, lengths of prefix and middle (characters) and rearranged texts."""
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    sizes = np.array([len(t) for t in raw], np.int64)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    first = (data & 0xC0) != 0x80  # of a character
    goes_on = np.zeros(len(data), bool)
    goes_on[1:] = letter[1:] & letter[:-1]
    goes_on[begins[sizes > 0]] = False
    tokens = np.flatnonzero(first & ~goes_on)
    before = np.searchsorted(tokens, begins)
    n = np.searchsorted(tokens, ends) - before
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    cuts = np.where(cuts == n[:, None], ends[:, None], np.append(tokens, 0)[np.minimum(before[:, None] + cuts, len(tokens))])
    characters = np.concatenate([[0], np.cumsum(first)])
    lengths = np.diff(characters[np.column_stack([begins, cuts])], axis=1)
    moved = (sizes > 0) & (draws[:, 2] % 100 < REARRANGED) & [not any(m in t for m in _MARKS.values()) for t in raw]
    turned = moved & (draws[:, 3] % 100 < SUFFIX_FIRST_SHARE)

    mark = len(_MARKS[PREFIX])
    start = np.cumsum(sizes + 3 * mark * moved) - sizes - 3 * mark * moved  # of each text in the output
    prefix, middle, suffix = cuts[:, 0] - begins, cuts[:, 1] - cuts[:, 0], ends - cuts[:, 1]
    to_prefix = np.where(turned, start + 2 * mark + suffix, start + mark * moved)
    to_suffix = np.where(turned, start + mark, start + 2 * mark * moved + prefix + np.where(moved, 0, middle))
    to_middle = np.where(moved, start + 3 * mark + prefix + suffix, start + prefix)
    # how much farther each part goes than the bytes before it
    shifts = np.column_stack([to_prefix - begins, to_middle - cuts[:, 0], to_suffix - cuts[:, 1]]).ravel()
    at = np.column_stack([begins, cuts]).ravel()
    out = np.empty(len(data) + 3 * mark * int(moved.sum()), np.uint8)
    out[_sum_up(len(data), at, np.diff(shifts, prepend=0))] = data
    for name, place in ((PREFIX, to_prefix), (SUFFIX, to_suffix), (MIDDLE, to_middle)):
        out[place[moved][:, None] + np.arange(-mark, 0)] = np.frombuffer(_MARKS[name], np.uint8)
    whole, stops = out.tobytes(), [*start.tolist(), len(out)]
    forms = np.where(turned, SUFFIX_FIRST, np.where(moved, PREFIX_FIRST, PLAIN)).tolist()
    lengths = [[int(v) if m else None for v, m in zip(part, moved)] for part in lengths.T]
    return n, forms, *lengths, [whole[a:b].decode() for a, b in zip(stops, stops[1:])]


def put_back(texts: Sequence[str], forms: Sequence[str]) -> list[str]:
    """The texts that :func:`rearrange` took, from what it returned."""
    raw = [t.encode() for t in texts]
    mark = len(_MARKS[PREFIX])
    at, steps, stops, begin, size = [], [], [0], 0, 0
    for text, form in zip(raw, forms):
        parts = [(0, len(text))]
        if form != PLAIN:
            # a mark has no part of another at its ends, so the first found is the one put there
            order = (SUFFIX, PREFIX, MIDDLE) if form == SUFFIX_FIRST else (PREFIX, SUFFIX, MIDDLE)
            marks = [text.index(_MARKS[m]) for m in order]
            found = dict(zip(order, zip((m + mark for m in marks), (*marks[1:], len(text)))))
            parts = [found[PREFIX], found[MIDDLE], found[SUFFIX]]
        for low, high in parts:
            at.append(size)
            steps.append(begin + low - size)
            size += high - low
        stops.append(size)
        begin += len(text)
    source = _sum_up(size, np.array(at, np.int64), np.diff(np.array(steps, np.int64), prepend=0))
    whole = np.frombuffer(b"".join(raw), np.uint8)[source].tobytes()
    return [whole[a:b].decode() for a, b in zip(stops, stops[1:])]


def _map_rows(rows: DataFrame, schema: str, work, keep: int) -> DataFrame:
    """The first ``keep`` columns of ``rows``, then what ``work`` makes of the others; the last is the text."""
    out = StructType(rows.schema.fields[:keep] + _parse_datatype_string(schema).fields)
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, start, size = [t or "" for t in batch.column(-1).to_pylist()], 0, 0
            for i in range(1, len(texts) + 1):
                size += len(texts[i - 1])
                if i == len(texts) or size + len(texts[i]) > AT_ONCE:
                    part = batch.slice(start, i - start)
                    made = work(texts[start:i], *(part.column(c) for c in range(keep, part.num_columns - 1)))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(c).cast(arrow.field(c).type) for c in range(keep)]
                        + [pa.array(m, arrow.field(keep + c).type) for c, m in enumerate(made)], schema=arrow)
                    start, size = i, 0

    return rows.mapInArrow(run, out)


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Each document rearranged for learning to fill in its middle.

    Returns doc_id; ``n``, the tokens of its text; ``form``: ``psm`` (prefix, suffix, middle, each after
    its mark), ``spm`` (suffix first) or ``plain`` (as it was); ``prefix_chars`` and ``middle_chars``, NULL
    where plain; and ``output``. Of all texts, :data:`REARRANGED` percent are rearranged, chosen like the cuts by
    doc_id and ``seed``; empty or NULL texts and those that contain a mark stay plain. Rows without a doc_id are
    all cut by the same draw. There is one row for each input row.
    """
    def work(texts, drawn):
        return rearrange(texts, np.array(drawn.to_pylist(), np.int64))

    return _map_rows(docs.select("doc_id", draws(seed).alias("draws"), "text"),
                     "n long, form string, prefix_chars long, middle_chars long, output string", work, keep=1)


def restore(rearranged: DataFrame) -> DataFrame:
    """The columns of ``rearranged`` and ``restored``, the exact text before (NULL became empty).

    Needs ``form`` and ``output`` as :func:`fill_in_middle` returns them.
    """
    def work(texts, forms):
        return [put_back(texts, forms.to_pylist())]

    kept = rearranged.columns
    return _map_rows(rearranged.select("*", F.col("form").alias("_form"), F.col("output").alias("_output")),
                     "restored string", work, keep=len(kept))
