"""Find benchmark passages in training documents with an FM-index for each shard of documents."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.llm.batches import map_texts
from leadlake.llm.fm_index import FMIndex

#: Words once A-Z are in lower case: ASCII letters and digits and all characters beyond ASCII.
_WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
#: Consecutive words that make a match; a shorter item matches as a whole.
WINDOW = 13
#: Benchmark items searched for at a time, which bounds what the driver and tasks hold.
ITEMS = 20_000


def words(text: str) -> list[bytes]:
    return _WORD.findall(text.encode().lower())


class Phrases:
    """The different windows of some benchmark items, as rows of word numbers by length."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        self.numbers: dict[bytes, int] = {}
        owners: dict[int, dict[tuple[int, ...], set[str]]] = {}
        for item, text in items:
            ids = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text or ""))
            size = min(WINDOW, len(ids))
            for i in range(len(ids) - size + 1 if ids else 0):
                owners.setdefault(size, {}).setdefault(ids[i:i + size], set()).add("" if item is None else str(item))
        self.by_length = [(n, np.array(list(found)), list(found.values())) for n, found in sorted(owners.items())]
        self.shortest = min(owners, default=0)

    def find(self, texts: list[list[bytes]]) -> Iterator[tuple[int, int, int, set[str]]]:
        """Each occurrence in a shard of texts: text, first word, end word, items."""
        if not self.by_length:
            return
        ends = np.cumsum([len(t) + 1 for t in texts])
        ids = np.zeros(ends[-1], np.int64)
        for t, end in zip(texts, ends):
            ids[end - 1 - len(t):end - 1] = np.fromiter(map(self.numbers.get, t, repeat(0)), np.int64, len(t))
        # runs of benchmark words too short for any phrase are left out of the index
        edges = np.flatnonzero(np.diff(np.concatenate(([0], (ids > 0).view(np.int8), [0]))))
        starts, stops = edges[::2], edges[1::2]
        long = stops - starts >= self.shortest
        starts, sizes = starts[long], (stops - starts)[long] + 1
        if not len(starts):
            return
        kept = np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())
        index = FMIndex(ids[kept])
        for size, phrases, items in self.by_length:
            low, high = index.search(phrases)
            count = high - low
            rows = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            at = kept[index.locate(rows)]
            text = np.searchsorted(ends, at, side="right")
            first = at - np.concatenate(([0], ends))[text]
            for p, t, f in zip(np.repeat(np.arange(len(count)), count), text, first):
                yield t, f, f + size, items[p]


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Which words of each document lie in an occurrence of a benchmark window.

    ``benchmark`` has the columns item_id and text. Returns ``keep``, ``n_words``, ``spans`` (merged,
    as first and end word number from 0) and ``items`` (the different item_ids,
    as strings, sorted). A NULL or empty text has no words. Items without words match
    nothing; items without an id count as one item with an empty id. Repeated rows give repeated
    results. The benchmark goes to the tasks in blocks of :data:`ITEMS` items, read one at a time.
    """
    context, rows, blocks = docs.sparkSession.sparkContext, benchmark.select("item_id", "text").toLocalIterator(), []
    while block := [tuple(r) for r in islice(rows, ITEMS)]:
        blocks.append(context.broadcast(Phrases(block)))

    def start():
        def work(texts):
            texts = [words(t) for t in texts]
            hit = [np.zeros(0, np.int8)] * len(texts)
            items: list[set[str]] = [set() for _ in texts]
            for block in blocks:
                for t, first, end, found in block.value.find(texts):
                    if not len(hit[t]):
                        hit[t] = np.zeros(len(texts[t]) + 1, np.int8)
                    hit[t][first:end] = 1
                    items[t] |= found
            spans = [np.flatnonzero(np.diff(h, prepend=0)).reshape(-1, 2).tolist() for h in hit]
            return ([len(t) for t in texts], [[{"start": a, "end": b} for a, b in s] for s in spans],
                    [sorted(i) for i in items])

        return work

    return map_texts(docs, "n_words long, spans array<struct<start: long, end: long>>, items array<string>", start, keep)


def words_hit() -> Column:
    """Of a result of :func:`find_passages`: how many words its spans cover."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def contaminated() -> Column:
    """Of a result of :func:`find_passages`: whether benchmark passages make up 5% of the words or more."""
    return (words_hit() > 0) & (20 * words_hit() >= F.col("n_words"))
