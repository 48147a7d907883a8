"""Shingle sets and the T-occurrence search that links those of a high Jaccard similarity."""

from __future__ import annotations

import heapq
import math
from collections import Counter

import numpy as np
import xxhash

#: Words in a shingle.
WORDS = 5
#: Two sets link when 100 * intersection >= SIMILARITY * union.
SIMILARITY = 80
#: How much dearer a probe of a long list is than a step of the merge.
PROBE_COST = 0.01

_POWERS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(1, WORDS + 1)], np.uint64)


def shingles(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``text``.

    Words lie between ASCII white space, A-Z in lower case. A text of fewer words than a shingle has,
    but not none, is one shingle as a whole.
    """
    words = text.encode().lower().split()
    if len(words) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - WORDS + 1
    mixed = hashes[:n] * _POWERS[0]
    for k in range(1, WORDS):
        mixed += hashes[k:k + n] * _POWERS[k]
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def links(sets: list[np.ndarray], groups: list[int]) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all that can be connected.

    ``groups`` numbers the sets that are known to be connected. For each set, documents that
    share enough shingles are searched in the inverted lists: the longest lists are put
    aside, the short ones merged with a heap, and what occurs often enough in them is looked up
    in the long ones by binary search. The search ends when one group is left.
    """
    root = {g: g for g in groups}

    def find(g: int) -> int:
        while root[g] != g:
            root[g] = g = root[root[g]]
        return g

    left = len(root)
    if left < 2:
        return []
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    joined = np.concatenate(sets)
    order = np.argsort(joined, kind="stable")
    joined, owner = joined[order], owner[order]
    shared = joined[1:] == joined[:-1]
    if not shared.any():
        return []
    found = []
    main = Counter(groups).most_common(1)[0][0]  # its sets are found by those of other groups
    for q, own in enumerate(sets):
        if left == 1:
            break
        if groups[q] == main:
            continue
        need = -(-SIMILARITY * len(own) // 100)
        low, high = np.searchsorted(joined, own), np.searchsorted(joined, own, side="right")
        by_length = np.argsort(low - high)
        longest = int((high - low).max(initial=1))
        aside = min(need - 1, int(need / (PROBE_COST * math.log2(longest + 1) + 1)))
        long, short = by_length[:aside], by_length[aside:]
        merged = heapq.merge(*(owner[low[i]:high[i]].tolist() for i in short if high[i] - low[i] > 1))
        count = Counter(merged)
        others = np.array([c for c, n in count.items() if c != q and n >= need - aside and find(groups[c]) != find(groups[q])],
                          np.int64)
        both = np.array([count[c] for c in others], np.int64)
        for i in long if len(others) else ():
            entries = owner[low[i]:high[i]]
            both += entries[np.minimum(np.searchsorted(entries, others), len(entries) - 1)] == others
        for c in others[100 * both >= SIMILARITY * (len(own) + sizes[others] - both)]:
            a, b = find(groups[q]), find(groups[c])
            if a != b:
                root[a] = b
                left -= 1
                found.append((q, int(c)))
    return found
