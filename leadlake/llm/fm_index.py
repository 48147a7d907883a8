"""An FM-index over a sequence of word numbers, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

#: Every how many words of a run the position of a suffix is stored.
SAMPLED = 8


class FMIndex:
    """Index of ``words``, in which numbers from 1 are words and 0 separates runs.

    Suffixes are sorted by doubling. A wavelet tree over the Burrows-Wheeler transform
    answers how often a word occurs before a row; it has one level for each bit of the
    largest number. Suffix positions are stored for every :data:`SAMPLED`-th word of a
    run, its first included, so a search for a position never leaves its run.
    """

    def __init__(self, words: np.ndarray):
        words = np.append(words, 0)  # so that every word stands before some suffix
        n = len(words)
        at = np.arange(n)
        breaks = words == 0
        order = np.where(breaks, np.cumsum(breaks), words + np.count_nonzero(breaks))
        step = 1
        suffixes = np.argsort(order, kind="stable")
        while True:  # order: rank of each suffix by its first `step` words
            changed = np.diff(order[suffixes]) != 0
            order[suffixes] = np.concatenate(([1], 1 + np.cumsum(changed)))[:n]
            if changed.all():
                break
            behind = np.zeros(n, np.int64)
            behind[:-step] = order[step:]
            order = order * (n + 1) + behind
            suffixes = np.argsort(order, kind="stable")
            step *= 2
        self.size = n
        self.before = before = words[suffixes - 1]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(words))))
        self.levels = []
        for bit in reversed(range(int(words.max(initial=0)).bit_length())):
            ones = (before >> bit) & 1
            self.levels.append((bit, np.concatenate(([0], np.cumsum(ones)))))
            before = np.concatenate((before[ones == 0], before[ones == 1]))
        run_start = np.maximum.accumulate(np.where(breaks, at + 1, 0))
        stored = (at - run_start) % SAMPLED == 0
        self.stored = stored[suffixes]
        self.positions = np.where(self.stored, suffixes, -1)

    def _rank(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often ``word`` stands in the transform before ``row``, for each pair."""
        start = np.zeros_like(row)
        for bit, ones in self.levels:
            zeros = self.size - ones[-1]
            one = (word >> bit) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            row = np.where(one, zeros + ones[row], row - ones[row])
        return row - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end row of the suffixes that start with each phrase (rows of one length)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size, np.int64)
        live = np.flatnonzero((phrases < len(self.first) - 1).all(axis=1))
        high[np.setdiff1d(np.arange(len(phrases)), live)] = 0
        for column in reversed(range(phrases.shape[1])):
            word = phrases[live, column]
            low[live] = self.first[word] + self._rank(word, low[live])
            high[live] = self.first[word] + self._rank(word, high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the sequence the suffixes of ``rows`` start."""
        found, rows, steps = np.zeros(len(rows), np.int64), rows.copy(), 0
        open_ = np.arange(len(rows))
        while len(open_):
            here = self.stored[rows[open_]]
            found[open_[here]] = self.positions[rows[open_[here]]] + steps
            open_ = open_[~here]
            word = self.before[rows[open_]]
            rows[open_] = self.first[word] + self._rank(word, rows[open_])
            steps += 1
        return found
