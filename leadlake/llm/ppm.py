"""Prediction by partial matching: a byte-context trie compiled to a table of log probabilities."""

from __future__ import annotations

import numpy as np

#: Bytes of context.
ORDER = 3
#: Stands for the place of a context that the table leaves out.
RARE = -1
NONE = np.zeros(0, np.int64)


class ByteContexts:
    """How likely each byte is after the bytes before it, learned from counts of four bytes in a row.

    The counts are a trie of contexts of 3, 2, 1 and no bytes. A byte is predicted by the longest
    context that has been seen. What a context has not seen before costs an escape (method C:
    as likely as the number of different bytes seen there) to the next shorter one, where
    the bytes already ruled out are excluded; below the empty context the remaining
    byte values are equally likely.

    Contexts of three bytes may be left out of the table as ``rare``. :meth:`follow` then predicts after them.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray, rare: np.ndarray = NONE, rest: np.ndarray = NONE,
                 rest_counts: np.ndarray = NONE):
        """``codes`` holds four bytes each as one number, the first in its highest bits.

        ``rare`` are the three bytes of each context left out, ``rest`` the last three bytes of the runs that begin with one.
        """
        parts, rare, shorter_runs = _bytes(codes, 4), _bytes(rare, 3), _bytes(rest, 3)
        seen = np.unique(np.concatenate((parts.ravel(), rare.ravel(), shorter_runs.ravel())))
        self.other = len(seen)  # the class of bytes never seen
        self.classes = np.full(256, self.other, np.int64)
        self.classes[seen] = np.arange(len(seen))
        parts, width = self.classes[parts], self.other + 1
        shorter_runs = np.concatenate((parts[:, 1:], self.classes[shorter_runs]))
        powers = width ** np.arange(ORDER)[::-1]
        tables, self.node = [], np.zeros(width ** ORDER, np.int32)
        chain: list[tuple[np.ndarray, np.ndarray]] = []
        for order in range(ORDER + 1):
            runs, n = (parts, counts) if order == ORDER else (shorter_runs, np.concatenate((counts, rest_counts)))
            context = runs[:, -1 - order:-1] @ powers[ORDER - order:]
            names, rows = np.unique(context, return_inverse=True)
            shorter = np.zeros((len(names), self.other), np.float32)
            np.add.at(shorter, (rows, runs[:, -1]), n)
            chain.insert(0, (names, shorter))
            start = sum(map(len, tables))
            tables.append(self._logs(names, chain, width))
            size = width ** order
            lookup = np.full(size, -1)
            lookup[names] = start + np.arange(len(names))
            every = self.node.reshape(-1, size)
            every[:, names] = lookup[names]
        self.logs = np.concatenate(tables) if len(seen) else np.full((1, 1), -np.log10(256), np.float32)
        self.chain = chain[1:] if len(rare) else []
        self.node[self.classes[rare] @ powers] = RARE

    def _logs(self, names: np.ndarray, chain: list[tuple[np.ndarray, np.ndarray]], width: int) -> np.ndarray:
        """Log probabilities of all byte classes in the contexts ``names``, shorter ones by escape."""
        out = np.zeros((len(names), width), np.float32)
        for at in range(0, len(names), 4096):
            part = names[at:at + 4096]
            left = np.ones((len(part), self.other), bool)
            escape = np.zeros(len(part))
            made = np.zeros((len(part), width))
            for level, (known, counts) in enumerate(chain):
                row = np.searchsorted(known, part % width ** (len(chain) - 1 - level))
                here = counts[row] * left
                kinds = np.count_nonzero(here, axis=1)
                total = here.sum(axis=1) + kinds
                some = kinds > 0
                with np.errstate(divide="ignore"):
                    logs = np.log10(here / np.maximum(total, 1)[:, None]) + escape[:, None]
                    escape = escape + np.where(some, np.log10(np.maximum(kinds, 1) / np.maximum(total, 1)), 0)
                made[:, :self.other] = np.where(here > 0, logs, made[:, :self.other])
                left &= here == 0
            rest = np.log10(np.maximum(256 - self.other + left.sum(axis=1), 1))
            made[:, :self.other] = np.where(left, (escape - rest)[:, None], made[:, :self.other])
            made[:, self.other] = escape - rest
            out[at:at + 4096] = made
        return out

    def follow(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log probability of the last of each four bytes, given all that has followed the rare contexts among ``codes``.

        A count of 0 stands for a run that is only asked for.
        """
        parts, width = self.classes[_bytes(codes, 4)], self.other + 1
        names, rows = np.unique(parts[:, :ORDER] @ width ** np.arange(ORDER)[::-1], return_inverse=True)
        own, some = np.zeros((len(names), self.other), np.float32), counts > 0
        np.add.at(own, (rows[some], parts[some, ORDER]), counts[some])
        return self._logs(names, [(names, own), *self.chain], width)[rows, parts[:, ORDER]]

    def log10(self, data: bytes) -> tuple[float, np.ndarray]:
        """Log probability of the bytes, each given those before it, and the runs of four that end after a rare context.

        The last bytes of those runs aren't part of the sum.
        """
        total, width, left = 0.0, self.other + 1, []
        for at in range(0, len(data), 1 << 20):
            part = self.classes[np.frombuffer(data[max(0, at - ORDER):at + (1 << 20)], np.uint8)]
            new = min(len(data) - at, 1 << 20)
            part = np.concatenate((np.full(ORDER + new - len(part), self.other), part))
            context = (part[:new] * width + part[1:new + 1]) * width + part[2:new + 2]
            node = self.node[context]
            logs = self.logs[node, part[ORDER:]]
            if len(rare := np.flatnonzero(node == RARE)):
                logs[rare] = 0
                raw = np.frombuffer(data, np.uint8)
                left.append(sum(raw[rare + at - back].astype(np.int64) << 8 * back for back in range(ORDER + 1)))
            total += float(logs.sum(dtype=np.float64))
        return total, np.concatenate(left) if left else NONE


def _bytes(codes: np.ndarray, size: int) -> np.ndarray:
    """The bytes of each number, the highest first."""
    return np.stack([(codes >> 8 * back) & 255 for back in reversed(range(size))], axis=1).astype(np.int64)


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All runs of four bytes in the texts as numbers, and how often each occurs."""
    codes = []
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
        if len(data) > ORDER:
            codes.append((data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:])
    return np.unique(np.concatenate(codes), return_counts=True) if codes else (np.zeros(0, np.uint32), np.zeros(0, int))
