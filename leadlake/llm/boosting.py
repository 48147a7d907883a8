"""Gradient-boosted trees for two classes, in numpy."""

from __future__ import annotations

import numpy as np

#: Trees, their depth, thresholds tried for a feature, and step size.
TREES, DEPTH, THRESHOLDS, RATE = 40, 4, 24, 0.3


class BoostedTrees:
    """Complete trees stored by level; a row goes right where its feature is above the threshold."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        self.features = np.zeros((TREES, 2 ** DEPTH - 1), np.int64)
        self.thresholds = np.full((TREES, 2 ** DEPTH - 1), np.inf)
        self.leaves = np.zeros((TREES, 2 ** DEPTH))
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, THRESHOLDS + 1)[:-1])) for c in features.T]
        bins = np.stack([np.searchsorted(t, c) for t, c in zip(cuts, features.T)], axis=1)
        odds = np.zeros(len(labels))
        for tree in range(TREES):
            chance = 1 / (1 + np.exp(-odds))
            slope, curve, node = labels - chance, chance * (1 - chance), np.zeros(len(labels), np.int64)
            for at in range(2 ** DEPTH - 1):
                rows = np.flatnonzero(node == at)
                feature, cut = self._split(bins[rows], slope[rows], curve[rows], cuts)
                if feature is not None:
                    self.features[tree, at], self.thresholds[tree, at] = feature, cuts[feature][cut]
                node[rows] = 2 * at + 1 + (features[rows, self.features[tree, at]] > self.thresholds[tree, at])
            leaf = node - (2 ** DEPTH - 1)
            size = 2 ** DEPTH
            self.leaves[tree] = RATE * np.bincount(leaf, slope, size) / (np.bincount(leaf, curve, size) + 1)
            odds += self.leaves[tree][leaf]

    @staticmethod
    def _split(bins, slope, curve, cuts):
        best = (1e-3, None, None)
        if len(bins) > 1:
            whole = slope.sum() ** 2 / (curve.sum() + 1)
            for f, t in enumerate(cuts):
                s = np.cumsum(np.bincount(bins[:, f], slope, len(t) + 1))
                c = np.cumsum(np.bincount(bins[:, f], curve, len(t) + 1))
                gain = s[:-1] ** 2 / (c[:-1] + 1) + (s[-1] - s[:-1]) ** 2 / (c[-1] - c[:-1] + 1) - whole
                if gain.max() > best[0]:
                    best = (gain.max(), f, int(gain.argmax()))
        return best[1:]

    def odds(self, features: np.ndarray) -> np.ndarray:
        """Log odds of label 1 for each row."""
        total, every = np.zeros(len(features)), np.arange(len(features))
        for f, t, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(features), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (features[every, f[node]] > t[node])
            total += leaves[node - (2 ** DEPTH - 1)]
        return total
