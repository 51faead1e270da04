"""Gradient-boosted trees on binned features, small enough to read.

A fitted model is a handful of arrays: every tree is a complete binary tree whose nodes are
stored level by level, so numpy walks all rows through a tree with ``depth`` array lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``limit`` per inner node, ``value`` per leaf; one row per tree."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    base: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            while inner and node[:1].size and node[0] < inner:  # all rows are on the same level
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += value[node - inner]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, least: float = 2.0) -> Trees:
    """Boost ``trees`` trees on the log-loss of ``y`` (0 to 1).

    Features are cut into at most 64 bins by quantiles; a level is grown from histograms of the
    gradients and curvatures per node, feature and bin.  Both sides of a split need a curvature
    of ``least`` / 4 in all.  Without rows every probability is a half.
    """
    share = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if len(y) else 0.5
    base, inner, leaves = float(np.log(share / (1 - share))), 2**depth - 1, 2**depth
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)), base)
    if len(y) == 0 or y.min() == y.max():
        return Trees(model.feature[:0], model.limit[:0], model.value[:0], base)
    width = x.shape[1]
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(edges[f], x[:, f], side="left") for f in range(width)])  # x <= edge[b] is bin b
    margin = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            best_gain, best = np.full(count, 1e-6), [None] * count
            for f in range(width):
                at = (node - first) * BINS + binned[f]
                g = np.bincount(at, slope, count * BINS).reshape(count, BINS).cumsum(1)
                h = np.bincount(at, curve, count * BINS).reshape(count, BINS).cumsum(1)
                gr, hr = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + 1) + gr**2 / (hr + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain = np.where((h >= least / 4) & (hr >= least / 4), gain, 0)[:, : len(edges[f])]
                if gain.shape[1]:
                    for n in np.flatnonzero(gain.max(1) > best_gain):
                        cut = int(gain[n].argmax())
                        best_gain[n], best[n] = gain[n, cut], (f, edges[f][cut])
            for n, split in enumerate(best):
                if split:
                    model.feature[t, first + n], model.limit[t, first + n] = split
            node = 2 * node + 1 + (x[np.arange(len(y)), model.feature[t, node]] > model.limit[t, node])
        leaf = node - inner
        model.value[t] = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, curve, leaves) + 1)
        margin += model.value[t, leaf]
    return model
