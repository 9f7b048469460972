"""Gradient-boosted trees on histograms, in numpy, for small labelled samples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete trees of equal depth as flat arrays; node i has the children 2i+1 and 2i+2."""

    base: float
    features: np.ndarray  # trees x inner nodes
    limits: np.ndarray  # a row goes right if its value is above the limit
    leaves: np.ndarray  # trees x leaves

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.features.shape[1]
        for feature, limit, leaf in zip(self.features, self.limits, self.leaves, strict=True):
            node = np.zeros(len(x), np.int64)
            while inner and node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, damping: float = 1.0) -> BoostedTrees:
    """Boosted trees for labels ``y`` (0 or 1) with logistic loss.

    Without rows, or with one label only, the model has no trees and returns
    the smoothed share of label 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    inner, leaves = 2**depth - 1, 2**depth
    if len(np.unique(y)) < 2:
        return BoostedTrees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)))
    n, width = x.shape
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.column_stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)])
    cells = binned + np.arange(width) * bins
    score = np.full(n, base)
    features, limits, values = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves))
    for tree in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * bins) + cells).ravel()
            shape = (count, width, bins)
            g = np.bincount(at, np.repeat(slope, width), count * width * bins).reshape(shape).cumsum(2)
            h = np.bincount(at, np.repeat(bend, width), count * width * bins).reshape(shape).cumsum(2)
            all_g, all_h = g[..., -1:], h[..., -1:]
            gain = g**2 / (h + damping) + (all_g - g) ** 2 / (all_h - h + damping) - all_g**2 / (all_h + damping)
            for f, e in enumerate(edges):
                gain[:, f, len(e) :] = -1
            best = gain.reshape(count, -1).argmax(1)
            for k in np.flatnonzero(gain.reshape(count, -1).max(1) > 1e-9):
                features[tree, first + k], cut = divmod(int(best[k]), bins)
                limits[tree, first + k] = edges[features[tree, first + k]][cut]
            node = 2 * node + 1 + (x[np.arange(n), features[tree, node]] > limits[tree, node])
        leaf = node - inner
        values[tree] = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, bend, leaves) + damping)
        score += values[tree, leaf]
    return BoostedTrees(base, features, limits, values)
