"""Gradient-boosted decision trees on histograms, for two classes.

Every tree is a full binary tree in flat arrays: the children of node ``i`` are
``2 * i + 1`` and ``2 * i + 2``. All rows walk down a tree at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """``feature`` and ``cut`` of the inner nodes and ``value`` of the leaves, one row a tree."""

    start: float
    depth: int
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of class 1 for each row."""
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for feature, cut, value in zip(self.feature, self.cut, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > cut[node])
            total += value[node - len(feature)]
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        return 1 / (1 + np.exp(-np.clip(self.margin(rows), -50, 50)))


def fit(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    bins: int = 64,
    rate: float = 0.2,
    smoothing: float = 2.0,
) -> BoostedTrees:
    """Fit trees to the logistic loss.

    Features are cut at their quantiles into at most ``bins`` bins. Each level
    of a tree is found from sums of gradients over (node, bin), so the time
    does not depend on the number of different values. With no rows, or with
    one class only, the model answers a constant probability.
    """
    rows, labels = np.asarray(rows, np.float32), np.asarray(labels, np.float64)
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    inner, leaves = 2**depth - 1, 2**depth
    model = BoostedTrees(float(np.log(share / (1 - share))), depth, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)))
    if len(np.unique(labels)) < 2:
        return model
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for column in rows.T]
    binned = [np.searchsorted(c, column, "left") for c, column in zip(cuts, rows.T, strict=True)]
    score = np.full(len(rows), model.start)
    kept = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = p - labels, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        feature, cut = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f, (bin_of, edges) in enumerate(zip(binned, cuts, strict=True)):
                key = (node - first) * bins + bin_of
                g = np.bincount(key, slope, width * bins).reshape(width, bins).cumsum(1)
                h = np.bincount(key, bend, width * bins).reshape(width, bins).cumsum(1)
                gain = g**2 / (h + smoothing) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + smoothing) - g[:, -1:] ** 2 / (h[:, -1:] + smoothing)
                gain = gain[:, : len(edges)]
                if not gain.shape[1]:
                    continue
                at = gain.argmax(1)
                top = gain[np.arange(width), at]
                for k in np.flatnonzero(top > best):
                    best[k], feature[first + k], cut[first + k] = top[k], f, edges[at[k]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > cut[node])
        leaf = node - inner
        value = -rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, bend, leaves) + smoothing)
        score += value[leaf]
        kept.append((feature, cut, value))
    model.feature, model.cut, model.value = (np.array(x) for x in zip(*kept, strict=True))
    return model
