"""Gradient-boosted decision trees in flat numpy arrays.

Every tree is a full binary tree in heap order (the children of node i are
2i + 1 and 2i + 2), so scoring a batch walks all rows through all trees with
one array lookup per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """``feature`` and ``threshold`` are (trees, inner nodes), ``value`` is (trees, leaves)."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        tree = np.arange(len(self.feature))
        node = np.zeros((len(x), len(self.feature)), np.int64)
        inner = self.feature.shape[1]
        while len(x) and len(tree) and node[0, 0] < inner:
            right = np.take_along_axis(x, self.feature[tree, node], 1) > self.threshold[tree, node]
            node = 2 * node + 1 + right
        total = self.base + self.value[tree, node - inner].sum(1) if len(tree) else np.full(len(x), self.base)
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, monotone: dict[int, int] | None = None, rounds: int = 60, depth: int = 4,
              rate: float = 0.2, bins: int = 64, ridge: float = 1.0) -> Trees:
    """Boost ``rounds`` trees on the logistic loss.

    ``monotone`` maps a feature to +1 (the score never falls as it grows) or
    -1 (it never rises).  A split that breaks the direction is refused, and the
    values below a split stay on their side of its middle.
    """
    n, width = x.shape
    limits = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(0) for f in range(width)]
    binned = np.stack([np.searchsorted(limits[f], x[:, f], side="left") for f in range(width)], 1)
    direction = np.array([(monotone or {}).get(f, 0) for f in range(width)])
    share = (y.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    total, inner = np.full(n, base), 2**depth - 1
    features, thresholds, values = [], [], []
    for _ in range(rounds if n else 0):
        p = 1 / (1 + np.exp(-total))
        slope, curve = p - y, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            best = np.full(count, 1e-6)
            for f in range(width):
                if not len(limits[f]):
                    continue
                cell, size = (node - first) * bins + binned[:, f], count * bins
                g = np.bincount(cell, slope, size).reshape(count, bins).cumsum(1)
                h = np.bincount(cell, curve, size).reshape(count, bins).cumsum(1)
                bound = low[first:first + count, None], high[first:first + count, None]
                left = np.clip(-g / (h + ridge), *bound)
                right = np.clip(-(g[:, -1:] - g) / (h[:, -1:] - h + ridge), *bound)
                whole = g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                gain = g**2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge) - whole
                gain[(h < 1) | (h[:, -1:] - h < 1) | (direction[f] * (right - left) < 0)] = 0
                gain[:, len(limits[f]):] = 0
                cut = gain.argmax(1)
                for i in np.flatnonzero(gain[np.arange(count), cut] > best):
                    best[i], at = gain[i, cut[i]], first + i
                    feature[at], threshold[at] = f, limits[f][cut[i]]
                    low[2 * at + 1], high[2 * at + 1] = low[at], high[at]
                    low[2 * at + 2], high[2 * at + 2] = low[at], high[at]
                    if direction[f]:
                        middle = (left[i, cut[i]] + right[i, cut[i]]) / 2
                        upper, lower = (high, low) if direction[f] > 0 else (low, high)
                        upper[2 * at + 1], lower[2 * at + 2] = middle, middle
            for at in range(first, first + count):
                if threshold[at] == np.inf:
                    low[[2 * at + 1, 2 * at + 2]], high[[2 * at + 1, 2 * at + 2]] = low[at], high[at]
            node = 2 * node + 1 + (x[np.arange(n), feature[node]] > threshold[node])
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
        value = rate * np.clip(-g / (h + ridge), low[inner:], high[inner:])
        total += value[leaf]
        features.append(feature), thresholds.append(threshold), values.append(value)
    shape = (len(features), inner)
    return Trees(np.array(features, np.int64).reshape(shape), np.array(thresholds, float).reshape(shape),
                 np.array(values, float).reshape(len(features), inner + 1), base)
