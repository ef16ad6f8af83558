"""Small gradient-boosted trees for tables of numbers.

Trees are trained on a bounded sample on the driver and are all of one depth,
so a model is three plain arrays: which feature a node looks at, its
threshold, and the leaves.  It scores with numpy or as a Spark column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_WEIGHT = 1.0
PULL = 1.0


@dataclass
class Trees:
    """Node k of a tree has children 2k+1 (feature <= threshold) and 2k+2; leaves follow in order."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        count, inner = self.feature.shape
        trees, node = np.arange(count), np.zeros((len(x), count), np.int64)
        while node.size and node[0, 0] < inner:
            value = np.take_along_axis(x, self.feature[trees, node], axis=1)
            node = 2 * node + 1 + (value > self.threshold[trees, node])
        return self.start + self.leaf[trees, node - inner].sum(axis=1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(x)))

    def column(self, features: Sequence[Column]) -> Column:
        """The same log odds as a Spark expression."""
        def walk(tree: int, node: int) -> Column:
            inner = self.feature.shape[1]
            if node >= inner:
                return F.lit(float(self.leaf[tree, node - inner]))
            if np.isinf(self.threshold[tree, node]):
                return walk(tree, 2 * node + 1)
            test = features[self.feature[tree, node]] <= float(self.threshold[tree, node])
            return F.when(test, walk(tree, 2 * node + 1)).otherwise(walk(tree, 2 * node + 2))
        total = F.lit(self.start)
        for tree in range(len(self.feature)):
            total = total + walk(tree, 0)
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, directions: Sequence[int] | None = None, count: int = 60,
              depth: int = 3, rate: float = 0.2, bins: int = 64) -> Trees:
    """Boosted trees for the probability that y is 1.

    directions has one number per feature: 1 if a higher value may only raise
    the score, -1 if it may only lower it, 0 if it is free.  A split against
    its direction is not made, and the values on either side stay on their
    side of the middle in all later splits.
    """
    rows, width = x.shape
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    codes = np.column_stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)])
    allowed = np.arange(bins)[None, :] < np.array([len(e) for e in edges])[:, None]
    way = np.zeros(width) if directions is None else np.array(directions, float)
    share = min(max(float(y.mean()), 1e-4), 1 - 1e-4)
    start = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    feature, threshold = np.zeros((count, inner), np.int64), np.full((count, inner), np.inf)
    leaf, margin = np.zeros((count, inner + 1)), np.full(rows, start)

    for tree in range(count):
        p = 1 / (1 + np.exp(-margin))
        slope, weight = p - y, p * (1 - p)
        node, low, high = np.zeros(rows, np.int64), np.array([-np.inf]), np.array([np.inf])
        value = np.zeros(1)
        for level in range(depth):
            nodes = 2**level
            place = (node[:, None] * width + np.arange(width)) * bins + codes
            def total(w):
                sums = np.bincount(place.ravel(), np.repeat(w, width), nodes * width * bins)
                return sums.reshape(nodes, width, bins).cumsum(axis=2)
            g, h = total(slope), total(weight)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            lows, highs = low[:, None, None], high[:, None, None]
            left = np.clip(-g / (h + PULL), lows, highs)
            right = np.clip(-(g_all - g) / (h_all - h + PULL), lows, highs)
            whole = np.clip(-g_all / (h_all + PULL), lows, highs)
            def cost(g, h, v):
                return g * v + (h + PULL) * v * v / 2
            gain = cost(g_all, h_all, whole) - cost(g, h, left) - cost(g_all - g, h_all - h, right)
            ok = allowed & (h >= LEAST_WEIGHT) & (h_all - h >= LEAST_WEIGHT) & (way[:, None] * (right - left) >= 0)
            gain = np.where(ok, gain, -np.inf).reshape(nodes, -1)
            best = gain.argmax(axis=1)
            f, b = np.divmod(best, bins)
            split = gain[np.arange(nodes), best] > 1e-9
            at = nodes - 1 + np.arange(nodes)
            feature[tree, at] = np.where(split, f, 0)
            threshold[tree, at] = [edges[i][j] if s else np.inf for i, j, s in zip(f, b, split)]
            side = split[node] & (codes[np.arange(rows), f[node]] > b[node])
            node = 2 * node + side
            pick = (np.arange(nodes), f, b)
            same = whole[:, 0, 0]
            v_left, v_right = np.where(split, left[pick], same), np.where(split, right[pick], same)
            middle, turn = (v_left + v_right) / 2, np.where(split, way[f], 0)
            low = np.column_stack([np.where(turn < 0, middle, low), np.where(turn > 0, middle, low)]).ravel()
            high = np.column_stack([np.where(turn > 0, middle, high), np.where(turn < 0, middle, high)]).ravel()
            value = np.column_stack([v_left, v_right]).ravel()
        leaf[tree] = rate * value
        margin += leaf[tree, node]
    return Trees(feature, threshold, leaf, start)
