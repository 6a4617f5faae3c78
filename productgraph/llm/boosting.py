"""Gradient-boosted trees on binned features, kept as flat node arrays.

Every tree is a complete binary tree of one depth, stored in heap order: the
children of node i are 2i+1 and 2i+2.  Scoring moves all rows down one level
at a time with array look-ups, with no branch taken per row.  Training works on
a bounded sample held in memory; gradients are summed per bin with
``np.bincount``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class FlatTrees:
    """``features`` and ``thresholds``: (trees, inner nodes); ``leaves``: (trees, leaves)."""

    start: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row; a missing value goes left."""
        total = np.full(len(rows), self.start)
        inner, each = self.features.shape[1], np.arange(len(rows))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[each, features[node]] > thresholds[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def _bin_edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def train(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 48,
          rate: float = 0.15, ridge: float = 1.0, least: float = 0.07, monotone: dict[int, int] | None = None) -> FlatTrees:
    """Fit ``labels`` (0 or 1) with Newton steps on the logistic loss.

    ``monotone`` maps a feature to +1 or -1: with all else equal the score
    never falls (or never rises) as that feature grows.  A split against the
    direction isn't taken, and the two sides of a split on such a feature are
    held on either side of their midpoint all the way down.  The smallest sum of
    second derivatives that a side may have is ``least`` times the square root
    of that of all rows, so a small sample is split too.  Without rows, or with
    one class only, the trees are empty and every row gets the class share.
    """
    inner = 2 ** depth - 1
    n, width = rows.shape
    share = (labels.sum() + 0.5) / (n + 1)
    start = float(np.log(share / (1 - share)))
    if n == 0 or labels.min() == labels.max():
        return FlatTrees(start, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = [_bin_edges(rows[:, f], bins) for f in range(width)]
    binned = np.column_stack([np.searchsorted(e, rows[:, f], "left") for f, e in enumerate(edges)])
    signs = np.zeros(width)
    for feature, sign in (monotone or {}).items():
        signs[feature] = sign
    total = np.full(n, start)
    least *= np.sqrt(n * share * (1 - share))
    out = FlatTrees(start, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                    np.zeros((trees, inner + 1)))
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)                             # place within the level
        low, high = np.full(1, -np.inf), np.full(1, np.inf)      # allowed values below each node
        for level in range(depth):
            size, best = 2 ** level, _best_splits(binned, node, slope, bend, 2 ** level, edges, signs,
                                                  low, high, ridge, least)
            feature, cut, middle = best
            at = size - 1 + np.arange(size)
            out.features[t, at] = feature
            taken = cut >= 0
            out.thresholds[t, at[taken]] = [edges[f][c] for f, c in zip(feature[taken], cut[taken])]
            low, high = np.repeat(low, 2), np.repeat(high, 2)
            up, down = taken & (signs[feature] > 0), taken & (signs[feature] < 0)
            high[::2][up], low[1::2][up] = middle[up], middle[up]
            low[::2][down], high[1::2][down] = middle[down], middle[down]
            right = taken[node] & (binned[np.arange(n), feature[node]] > cut[node])
            node = 2 * node + right
        leaf = np.clip(np.bincount(node, slope, inner + 1) / (np.bincount(node, bend, inner + 1) + ridge), low, high)
        out.leaves[t] = rate * leaf
        total += out.leaves[t][node]
    return out


def _best_splits(binned, node, slope, bend, size, edges, signs, low, high, ridge, least):
    """For each node of a level: the best feature, its last bin on the left (-1: no split), the midpoint."""
    gain = np.zeros(size)
    feature, cut, middle = np.zeros(size, np.int64), np.full(size, -1), np.zeros(size)
    for f, e in enumerate(edges):
        if not len(e):
            continue
        key = node * (len(e) + 1) + binned[:, f]
        g = np.bincount(key, slope, size * (len(e) + 1)).reshape(size, -1)
        h = np.bincount(key, bend, size * (len(e) + 1)).reshape(size, -1)
        gl, hl = g.cumsum(1)[:, :-1], h.cumsum(1)[:, :-1]
        gr, hr = g.sum(1, keepdims=True) - gl, h.sum(1, keepdims=True) - hl
        left = np.clip(gl / (hl + ridge), low[:, None], high[:, None])
        right = np.clip(gr / (hr + ridge), low[:, None], high[:, None])
        whole = (gl + gr) ** 2 / (hl + hr + ridge)
        won = 2 * gl * left - (hl + ridge) * left ** 2 + 2 * gr * right - (hr + ridge) * right ** 2 - whole
        won[(hl < least) | (hr < least) | (signs[f] * (right - left) < 0)] = 0
        k = won.argmax(1)
        each = np.arange(size)
        better = won[each, k] > gain + 1e-9
        gain[better], feature[better], cut[better] = won[each, k][better], f, k[better]
        middle[better] = ((left + right) / 2)[each, k][better]
    return feature, cut, middle
