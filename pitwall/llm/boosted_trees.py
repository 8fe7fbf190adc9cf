"""Gradient-boosted trees on histograms, kept as flat arrays that numpy walks for many rows at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 64


class Trees(NamedTuple):
    """All trees of a model. Node n of a tree has the children 2n + 1 and 2n + 2.

    A row goes right where its value of the node's feature exceeds the threshold. Leaves hold the
    scores; all trees are equally deep, and a node that was not split sends every row left.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        score = np.full(len(rows), self.base)
        every, splits = np.arange(len(rows)), self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while splits and node[:1].size and node[0] < splits:
                node = 2 * node + 1 + (rows[every, features[node]] > thresholds[node])
            score += leaves[node - splits]
        return 1 / (1 + np.exp(-score))


def train(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
    least_rows: int = 10, shrink: float = 1.0,
) -> Trees:
    """Fit trees to labels of 0 and 1 by logistic loss.

    Each feature is cut at up to 63 quantiles. Each level adds up gradients by node and bin and
    takes the split with the best gain in every node. Without rows the model always says 0.5; with
    labels of one kind it says close to that kind.
    """
    splits = (1 << depth) - 1
    features = np.zeros((trees, splits), np.int64)
    thresholds = np.full((trees, splits), np.inf)
    leaves = np.zeros((trees, splits + 1))
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    if not len(labels) or labels.min() == labels.max():
        return Trees(base, features[:0], thresholds[:0], leaves[:0])
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for column in rows.T]
    bins = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, rows.T)], 1)
    count, width = rows.shape
    columns = np.arange(width) * BINS
    score = np.full(count, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = labels - p, p * (1 - p)
        node = np.zeros(count, np.int64)
        for level in range(depth):
            first, nodes = (1 << level) - 1, 1 << level
            cell = ((node - first)[:, None] * (width * BINS) + columns + bins).ravel()
            size = nodes * width * BINS
            g, h, n = (
                np.bincount(cell, np.repeat(x, width), size).reshape(nodes, width, BINS).cumsum(2)
                for x in (gradient, weight, np.ones(count))
            )
            all_g, all_h, all_n = g[..., -1:], h[..., -1:], n[..., -1:]
            gain = g**2 / (h + shrink) + (all_g - g) ** 2 / (all_h - h + shrink) - all_g**2 / (all_h + shrink)
            gain[(n < least_rows) | (all_n - n < least_rows)] = 0
            best = gain.reshape(nodes, -1).argmax(1)
            for i, at in enumerate(best):
                feature, cut = divmod(int(at), BINS)
                if gain[i, feature, cut] > 1e-9:
                    features[t, first + i], thresholds[t, first + i] = feature, cuts[feature][cut]
            own = features[t, node]
            node = 2 * node + 1 + (rows[np.arange(count), own] > thresholds[t, node])
        leaf = node - splits
        leaves[t] = rate * np.bincount(leaf, gradient, splits + 1) / (np.bincount(leaf, weight, splits + 1) + shrink)
        score += leaves[t, leaf]
    return Trees(base, features, thresholds, leaves)
