"""Gradient-boosted regression trees for a yes-or-no target, on numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Complete binary trees; node i has the children 2i + 1 and 2i + 2."""

    start: float
    depth: int
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def _leaves(self, tree: tuple[np.ndarray, ...], rows: np.ndarray) -> np.ndarray:
        feature, threshold, _ = tree
        node = np.zeros(len(rows), np.int64)
        for _ in range(self.depth):
            above = rows[np.arange(len(rows)), feature[node]] > threshold[node]
            node = 2 * node + 1 + above
        return node

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Probability of a yes per row of features."""
        total = np.full(len(rows), self.start)
        for tree in self.trees:
            total += tree[2][self._leaves(tree, rows)]
        return 1 / (1 + np.exp(-total))


def fit_boosted_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 50, depth: int = 4, rate: float = 0.2
) -> BoostedTrees:
    """Fit by second-order steps on the logistic loss, splitting at quantiles of each feature."""
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    model = BoostedTrees(float(np.log(share / (1 - share))), depth)
    limits = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(cut, column) for cut, column in zip(limits, rows.T, strict=True)], 1)
    total = np.full(len(rows), model.start)
    for _ in range(trees):
        guess = 1 / (1 + np.exp(-total))
        slope, curve = labels - guess, guess * (1 - guess)
        size = 2 ** (depth + 1) - 1
        feature, threshold, value = np.zeros(size, int), np.full(size, np.inf), np.zeros(size)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            for n in range(2**level - 1, 2 ** (level + 1) - 1):
                own = np.flatnonzero(node == n)
                best = 1e-6
                for f, cut in enumerate(limits):
                    if not len(cut) or len(own) < 2:
                        continue
                    bins = binned[own, f]
                    g = np.cumsum(np.bincount(bins, slope[own], len(cut) + 1))
                    h = np.cumsum(np.bincount(bins, curve[own], len(cut) + 1))
                    gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                    at = int(gain[:-1].argmax())
                    if gain[at] > best:
                        best, feature[n], threshold[n] = gain[at], f, cut[at]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        g, h = np.bincount(node, slope, size), np.bincount(node, curve, size)
        value = rate * g / (h + 1)
        model.trees.append((feature, threshold, value))
        total += value[node]
    return model
