"""Small gradient-boosted trees for binary labels, on a table of numbers that fits one process."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

# Leaf weights are shrunk as if this much evidence for 0 had been seen.
PRIOR = 1.0


@dataclass
class BoostedTrees:
    """Trees as flat arrays: node i has children 2i+1 (value <= cut) and 2i+2."""

    depth: int
    bias: float = 0.0
    features: list[np.ndarray] = field(default_factory=list)
    cuts: list[np.ndarray] = field(default_factory=list)
    values: list[np.ndarray] = field(default_factory=list)

    def probability(self, x: np.ndarray) -> np.ndarray:
        z = np.full(len(x), self.bias)
        for feature, cut, value in zip(self.features, self.cuts, self.values):
            z += value[self._leaf(x, feature, cut)]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def _leaf(self, x: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
        at, every = np.zeros(len(x), int), np.arange(len(x))
        for _ in range(self.depth):
            at = 2 * at + 1 + (x[every, feature[at]] > cut[at])
        return at - (2 ** self.depth - 1)


def boost(x: np.ndarray, y: np.ndarray, rounds: int = 30, depth: int = 3, rate: float = 0.3, bins: int = 32) -> BoostedTrees:
    """Fit trees one after another to the gradient of the logistic loss."""
    model = BoostedTrees(depth, float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))))
    if not 0 < y.sum() < len(y):
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], axis=1)
    z = np.full(len(y), model.bias)
    inner = 2 ** depth - 1
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-z))
        slope, bend = y - p, p * (1 - p)
        feature, cut, at = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(y), int)
        for node in range(inner):
            here = np.flatnonzero(at == node)
            best = 1e-6
            for f, e in enumerate(edges):
                g = np.cumsum(np.bincount(binned[here, f], slope[here], len(e) + 1))
                h = np.cumsum(np.bincount(binned[here, f], bend[here], len(e) + 1))
                gain = g ** 2 / (h + PRIOR) + (g[-1] - g) ** 2 / (h[-1] - h + PRIOR) - g[-1] ** 2 / (h[-1] + PRIOR)
                k = int(gain[:len(e)].argmax())
                if gain[k] > best:
                    best, feature[node], cut[node] = gain[k], f, e[k]
            at[here] = 2 * node + 1 + (x[here, feature[node]] > cut[node])
        leaf = at - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + PRIOR)
        z += value[leaf]
        model.features.append(feature)
        model.cuts.append(cut)
        model.values.append(value)
    return model
