"""Gradient-boosted trees for a yes or no label, with isotonic calibration, in numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Complete trees of equal depth; `fit` keeps every fifth row for the calibration."""

    depth: int = 3
    rounds: int = 40
    rate: float = 0.3
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    start: float = 0.0
    levels: np.ndarray = field(default_factory=lambda: np.array([0.0]))
    chances: np.ndarray = field(default_factory=lambda: np.array([0.0]))

    def fit(self, features: np.ndarray, label: np.ndarray) -> BoostedTrees:
        if not len(label):
            return self
        kept = np.arange(len(label)) % 5 == 4
        if len(np.unique(label[~kept])) < 2 or len(np.unique(label[kept])) < 2:
            kept[:] = False
        x, y = features[~kept], label[~kept].astype(float)
        share = np.clip(y.mean(), 0.001, 0.999)
        self.start = float(np.log(share / (1 - share)))
        cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
        # Rare signals lie beyond the quantiles: half of each feature's cuts divide its positive values.
        for k in range(x.shape[1]):
            if len(positive := x[x[:, k] > 0, k]):
                cuts[::2, k] = np.concatenate([[0], np.quantile(positive, np.linspace(0, 1, len(cuts[::2]))[:-1])])
        cuts.sort(axis=0)
        bins = np.stack([np.searchsorted(cuts[:, k], x[:, k], "left") for k in range(x.shape[1])], axis=1)
        total = np.full(len(y), self.start)
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-total))
            tree, leaf = self._grow(bins, cuts, y - chance, chance * (1 - chance))
            self.trees.append(tree)
            total += tree[2][leaf]
        held = kept if kept.any() else ~kept
        self._calibrate(self._raw(features[held]), label[held].astype(float))
        return self

    def _grow(self, bins, cuts, slope, weight):
        inner = 2**self.depth - 1
        feature, cut, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(slope), int)
        for level in range(self.depth):
            first, count = 2**level - 1, 2**level
            gains = []
            for k in range(bins.shape[1]):
                place = (node - first) * BINS + bins[:, k]
                g = np.bincount(place, slope, count * BINS).reshape(count, BINS).cumsum(axis=1)
                h = np.bincount(place, weight, count * BINS).reshape(count, BINS).cumsum(axis=1)
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gains.append((g**2 / (h + 1) + rest_g**2 / (rest_h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1))[:, :-1])
            table = np.stack(gains, axis=1)
            best = table.reshape(count, -1).argmax(axis=1)
            at = np.arange(first, first + count)
            feature[at] = best // (BINS - 1)
            place = best % (BINS - 1)
            cut[at] = np.where(table.reshape(count, -1).max(axis=1) > 1e-9, cuts[place, feature[at]], np.inf)
            right = (bins[np.arange(len(node)), feature[node]] > place[node - first]) & np.isfinite(cut[node])
            node = 2 * node + 1 + right
        leaf = node - inner
        value = self.rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        return (feature, cut, value), leaf

    def _raw(self, features: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(features), self.start), np.arange(len(features))
        for feature, cut, value in self.trees:
            node = np.zeros(len(features), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (features[rows, feature[node]] > cut[node])
            total += value[node - len(feature)]
        return total

    def _calibrate(self, raw: np.ndarray, label: np.ndarray) -> None:
        """Pool neighbouring scores until the share of label 1 rises with the score."""
        levels, place = np.unique(raw, return_inverse=True)
        pools: list[list[float]] = []
        for level, hits, rows in zip(levels, np.bincount(place, label), np.bincount(place), strict=True):
            pools.append([level, level, hits, rows])
            while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
                low, high = pools[-2:]
                pools[-2:] = [[low[0], high[1], low[2] + high[2], low[3] + high[3]]]
        self.levels = np.array([x for pool in pools for x in pool[:2]])
        self.chances = np.repeat([pool[2] / pool[3] for pool in pools], 2)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """The calibrated chance of label 1 for each row."""
        return np.interp(self._raw(features), self.levels, self.chances)
