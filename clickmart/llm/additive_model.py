"""Generalised additive model with pairwise interactions for a yes/no label.

The score of a row is the sum of one table entry per feature and per chosen
pair of features, passed through the logistic function. Tables are learned by
boosting in turn: each round fits a shallow tree on one feature's bins after
the other, so correlated features share the credit. Then the pairs that explain
most of what is left are boosted the same way on two-dimensional tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_SMOOTHING = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    edges: list[np.ndarray]  # per feature, the upper bounds of all bins but the last
    base: float
    tables: list[np.ndarray]  # per feature, one value per bin
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        bins = _binned(features, self.edges)
        total = np.full(len(features), self.base)
        for column, table in zip(bins.T, self.tables):
            total += table[column]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[bins[:, a], bins[:, b]]
        return _logistic(total)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _binned(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, column, "left") for e, column in zip(edges, features.T)])


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    *,
    max_bins: int = 32,
    rounds: int = 200,
    rate: float = 0.1,
    depth: int = 2,
    interactions: int = 6,
) -> AdditiveModel:
    """Learn from numeric features and 0/1 labels. Without rows, every score is 0.5."""
    n, width = features.shape
    quantiles = np.linspace(0, 1, max_bins + 1)[1:-1]
    edges = [np.unique(np.quantile(column, quantiles)) if n else np.zeros(0) for column in features.T]
    bins = _binned(features, edges)
    share = (labels.sum() + 1) / (n + 2)
    base = float(np.log(share / (1 - share)))
    total = np.full(n, base)

    tables = [np.zeros(len(e) + 1) for e in edges]
    for _ in range(rounds):
        for f in range(width):
            gradient, weight = _sums(bins[:, f], len(tables[f]), labels, total)
            step = rate * _tree(gradient, weight, depth)
            tables[f] += step
            total += step[bins[:, f]]

    shapes = {(a, b): (len(tables[a]), len(tables[b])) for a, b in combinations(range(width), 2)}

    def quarters(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        shape = shapes[pair]
        cells = bins[:, pair[0]] * shape[1] + bins[:, pair[1]]
        gradient, weight = _sums(cells, shape[0] * shape[1], labels, total)
        return _quarters(gradient.reshape(shape), weight.reshape(shape))

    pairs = sorted(shapes, key=lambda pair: -quarters(pair)[0])[:interactions] if n else []
    pair_tables = [np.zeros(shapes[pair]) for pair in pairs]
    for _ in range(rounds // 2):
        for pair, table in zip(pairs, pair_tables):
            step = rate * quarters(pair)[1]
            table += step
            total += step[bins[:, pair[0]], bins[:, pair[1]]]
    return AdditiveModel(edges, base, tables, pairs, pair_tables)


def _sums(cells: np.ndarray, size: int, labels: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per bin, the gradient and curvature of the log-likelihood."""
    chance = _logistic(total)
    return np.bincount(cells, labels - chance, size), np.bincount(cells, chance * (1 - chance), size)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """The leaf value of each bin in a tree that splits the ordered bins up to ``depth`` times deep."""
    g, w = gradient.sum(), weight.sum()
    if depth and len(gradient) > 1:
        left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = left_g**2 / (left_w + _SMOOTHING) + (g - left_g) ** 2 / (w - left_w + _SMOOTHING)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > g**2 / (w + _SMOOTHING) + 1e-9:
            halves = (slice(None, cut), slice(cut, None))
            return np.concatenate([_tree(gradient[h], weight[h], depth - 1) for h in halves])
    return np.full(len(gradient), g / (w + _SMOOTHING))


def _quarters(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a two-dimensional table into four: its gain and the value of each cell."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def corners(s: np.ndarray) -> np.ndarray:
        inner, rows, columns = s[:-1, :-1], s[:-1, -1:], s[-1:, :-1]
        return np.stack([inner, rows - inner, columns - inner, s[-1, -1] - rows - columns + inner])

    values = np.zeros_like(gradient)
    if min(gradient.shape) < 2:
        return 0.0, values
    corner_g, corner_w = corners(g), corners(w)
    gain = (corner_g**2 / (corner_w + _SMOOTHING)).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    leaves = corner_g[:, i, j] / (corner_w[:, i, j] + _SMOOTHING)
    values[: i + 1, : j + 1], values[: i + 1, j + 1 :], values[i + 1 :, : j + 1], values[i + 1 :, j + 1 :] = leaves
    return float(gain[i, j]), values
