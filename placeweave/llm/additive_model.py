"""A generalised additive model with pairwise interactions.

Each feature is cut into bins, and the model is one lookup table per feature
plus one per chosen pair of features. Shallow trees learn the tables: the
features take turns, and each adds a small tree over its own bins, fitted to
what is still unexplained. A score is a sum of table entries.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np


def leaf(g: np.ndarray, h: np.ndarray, smooth: float) -> np.ndarray:
    return g / (h + smooth)


def gain(g: np.ndarray, h: np.ndarray, smooth: float) -> np.ndarray:
    return g * g / (h + smooth)


def best_cut(g: np.ndarray, h: np.ndarray, smooth: float) -> tuple[int, float]:
    """Where to split ordered bins in two, and what the split gains."""
    if len(g) < 2:
        return 0, 0.0
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    total = gain(left_g, left_h, smooth) + gain(g.sum() - left_g, h.sum() - left_h, smooth) - gain(g.sum(), h.sum(), smooth)
    at = int(np.argmax(total))
    return at + 1, float(total[at])


def shallow_tree(g: np.ndarray, h: np.ndarray, smooth: float) -> np.ndarray:
    """A tree of depth two over ordered bins, as one value per bin."""
    out = np.empty(len(g))
    cut, _ = best_cut(g, h, smooth)
    for part in (slice(0, cut), slice(cut, len(g))):
        inner, won = best_cut(g[part], h[part], smooth)
        inner = inner if won > 0 else 0
        for leaf_bins in (slice(part.start, part.start + inner), slice(part.start + inner, part.stop)):
            if leaf_bins.start < leaf_bins.stop:
                out[leaf_bins] = leaf(g[leaf_bins].sum(), h[leaf_bins].sum(), smooth)
    return out


def pair_tree(g: np.ndarray, h: np.ndarray, smooth: float) -> tuple[np.ndarray, float]:
    """A tree that splits one feature, then the other on both sides; the
    better order of the two. Returns a value per cell and the gain."""
    best, most = np.zeros_like(g), -1.0
    for turn in (False, True):
        a, b = (g.T, h.T) if turn else (g, h)
        tops_g, tops_h = np.cumsum(a, axis=0), np.cumsum(b, axis=0)
        for cut in range(1, len(a)):
            sides = ((tops_g[cut - 1], tops_h[cut - 1]), (tops_g[-1] - tops_g[cut - 1], tops_h[-1] - tops_h[cut - 1]))
            inner = [best_cut(*side, smooth) for side in sides]
            won = sum(w for _, w in inner) + sum(float(gain(x.sum(), y.sum(), smooth)) for x, y in sides)
            if won > most:
                most, table = won, np.empty_like(a)
                for rows, (x, y), (at, _) in zip((slice(0, cut), slice(cut, None)), sides, inner):
                    table[rows, :at] = leaf(x[:at].sum(), y[:at].sum(), smooth) if at else 0
                    table[rows, at:] = leaf(x[at:].sum(), y[at:].sum(), smooth)
                best = table.T if turn else table
    return best, most - float(gain(g.sum(), h.sum(), smooth))


@dataclass
class AdditiveModel:
    """``edges`` cut the features into bins; ``tables`` and ``pairs`` hold the scores."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def margin(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.base)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return total

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        return 1 / (1 + np.exp(-self.margin(self.bins(features))))

    @classmethod
    def fit(
        cls, features: np.ndarray, label: np.ndarray, n_bins: int = 24, rounds: int = 120,
        n_pairs: int = 6, rate: float = 0.15, smooth: float = 5.0,
    ) -> AdditiveModel:
        """Learn from rows of ``features`` with labels 0 and 1. Without rows
        every score is 0.5; with one label only, scores lean towards it."""
        steps = np.linspace(0, 1, n_bins + 1)[1:-1]
        edges = [np.unique(np.quantile(column, steps)) if len(column) else np.empty(0) for column in features.T]
        model = cls(edges, float(np.log((label.sum() + 1) / (len(label) - label.sum() + 1))))
        model.tables = [np.zeros(len(e) + 1) for e in edges]
        bins = model.bins(features)
        margin = model.margin(bins)

        def unexplained() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-margin))
            return label - p, p * (1 - p)

        for _ in range(rounds if len(label) else 0):
            for i, table in enumerate(model.tables):
                g, h = (np.bincount(bins[:, i], x, len(table)) for x in unexplained())
                step = rate * shallow_tree(g, h, smooth)
                table += step
                margin += step[bins[:, i]]

        def cells(i: int, j: int) -> list[np.ndarray]:
            shape = len(model.tables[i]), len(model.tables[j])
            cell = bins[:, i] * shape[1] + bins[:, j]
            return [np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in unexplained()]

        ranked = sorted(((pair_tree(*cells(i, j), smooth)[1], (i, j)) for i, j in combinations(range(len(edges)), 2)), reverse=True)
        model.pairs = {pair: np.zeros((len(model.tables[pair[0]]), len(model.tables[pair[1]]))) for _, pair in ranked[:n_pairs]}
        for _ in range(rounds // 4 if len(label) else 0):
            for (i, j), table in model.pairs.items():
                step = rate * pair_tree(*cells(i, j), smooth)[0]
                table += step
                margin += step[bins[:, i], bins[:, j]]
        return model
