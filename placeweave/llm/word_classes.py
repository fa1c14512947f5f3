"""Exchange clustering of words into classes, and the class-based bigram model.

Brown's model reads a text as a chain of word classes: a class follows the one
before it, and then emits one of its words. Exchange clustering finds classes
that make the words' bigrams likely: it moves one word at a time to the class
where it adds most, until no word moves.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

ALONE = 0  # the class that only the end of a text belongs to
PRIOR = 5.0  # how many observations the overall class shares count for, after each class


def _h(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1.0))


def exchange(pairs: np.ndarray, classes: int, sweeps: int = 30) -> np.ndarray:
    """Assign words to ``classes`` by their bigram counts ``pairs``.

    Word 0 is the end of a text and stays in a class of its own. The others
    begin in turn in the remaining classes. A sweep moves every word to the
    class that makes all bigrams most likely, given where the others are."""
    words = len(pairs)
    own = np.where(np.arange(words) == 0, ALONE, 1 + (np.arange(words) - 1) % (classes - 1))
    member = np.zeros((words, classes))
    member[np.arange(words), own] = 1
    table = member.T @ pairs @ member
    counts = np.array([pairs.sum(axis=1), pairs.sum(axis=0)])  # as first and as second word
    totals = counts @ member
    for _ in range(sweeps):
        moved = 0
        for w in range(1, words):
            old, itself = own[w], pairs[w, w]
            member[w, old] = 0
            after, before = pairs[w] @ member, pairs[:, w] @ member
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= itself
            totals[:, old] -= counts[:, w]
            now, same = _h(table), table.diagonal()
            gain = (_h(table + after) - now).sum(axis=1) + (_h(table + before[:, None]) - now).sum(axis=0)
            # Where both words are of the class, they share one cell.
            gain += _h(same + after + before + itself) + _h(same) - _h(same + after) - _h(same + before)
            gain -= (_h(totals + counts[:, w, None]) - _h(totals)).sum(axis=0)
            gain[ALONE] = -np.inf
            new = int(gain.argmax())
            if gain[new] <= gain[old] + 1e-6:
                new = old
            table[new] += after
            table[:, new] += before
            table[new, new] += itself
            totals[:, new] += counts[:, w]
            member[w, new], own[w] = 1, new
            moved += new != old
        if not moved:
            break
    return own


def following(table: np.ndarray) -> np.ndarray:
    """The probability of each class (column) after each class (row), smoothed
    towards the classes' overall shares."""
    shares = table.sum(axis=0) / max(table.sum(), 1)
    return (table + PRIOR * shares) / (table.sum(axis=1, keepdims=True) + PRIOR)


def best_between(table: np.ndarray) -> np.ndarray:
    """The likeliest class of a word between a class (row) and another (column)."""
    chance = np.log(np.maximum(following(table), 1e-300))
    scores = chance[:, :, None] + chance[None, :, :]
    scores[:, ALONE] = -np.inf
    return scores.argmax(axis=1)


@dataclass
class ClassModel:
    """Counts of class bigrams, and per class how many different words were seen.
    ``discount`` is taken from every word's count and given to the words not
    seen, so that all probabilities sum to one."""

    table: np.ndarray
    types: np.ndarray
    discount: float
    bridges: dict[int, np.ndarray] = field(default_factory=dict)

    def emission(self, counts: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Log10 probability of words seen ``counts`` times, each in its class."""
        return np.log10((counts - self.discount) / self.table.sum(axis=0)[own])

    def bridge(self, unknown: int) -> np.ndarray:
        """Log10 probability, after each class (row), of ``unknown`` words never
        seen before and then each class (column), over all classes that the
        unknown words may have."""
        if unknown not in self.bridges:
            result = following(self.table)
            power = result * (self.discount * self.types / np.maximum(self.table.sum(axis=0), 1))
            scale = power_scale = 0.0
            left = unknown
            while left:
                if left & 1:
                    result = power @ result
                    scale += power_scale + np.log10(top := result.max())
                    result /= top
                power = power @ power
                power_scale = 2 * power_scale + np.log10(top := power.max())
                power /= top
                left >>= 1
            self.bridges[unknown] = np.log10(np.maximum(result, 1e-300)) + scale
        return self.bridges[unknown]
