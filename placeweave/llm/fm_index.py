"""A compressed full-text index over word sequences.

The index holds the Burrows-Wheeler transform of many word sequences in a
wavelet matrix: one packed bit vector per bit of the word numbers, with
running counts, which answers "how often does word c occur before position
i" for thousands of positions at once. Backward search extends a match by
the word before it. All sequences are followed in step, each from its last
word to its first.
"""

from __future__ import annotations

import numpy as np


class Bits:
    """A packed bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        self.size = len(bits)
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(self.size // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        counts = np.bitwise_count(self.words)
        self.before = np.zeros(len(self.words), np.int32)
        np.cumsum(counts[:-1], out=self.before[1:])

    def rank(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.words[block] & mask)


class WaveletMatrix:
    """Counts of a symbol before a position, for arrays of both."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels: list[tuple[int, Bits, int]] = []
        current = symbols.astype(np.int32)
        for bit in range(max(1, int(alphabet - 1).bit_length()) - 1, -1, -1):
            ones = (current >> bit) & 1 == 1
            self.levels.append((bit, Bits(ones), int(len(ones) - ones.sum())))
            current = np.concatenate([current[~ones], current[ones]])
        every = np.arange(alphabet)
        self.first = self._place(every, np.zeros(alphabet, np.int64))

    def _place(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            rank = ones.rank(at)
            at = np.where((symbol >> bit) & 1 == 1, zeros + rank, at - rank)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._place(symbol, at) - self.first[symbol]


class FMIndex:
    """An index over ``sequences`` of word numbers from 1, laid end to end in
    ``words`` and cut at ``bounds``; sequence i counts ``copies[i]`` times.
    ``window`` is the length of the matches that will be asked for."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray, copies: np.ndarray, window: int):
        lengths = np.diff(bounds)
        count = len(lengths)
        # Each sequence ends with a symbol of its own, so no match runs over an end.
        at = np.arange(len(words)) + np.repeat(np.arange(count), lengths)
        size = len(words) + count
        text = np.zeros(size, np.int64)
        text[at] = words
        self.text, self.window = text, window
        self.starts = bounds[:-1] + np.arange(count)
        self.lengths = lengths
        ends = self.starts + lengths
        order, rank = text + count, None
        order[ends] = np.arange(count)
        # Sort all suffixes by doubling the number of words they are compared by.
        near = 1
        reach = window - 1
        halves: tuple[np.ndarray, int] | None = None
        while True:
            suffixes = np.argsort(order, kind="stable")
            changes = np.empty(size, np.int64)
            changes[0] = 0
            changes[1:] = order[suffixes[1:]] != order[suffixes[:-1]]
            rank = np.empty(size, np.int64)
            rank[suffixes] = np.cumsum(changes)
            if near <= reach:
                halves = (rank, near)
            if rank[suffixes[-1]] == size - 1:
                break
            later = np.zeros(size, np.int64)
            later[:-near] = rank[near:] + 1
            order = rank * (size + 1) + later
            near *= 2
        del order, rank, changes
        previous = text[suffixes - 1]
        alphabet = int(text.max()) + 1
        self.ranks = WaveletMatrix(previous, alphabet)
        self.less = np.zeros(alphabet + 1, np.int64)
        np.cumsum(np.bincount(text, minlength=alphabet), out=self.less[1:])
        weight = np.zeros(size + 1, np.int64)
        np.cumsum(np.repeat(copies, lengths + 1)[suffixes], out=weight[1:])
        self.weight = weight
        # Neighbouring suffixes that differ within their first window - 1 words.
        borders = np.ones(size + 1, dtype=bool)
        if halves is not None:
            known, width = halves
            shift = reach - width
            second = np.full(size, -1, np.int64)
            second[: size - shift] = known[shift:]
            one, two = suffixes[:-1], suffixes[1:]
            borders[1:-1] = (known[one] != known[two]) | (second[one] != second[two])
        else:
            borders[1:-1] = False
        self.borders = Bits(borders)
        self.groups = np.flatnonzero(borders)

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with ``symbol`` followed by a match in low..high."""
        both = self.ranks.rank(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
        base = self.less[symbol]
        return base + both[: len(low)], base + both[len(low) :]

    def repeated_windows(self) -> np.ndarray:
        """For each position of the indexed text, whether the window that
        starts there occurs more than once. Every sequence is searched from
        its end, so the match always holds the ``window - 1`` words to the
        right and never runs empty: one step per word."""
        found = np.zeros(len(self.text), dtype=bool)
        queue = np.flatnonzero(self.lengths >= self.window)
        at = self.starts[queue] + self.lengths[queue]
        first = self.starts[queue]
        low = np.zeros(len(queue), np.int64)
        high = np.full(len(queue), len(self.text), np.int64)
        step = 0
        while len(at):
            at = at - 1
            step += 1
            low, high = self.extend(self.text[at], low, high)
            if step >= self.window:
                found[at] = self.weight[high] - self.weight[low] >= 2
            if step >= self.window - 1:
                # Forget the last word: widen to all suffixes that share window - 1 words.
                low = self.groups[self.borders.rank(low + 1) - 1]
                high = self.groups[self.borders.rank(high)]
            more = at > first
            if not more.all():
                at, first, low, high = at[more], first[more], low[more], high[more]
        return found
