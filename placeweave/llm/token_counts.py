"""Token counts under a SentencePiece BPE vocabulary.

Texts are cut into pre-tokens, the longest stretches that no piece of the
vocabulary spans: a word with the spaces before it, or a line break. Each
distinct pre-token is tokenised once per batch. The pre-tokens' characters
lie in one ragged numpy array; in each round every pre-token merges its
best-ranked pair, all pre-tokens at the same time, until none has a pair
left. What survives is counted, and characters outside the vocabulary count
as their UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from placeweave.llm.words import hash_spans, slices, text_bytes

MARK = "▁"  # how the vocabulary writes a space
NO_RANK = np.iinfo(np.int64).max


@dataclass
class MergeTable:
    """Pairs of symbols that form a piece. ``pairs`` is sorted and holds
    ``left * symbols + right``; ``rank`` and ``result`` go with it. ``inside``
    holds, written likewise, the characters that stand side by side in some
    piece. ``early`` marks symbols that can merge on at a better rank than
    their own, and ``longest`` is the length of the longest piece."""

    symbol_of: dict[str, int]
    symbols: int
    pairs: np.ndarray
    rank: np.ndarray
    result: np.ndarray
    inside: np.ndarray
    early: np.ndarray
    in_vocabulary: np.ndarray
    breaks_lines: bool
    longest: int

    @classmethod
    def load(cls, model_path: str) -> MergeTable:
        model = SentencePieceProcessor(model_file=model_path)
        normal = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i): model.get_score(i) for i in normal}
        symbol_of = {piece: i for i, piece in enumerate(pieces)}
        for piece in pieces:
            for character in piece:
                symbol_of.setdefault(character, len(symbol_of))
        symbols = len(symbol_of) + 1  # the last is any other character
        levels = {score: i for i, score in enumerate(sorted(set(pieces.values()), reverse=True))}
        rows = [
            (symbol_of[p[:i]] * symbols + symbol_of[p[i:]], levels[score], symbol_of[p])
            for p, score in pieces.items() for i in range(1, len(p)) if p[:i] in symbol_of and p[i:] in symbol_of
        ]
        pairs, rank, result = np.array(sorted(rows), np.int64).reshape(-1, 3).T
        inside = np.unique([symbol_of[a] * symbols + symbol_of[b] for p in pieces for a, b in zip(p, p[1:])])
        own = np.full(symbols, -1, np.int64)
        own[result] = rank
        early = np.zeros(symbols, dtype=bool)
        for part in (pairs // symbols, pairs % symbols):
            early[part[rank <= own[part]]] = True
        known = np.zeros(symbols, dtype=bool)
        known[: len(pieces)] = True
        breaks_lines = not any("\n" in p[1:] or "\n" in p[:-1] for p in pieces)
        return cls(symbol_of, symbols, pairs, rank, result, inside, early, known, breaks_lines, max(map(len, pieces)))

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of each pair; NO_RANK where it forms no piece."""
        wanted = left * self.symbols + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        hit = self.pairs[at] == wanted
        return np.where(hit, self.rank[at], NO_RANK), self.result[at]

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each (non-empty) pre-token."""
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        distinct, inverse = np.unique(codes, return_inverse=True)
        lookup = np.array([self.symbol_of.get(chr(c), self.symbols - 1) for c in distinct], np.int64)
        n_bytes = np.array([len(chr(c).encode()) for c in distinct], np.int64)
        symbol, weight = lookup[inverse], n_bytes[inverse]
        starts = np.cumsum([0, *[len(t) for t in texts[:-1]]])
        # No merge crosses two characters that no piece holds side by side, so a
        # long string without spaces falls into many short stretches.
        begins = np.ones(len(symbol), dtype=bool)
        begins[1:] = ~np.isin(symbol[:-1] * self.symbols + symbol[1:], self.inside)
        begins[starts] = True
        owner, place = np.cumsum(begins) - 1, np.arange(len(symbol))
        first_stretch = owner[starts]
        tokens = np.zeros(owner[-1] + 1, np.int64)
        while True:
            rank = np.full(len(symbol), NO_RANK)
            result = np.zeros(len(symbol), np.int64)
            if len(symbol) > 1:
                rank[:-1], result[:-1] = self.find(symbol[:-1], symbol[1:])
                rank[:-1][owner[:-1] != owner[1:]] = NO_RANK
            heads = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            best = np.minimum.reduceat(rank, heads)
            sizes = np.diff(np.append(heads, len(owner)))
            # Pre-tokens without a pair are finished.
            done = np.repeat(best == NO_RANK, sizes)
            np.add.at(tokens, owner[done], np.where(self.in_vocabulary[symbol[done]], 1, weight[done]))
            if done.all():
                return np.add.reduceat(tokens, first_stretch)
            live = ~done
            symbol, weight, owner, place, rank, result = (x[live] for x in (symbol, weight, owner, place, rank, result))
            sizes, best = sizes[best != NO_RANK], best[best != NO_RANK]
            chosen = np.flatnonzero(rank == np.repeat(best, sizes))
            # In order from the left: a merge takes the symbol to its right, and
            # waits if the piece just made might merge on before the next pair. Two
            # pieces can't reach the same character from twice their greatest length.
            first = np.concatenate([[True], owner[chosen[1:]] != owner[chosen[:-1]]])
            chain = np.concatenate([[False], (chosen[1:] == chosen[:-1] + 1)]) & ~first
            run = np.arange(len(chosen)) - np.maximum.accumulate(np.where(chain, 0, np.arange(len(chosen))))
            apart = first | (np.diff(place[chosen], prepend=0) >= 2 * self.longest)
            chosen = chosen[np.where(self.early[result[chosen]], apart, run % 2 == 0)]
            symbol[chosen] = result[chosen]
            stays = np.ones(len(symbol), dtype=bool)
            stays[chosen + 1] = False
            symbol, weight, owner, place = symbol[stays], weight[stays], owner[stays], place[stays]


def pre_tokens(buffer: np.ndarray, offsets: np.ndarray, breaks_lines: bool) -> np.ndarray:
    """Where pre-tokens begin: at a run of spaces and, if no piece holds a
    line break, before and after each of those."""
    space, line = buffer == 32, buffer == 10
    begins = np.zeros(len(buffer), dtype=bool)
    begins[1:] = space[1:] & ~space[:-1]
    if breaks_lines:
        begins |= line
        begins[1:] |= line[:-1]
    begins[offsets[:-1][offsets[:-1] < len(buffer)]] = True
    return np.flatnonzero(begins)


class TokenCounter:
    """Counts tokens of whole texts and remembers up to ``memory`` pre-tokens."""

    def __init__(self, model_path: str, memory: int = 500_000):
        self.table, self.memory = MergeTable.load(model_path), memory
        self.known = pd.Series(dtype=np.int64)

    def count(self, column: pa.Array) -> np.ndarray:
        texts = [" " + t.replace(MARK, " ") if t else "" for t in column.to_pylist()]
        buffer, offsets = text_bytes(pa.array(texts, pa.large_string()))
        totals = np.zeros(len(texts), np.int64)
        if not len(buffer):
            return totals
        starts = pre_tokens(buffer, offsets, self.table.breaks_lines)
        ends = np.append(starts[1:], len(buffer))
        codes, distinct = pd.factorize(hash_spans(buffer, starts, ends))
        where = self.known.index.get_indexer(distinct)
        counts = np.where(where >= 0, self.known.to_numpy()[where] if len(self.known) else 0, 0)
        new = np.flatnonzero(where < 0)
        if len(new):
            example = np.empty(len(distinct), np.int64)
            example[codes] = np.arange(len(codes))
            spans = [buffer[starts[i] : ends[i]].tobytes().decode().replace(" ", MARK) for i in example[new]]
            counts[new] = self.table.count(spans)
            fresh = pd.Series(counts[new], index=distinct[new])
            self.known = pd.concat([self.known, fresh]) if 0 < len(self.known) < self.memory else fresh
        running = np.concatenate([[0], np.cumsum(counts[codes])])
        bounds = np.searchsorted(starts, offsets)
        return running[bounds[1:]] - running[bounds[:-1]]


@lru_cache(maxsize=1)
def _counter(model_path: str) -> TokenCounter:
    """One counter for all tasks that a Python worker runs."""
    return TokenCounter(model_path)


def token_count(text: Column, model_path: str) -> Column:
    """The number of tokens of ``text`` under the SentencePiece BPE model at
    ``model_path``, as its library encodes it without added special tokens.
    Null and empty texts have none. The path must be readable on every
    executor."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(model_path)
        for batch in batches:
            parts = [counter.count(p.column("text")) for p in slices(pa.RecordBatch.from_arrays([batch], ["text"]), "text")]
            yield pa.array(np.concatenate([np.empty(0, np.int64), *parts]))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "long")(text)
