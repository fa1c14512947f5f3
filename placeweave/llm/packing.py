"""Packing texts into training sequences of a fixed length.

Every sequence has three limits at once: tokens, segments (pieces of
different examples) and tokens that bear loss. An open sequence takes the
waiting example whose demands fit its remaining room best: the one with the
largest dot product of demand and room, each measured against its limit and
weighted by how scarce it is. When nothing fits whole, the next example is
cut to fill the gap. Each task packs the rows it reads, so nothing is
shuffled and a task that is run again packs the same way.

The trainer pads a sequence to full length unless its length is a power of
two, so what is left at the end of a task is cut into powers of two.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from placeweave.llm.words import Words, slices, split_words

TOKEN_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048

    def as_array(self) -> np.ndarray:
        return np.array([self.tokens, self.segments, self.loss_tokens], np.float64)


class WordEncoder:
    """Token ids of whole texts for tokenizers that drop white space and case
    and keep letters apart from punctuation, so that a text's ids are its
    words' ids in a row. Each distinct word is encoded once, whatever its
    case and whether or not a full stop or comma follows; up to ``memory``
    words are remembered."""

    def __init__(self, tokenizer_path: str, memory: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.memory = Tokenizer.from_file(tokenizer_path), memory
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.closes_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.clear()

    def clear(self) -> None:
        self.known = pd.Index([], dtype=np.uint64)
        self.starts, self.ids = np.zeros(1, np.int64), np.empty(0, TOKEN_TYPE)

    def _encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word. Plain words go through the tokenizer many at a
        time: each is one pre-token, whose last id closes a word."""
        out: list = [None] * len(words)
        plain = [i for i, w in enumerate(words) if w.isalpha()]
        groups = [plain[i : i + 1000] for i in range(0, len(plain), 1000)]
        texts = [" ".join(words[i] for i in g) for g in groups]
        for group, encoded in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(encoded.ids, TOKEN_TYPE)
            stops = np.flatnonzero(self.closes_word[ids]) + 1
            if len(stops) == len(group):
                for i, part in zip(group, np.split(ids, stops[:-1])):
                    out[i] = part
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, encoded in zip(rest, self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
            out[i] = np.array(encoded.ids, TOKEN_TYPE)
        return out

    def _distinct_parts(self, words: Words) -> Words:
        """``words`` in lower case with closing stops and commas split off,
        unless the texts hold a special token, which must stay whole."""
        buffer = words.buffer
        upper = (buffer >= 65) & (buffer <= 90)
        folded = np.where(upper, buffer | 32, buffer).astype(np.uint8)
        if any(t in folded.tobytes() for t in self.special):
            return words
        last = words.ends - 1
        before = folded[np.maximum(last - 1, 0)]
        split = np.isin(folded[last], (44, 46)) & (last > words.starts) & (before >= 97) & (before <= 122)
        at = np.flatnonzero(split)
        starts = np.insert(words.starts, at + 1, last[at])
        ends = np.insert(words.ends, at, last[at])
        return Words(folded, starts, ends, words.bounds + np.concatenate([[0], np.cumsum(split)])[words.bounds])

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text closed by ``end_id``, and
        the bounds of the texts."""
        words = self._distinct_parts(split_words(column))
        codes, distinct = pd.factorize(words.hashes())
        if len(self.known) > self.memory:
            self.clear()
        known = self.known.get_indexer(distinct)
        new = np.flatnonzero(known < 0)
        if len(new):
            example = np.empty(len(distinct), np.int64)
            example[codes] = np.arange(len(codes))
            ids = self._encode_words([words.buffer[words.starts[i] : words.ends[i]].tobytes().decode() for i in example[new]])
            ends = self.starts[-1] + np.cumsum([len(i) for i in ids])
            known[new] = len(self.known) + np.arange(len(new))
            self.starts = np.concatenate([self.starts, ends])
            self.ids = np.concatenate([self.ids, *ids])
            self.known = self.known.append(pd.Index(distinct[new]))
        word = known[codes]
        # The closing id of each text stands after its last word.
        sizes = np.insert(self.starts[word + 1] - self.starts[word], words.bounds[1:], 1)
        begins = np.insert(self.starts[word], words.bounds[1:], -1)
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes) + np.repeat(begins, sizes)
        closing = np.repeat(begins, sizes) < 0
        ids = np.full(len(at), end_id, TOKEN_TYPE)
        ids[~closing] = self.ids[at[~closing]]
        return ids, np.concatenate([[0], ends[words.bounds[1:] + np.arange(len(column))]])


@lru_cache(maxsize=1)
def _encoder(tokenizer_path: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(tokenizer_path)


@dataclass
class Example:
    """Token ids that still wait, from ``start`` of the example on. Tokens
    before ``loss_from`` are a prompt and bear no loss."""

    key: int | None
    ids: np.ndarray
    start: int
    total: int
    loss_from: int = 0

    def demand(self, length: int | None = None) -> tuple[int, int, int]:
        n = len(self.ids) if length is None else length
        return n, 1, max(0, self.start + n - max(self.start, self.loss_from))


PIECE = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


class Packer:
    """Packs examples one after another; ``first_id`` numbers the sequences."""

    def __init__(self, limits: Limits, first_id: int = 0, pool: int = 512):
        self.limits, self.sequence, self.pool = limits, first_id, pool
        self.waiting: list[Example] = []
        self.pieces: list[tuple] = []

    def add(self, example: Example) -> None:
        self.waiting.append(example)
        if len(self.waiting) >= 2 * self.pool:
            self._fill(self.pool)

    def finish(self) -> None:
        self._fill(0)

    def _place(self, example: Example, length: int, offset: int) -> Example | None:
        """Put the first ``length`` tokens at ``offset`` of the open sequence; return what is left."""
        self.pieces.append((
            example.key, example.start, length, example.ids[:length].tobytes(), example.total, self.sequence, offset,
        ))
        if length == len(example.ids):
            return None
        return Example(example.key, example.ids[length:], example.start + length, example.total, example.loss_from)

    def _fill(self, leave: int) -> None:
        """Pack until at most ``leave`` examples wait."""
        limits = self.limits.as_array()
        items = self.waiting
        demand = np.array([e.demand() for e in items], np.float64).reshape(-1, 3) / limits
        alive = np.ones(len(items), dtype=bool)
        while alive.sum() > leave:
            if demand[alive, 0].sum() < 1 and leave == 0:
                self._close([e for e, a in zip(items, alive) if a])
                items, alive = [], np.zeros(0, dtype=bool)
                break
            room = np.ones(3)
            scarce = demand[alive].mean(axis=0)
            offset = 0
            while room.min() > 1e-9 and alive.any():
                fits = alive & (demand <= room + 1e-9).all(axis=1)
                if fits.any():
                    chosen = int(np.argmax(np.where(fits, demand @ (scarce * room), -1.0)))
                    length = len(items[chosen].ids)
                else:  # cut the longest example to fill the gap
                    chosen = int(np.argmax(np.where(alive, demand[:, 0], -1.0)))
                    tokens, _, loss = (int(x) for x in np.rint(room * limits))
                    prompt = max(0, items[chosen].loss_from - items[chosen].start)
                    length = min(tokens, prompt + loss, len(items[chosen].ids))
                room = room - np.array(items[chosen].demand(length)) / limits
                rest = self._place(items[chosen], length, offset)
                offset += length
                alive[chosen] = rest is not None
                if rest is not None:
                    items[chosen] = rest
                    demand[chosen] = np.array(rest.demand()) / limits
            self.sequence += 1
        self.waiting = [e for e, a in zip(items, alive) if a]

    def _close(self, items: list[Example]) -> None:
        """Pack a rest of less than one sequence into powers of two."""
        left = sum(len(e.ids) for e in items)
        queue = items[::-1]
        while left:
            size = room = 1 << (left.bit_length() - 1)
            segments = loss = 0
            while room and segments < self.limits.segments and loss < self.limits.loss_tokens:
                example = queue.pop()
                prompt = max(0, example.loss_from - example.start)
                length = min(room, len(example.ids), prompt + self.limits.loss_tokens - loss)
                loss += example.demand(length)[2]
                rest = self._place(example, length, size - room)
                if rest is not None:
                    queue.append(rest)
                room -= length
                segments += 1
            left -= size - room
            self.sequence += 1

    def taken(self) -> pa.RecordBatch:
        """The pieces placed since the last call."""
        columns = list(zip(*self.pieces)) or [()] * len(PIECE)
        self.pieces = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, PIECE.types)], schema=PIECE)


def _pack(tokenizer_path: str, end_id: int, limits: Limits) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        packer = Packer(limits, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, bounds = encoder.encode(part.column("text"), end_id)
                prompts = part.column("prompt_tokens").to_pylist()
                for key, prompt, begin, end in zip(part.column("doc_id").to_pylist(), prompts, bounds[:-1], bounds[1:]):
                    packer.add(Example(key, ids[begin:end], 0, int(end - begin), prompt or 0))
                yield packer.taken()
        packer.finish()
        yield packer.taken()

    return run


def pack_texts(docs: DataFrame, tokenizer_path: str, end_id: int = 1, limits: Limits = Limits()) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences under ``limits``.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the text
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit token ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Each text
    is encoded without added special tokens and closed by ``end_id``, so null
    and empty texts are that one id. A column ``prompt_tokens`` (optional)
    says how many leading tokens bear no loss. Rows that share a doc_id are
    packed each on its own; other columns are ignored."""
    prompt = F.col("prompt_tokens").cast("long") if "prompt_tokens" in docs.columns else F.lit(0).cast("long")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", prompt.alias("prompt_tokens"))
    return rows.mapInArrow(
        _pack(tokenizer_path, end_id, limits),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
