"""Splitting and hashing UTF-8 text with numpy, many texts at a time.

Texts arrive as Arrow columns, whose bytes lie in one buffer, so words are
found and hashed without creating a Python object per word. Hashes are only
used to find equal words or phrases; spans longer than ``LONG`` bytes get
Python's keyed hash instead of the polynomial one, which has known
collisions for long, specially built strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True  # the ASCII white space between words

BASE = 0x9E3779B97F4A7C15
LONG = 256
CHUNK_BYTES = 1 << 20

_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse modulo 2**64 for i < n."""
    if len(_powers["up"]) < n:
        size = max(n, CHUNK_BYTES * 2)
        for name, factor in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` consecutive 64-bit values."""
    n = len(values)
    if n < width:
        return np.empty(0, np.uint64)
    up, down = powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * up, out=sums[1:])
    return mixed((sums[width:] - sums[: n - width + 1]) * down[: n - width + 1])


def hash_spans(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes."""
    up, down = powers(len(buffer) + 1)
    sums = np.zeros(len(buffer) + 1, np.uint64)
    np.cumsum((buffer.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    length = (ends - starts).astype(np.uint64)
    hashes = mixed((sums[ends] - sums[starts]) * down[starts] + length * np.uint64(0xA24BAED4963EE407))
    for i in np.flatnonzero(length > LONG):
        hashes[i] = np.uint64(hash(buffer[starts[i] : ends[i]].tobytes()) & (2**64 - 1))
    return hashes


@dataclass
class Words:
    """Words of several texts. Text ``i`` has the words ``bounds[i]`` up to
    ``bounds[i + 1]``, and word ``j`` the bytes ``starts[j]`` up to ``ends[j]``."""

    buffer: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.buffer, self.starts, self.ends)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    offset_type = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, offset_type)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def split_words(column: pa.Array) -> Words:
    """The maximal runs of bytes other than ASCII white space, per text."""
    buffer, offsets = text_bytes(column)
    n = len(buffer)
    inside = np.zeros(n + 2, dtype=bool)
    np.logical_not(SPACE[buffer], out=inside[1:-1])
    edge = np.zeros(n + 1, dtype=bool)  # a text begins here
    edge[offsets] = True
    begins = inside[1:] & (~inside[:-1] | edge)
    stops = inside[:-1] & (~inside[1:] | edge)
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(buffer, starts, ends, np.searchsorted(starts, offsets))


def slices(batch: pa.RecordBatch, text: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` whose texts have about ``limit`` bytes in
    all; a longer text comes alone."""
    _, offsets = text_bytes(batch.column(text))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, batch.num_rows)
        yield batch.slice(first, last - first)
        first = last
