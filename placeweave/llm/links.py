"""Comparing all rows inside groups without writing out pairs.

A group of n similar rows has up to n * n links. Groups are cut into blocks,
each pair of blocks is compared as matrices in one task, and only counts and
a few edges per row come back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.operators.graph import connected_components

NONE = np.iinfo(np.int64).max


def components(edges: DataFrame) -> DataFrame:
    """``edges`` (src, dst) -> (node, component), where component is the
    smallest node reachable. Only nodes with an edge appear."""
    return connected_components(edges.select(F.col("src").alias("node")).limit(0), edges)


def in_block_pairs(members: DataFrame, group: str, row: str, block: int) -> DataFrame:
    """Deal the rows of each ``group`` to pairs of blocks of about ``block``
    rows, sorted so that each pair arrives together.

    Adds ``first`` <= ``second``, the pair, and ``own``, the row's block. Any
    two rows of a group meet in one pair of blocks, or in the pair of a block
    with itself."""
    sizes = members.groupBy(F.col(group).alias("of")).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64(row), F.col("blocks")).cast("int")
    dealt = members.join(sizes, F.col(group) == F.col("of")).withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = dealt.withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other")).drop("of", "other", "blocks")
    return pairs.repartition(group, "first", "second").sortWithinPartitions(group, "first", "second")


def by_group(keys: list[str], work: Callable[[pa.Table], pa.RecordBatch | None]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Calls ``work`` for each run of rows with equal ``keys`` in sorted batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            columns = [batch.column(k).to_pylist() for k in keys]
            start = 0
            for at, key in enumerate(zip(*columns)):
                if key != last:
                    if at > start:
                        held.append(batch.slice(start, at - start))
                    if held and (out := work(pa.Table.from_batches(held))) is not None:
                        yield out
                    held, start, last = [], at, key
            if start < batch.num_rows:
                held.append(batch.slice(start))
        if held and (out := work(pa.Table.from_batches(held))) is not None:
            yield out

    return run


def block_links(group: pa.Table, similar: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare the two blocks of a group from :func:`in_block_pairs`.

    ``similar`` gets the positions of left and right rows and returns a matrix
    of links. Returns it with the positions; a block compared with itself has
    no link from a row to itself."""
    own = group.column("own").to_numpy()
    left = np.flatnonzero(own == group.column("first")[0].as_py())
    if group.column("first")[0].as_py() == group.column("second")[0].as_py():
        linked = similar(left, left)
        np.fill_diagonal(linked, False)
        return left, left, linked
    right = np.flatnonzero(own != group.column("first")[0].as_py())
    return left, right, similar(left, right)


def local_roots(linked: np.ndarray, left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` rows, the first row it is joined to by ``linked``."""
    root = np.arange(size)
    while len(left) and len(right):
        low = np.minimum(root[left], np.where(linked, root[right][None, :], NONE).min(axis=1))
        after = root.copy()
        after[left] = low
        after[right] = np.minimum(after[right], np.where(linked, after[left][:, None], NONE).min(axis=0))
        if (after == root).all():
            break
        root = after
    return root
