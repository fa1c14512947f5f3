"""Approximate nearest vectors by counting collisions of projections.

Each block of vectors keeps one sorted array per random projection. A query
opens a window around its own value in every array and widens all windows
step by step; vectors that lie in enough windows at once are compared exactly.
The search of a block ends when a given share of it has been compared, so
what is found depends on how near vectors are, not on how many there are.

Largest inner products are found as nearest points: one more component brings
every vector of a block to the same length. That component must stay small, or
it hides how near vectors are, so each block holds vectors of similar length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeweave.llm.embedding_dedup import usable_vectors
from placeweave.sources.tables import stored

# Half the width of the first window, in typical distances from the centre, and by how much windows widen.
START, GROWTH = 1.0, 1.15
SPREAD = 1.1  # how many times as long as its shortest vector a block's longest may be


def length_class(vector: str) -> Column:
    """A number that vectors share which have the same number of dimensions and
    whose lengths differ by a factor of at most SPREAD."""
    largest = F.array_max(F.transform(vector, F.abs))  # taken out so that no square overflows
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + (x / largest) * (x / largest))
    level = F.round((F.log(largest) + F.log(squares) / 2) / math.log(SPREAD)).cast("long")
    return F.size(vector) * F.lit(100_000).cast("long") + level  # levels lie between -8000 and 8000


class CollisionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, vectors: np.ndarray, projections: int, seed: int = 0):
        squares = (vectors**2).sum(axis=1)
        level = np.sqrt(np.maximum(squares.max() - squares, 0))
        self.vectors, self.length = vectors, np.sqrt(squares.max())
        points = np.column_stack([vectors, level])
        random = np.random.default_rng(seed)
        directions = [np.linalg.qr(random.standard_normal((points.shape[1],) * 2))[0] for _ in range(-(-projections // points.shape[1]))]
        self.directions = np.concatenate(directions, axis=1)[:, :projections]
        values = points @ self.directions
        self.order = np.argsort(values, axis=0).T.copy()
        self.values = np.sort(values, axis=0).T.copy()
        self.step = np.median(np.abs(values - np.median(values, axis=0))) or 1.0

    def windows(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, where its windows begin and end in every sorted
        array, from the narrowest to one that holds everything."""
        widths = np.append(self.step * START * GROWTH ** np.arange(16), np.inf)
        # A query's length doesn't change which products are largest, but it has to fit the block's.
        queries = queries * (self.length / np.linalg.norm(queries, axis=1, keepdims=True))
        centres = queries @ self.directions[:-1]  # a query's added component is zero
        for at in range(0, len(queries), 512):
            some = centres[at : at + 512, :, None]
            low, high = (some - widths), (some + widths)
            for j, values in enumerate(self.values):
                low[:, j] = np.searchsorted(values, low[:, j])
                high[:, j] = np.searchsorted(values, high[:, j], side="right")
            yield from zip(low.astype(np.int64).transpose(0, 2, 1), high.astype(np.int64).transpose(0, 2, 1))

    def candidates(self, begins: np.ndarray, ends: np.ndarray, collisions: int, wanted: int) -> np.ndarray:
        """At least ``wanted`` vectors (or all) that share ``collisions`` windows with a query."""
        n = len(self.vectors)
        if wanted >= n:
            return np.arange(n)
        counts = np.zeros(n, np.int64)
        low = high = begins[0]
        for lower, upper in zip(begins.tolist(), ends.tolist()):
            pieces = [o[a:b] for o, a, b in zip(self.order, lower, low)] + [o[a:b] for o, a, b in zip(self.order, high, upper)]
            counts += np.bincount(np.concatenate(pieces), minlength=n)
            low, high = lower, upper
            found = np.flatnonzero(counts >= collisions)
            if len(found) >= wanted:
                break
        return found

    def nearest(self, query: np.ndarray, among: np.ndarray) -> np.ndarray:
        """The inner products of ``query`` with the vectors ``among``."""
        return self.vectors[among] @ query


def _search_block(k: int, projections: int, collisions: float, share: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found: dict[str, list] = {c: [] for c in ("query", "row", "vec_id", "score")}
        if len(block) and len(queries):
            index = CollisionIndex(np.array(block["vector"].tolist(), np.float64), projections)
            rows, ids = block["row"].to_numpy(), block["vec_id"].to_numpy()
            wanted = max(50 * k, int(np.ceil(share * len(block))))
            asked = np.array(queries["vector"].tolist(), np.float64)
            for number, query, (begins, ends) in zip(queries["row"], asked, index.windows(asked)):
                near = index.candidates(begins, ends, int(np.ceil(collisions * projections)), wanted)
                near = near[rows[near] != number]
                score = index.nearest(query, near)
                best = np.lexsort((ids[near], -score))[:k]
                for name, values in zip(found, (np.full(len(best), number), rows[near[best]], ids[near[best]], score[best])):
                    found[name].append(values)
        return pd.DataFrame({c: np.concatenate([np.empty(0, np.float64 if c == "score" else np.int64), *v]) for c, v in found.items()})

    return run


def nearest_vectors(
    vectors: DataFrame, queries: Column, k: int = 20, projections: int = 48, collisions: float = 0.7,
    share: float = 0.2, block: int = 16_384,
) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) where ``queries`` holds,
    the ``k`` other rows with the largest inner product that the search finds.

    Returns query_id, ``rank`` from 1, vec_id and ``score``; ties go to the
    smaller vec_id. Every row is indexed, in blocks of at most about
    ``block`` rows of similar length that see the queries block by block. A
    block is searched until ``share`` of it, and at least 50 * ``k`` rows, lie
    in ``collisions`` of a query's ``projections`` windows; larger values find
    more. Vectors that are null or zero, or hold null or non-finite components,
    take no part, and only vectors with the same number of dimensions are
    compared. Rows that share a vec_id are queries and results each on their own."""
    embedding = F.col("embedding").cast("array<double>")
    numbered = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), embedding.alias("vector"), queries.alias("asks"))
    rows = stored(usable_vectors(numbered.withColumn("row", F.monotonically_increasing_id()).where("vec_id is not null"), "vector"), "vectors")
    asking = max(1, -(-rows.where("asks").count() // block))
    deal = lambda n, seed: F.pmod(F.xxhash64("row", F.lit(seed)), n).cast("int")
    classed = rows.withColumn("class", length_class("vector")).withColumn("dimensions", F.size("vector"))
    sizes = stored(classed.groupBy("class", "dimensions").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")), "lengths")
    every = F.explode(F.sequence(F.lit(0), F.lit(asking - 1)))
    base = classed.join(F.broadcast(sizes.drop("dimensions")), "class").select(
        "row", "vec_id", "vector", F.col("class").alias("lengths"), deal(F.col("blocks"), 1).alias("block"), every.alias("part")
    )
    blocks = sizes.select("dimensions", F.col("class").alias("lengths"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    asked = rows.where("asks").select(
        F.col("row").alias("row"), F.col("vector").alias("vector"), deal(F.lit(asking), 2).alias("part"), F.size("vector").alias("dimensions")
    ).join(F.broadcast(blocks), "dimensions").drop("dimensions")
    found = base.groupBy("lengths", "block", "part").cogroup(asked.groupBy("lengths", "block", "part")).applyInPandas(
        _search_block(k, projections, collisions, share), "query long, row long, vec_id long, score double"
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = rows.where("asks").select(F.col("row").alias("query"), F.col("vec_id").alias("query_id"))
    return best.join(names, "query").select("query_id", "rank", "vec_id", "score")
