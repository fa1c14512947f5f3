"""Near-duplicate vectors by sorted projection passes.

Each pass hashes every vector with random hyperplanes, sorts all vectors by
the concatenated bits and compares each with the next few. Vectors at a small
angle share their first bits in most passes and so become neighbours in some.
Pairs verified by their cosine are joined to groups across passes. Inside a
group all links are then counted, so a group far larger than the window has
its true numbers too.

How many passes all rows take follows from their number: the more rows, the
more bits two vectors must share to lie within one window. Where many vectors
point in a similar direction, more rows share their first bits. Each pass
therefore measures how many bits set a row apart from the ends of its window,
and rows whose partner may still be unseen go on, with ever wider windows,
until few enough are left to compare them all.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.llm.links import block_links, by_group, components, in_block_pairs, local_roots
from placeweave.sources.tables import stored

BITS = 63
WIDEST = 2048  # window from which on comparing all remaining rows is cheaper
DEVIATIONS = np.linspace(0, 8, 1601)
BELOW = np.array([(1 + math.erf(x / math.sqrt(2))) / 2 for x in DEVIATIONS])  # the normal distribution function


def usable_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has no null or non-finite component and is not zero."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(finite & F.exists(column, lambda x: x != 0))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def _normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = matrix(batch.column("embedding"))
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)  # so that no square overflows
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(list(units), pa.list_(pa.float64()))], ["row", "unit"])


def even_bits(n_rows: int, window: int) -> int:
    """Bits that no more than a window of evenly spread rows is expected to share."""
    return max(0, math.ceil(math.log2(max(1, n_rows / window))) + 1)


def passes_needed(n_rows: int, cosine: float, window: int, miss: float) -> int:
    """Passes after which a pair at exactly ``cosine`` has stayed apart with a
    probability of at most ``miss``: its vectors must agree in enough bits
    that no more than a window of rows is expected to share them."""
    agree = 1 - math.acos(cosine) / math.pi
    bits = even_bits(n_rows, window)
    return max(1, math.ceil(math.log(miss) / math.log(1 - agree**bits))) if agree**bits < 1 else 1


def _hyperplanes(dimensions: int, number: int) -> np.ndarray:
    return np.random.default_rng(number).standard_normal((dimensions, BITS))


def _sort_keys(passes: range) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each vector once per pass, with its key: the signs of its projections."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[tuple[int, int], np.ndarray] = {}
        weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        for batch in batches:
            vectors = matrix(batch.column("unit"))
            for number in passes if len(vectors) else ():
                shape = vectors.shape[1], number
                if shape not in planes:
                    planes[shape] = _hyperplanes(*shape)
                keys = ((vectors @ planes[shape] > 0) * weights).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), number, np.int32)), pa.array(keys), *batch.columns], ["pass", "key", "row", "unit"]
                )

    return run


def near_neighbours(vectors: np.ndarray, window: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j), j up to ``window`` rows before i, with at least ``cosine``.
    Where i, j and a row between them are all linked, the longest link is left
    out: the other two join the same rows."""
    n = len(vectors)
    linked = np.zeros((window + 1, n), dtype=bool)  # by distance
    block = min(4 * window, 1024)
    for start in range(0, n, block):
        stop = min(n, start + block)
        first = max(0, start - window)
        near = vectors[start:stop] @ vectors[first:stop].T >= cosine
        rows = np.arange(start, stop)
        for distance in range(1, window + 1):
            usable = rows[rows - distance >= first]
            linked[distance, usable] = near[usable - start, usable - distance - first]
    nearest = np.where(linked.any(axis=0), np.argmax(linked, axis=0), 0)
    here, there = [], []
    for distance in range(1, window + 1):
        i = np.flatnonzero(linked[distance])
        step = nearest[i]
        i = i[(step == distance) | ~linked[distance - step, i - step]]
        here.append(i)
        there.append(i - distance)
    return np.concatenate(here), np.concatenate(there)


PAIRS = pa.schema([
    ("src", pa.int64()), ("dst", pa.int64()),
    ("seam", pa.int32()), ("place", pa.int32()), ("pass", pa.int32()), ("row", pa.int64()), ("unit", pa.list_(pa.float64())),
    ("apart", pa.float64()),
])
PAIRS_SQL = "src long, dst long, seam int, place int, pass int, row long, unit array<double>, apart double"


def _found(number: np.ndarray, rows: np.ndarray, units: np.ndarray, window: int, cosine: float) -> pa.RecordBatch:
    i, j = near_neighbours(units, window, cosine)
    same = number[i] == number[j]
    ends = [pa.array(rows[i[same]]), pa.array(rows[j[same]])]
    return pa.RecordBatch.from_arrays(ends + [pa.nulls(len(ends[0]), f.type) for f in list(PAIRS)[2:]], schema=PAIRS)


def shared_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading bits two keys have in common."""
    differ = a ^ b
    high = differ >> 32
    return BITS - np.where(high > 0, 32 + np.frexp(high)[1], np.frexp(differ & 0xFFFFFFFF)[1])


def chance_apart(
    number: np.ndarray, keys: np.ndarray, units: np.ndarray, rows: np.ndarray, window: int, cosine: float, even: int
) -> np.ndarray:
    """For sorted vectors at the positions ``rows``, the logarithm of the chance
    that a vector at ``cosine`` to them lies outside their window.

    It lies inside if it shares one bit more than both ends of the window do.
    How likely it shares a bit follows from the row's distance to that
    hyperplane. An end that is linked to the row belongs to its own group, not
    to a crowd around it, and counts as among evenly spread rows."""
    bits = np.zeros(len(rows), np.int64)
    for ends in (rows - window, rows + window):
        shared = shared_bits(keys[rows], keys[ends]) + 1
        own = np.einsum("ij,ij->i", units[rows], units[ends]) >= cosine
        shared = np.where(own, np.minimum(shared, even), shared)
        bits = np.maximum(bits, np.where(number[rows] == number[ends], shared, 0))
    slope = cosine / math.sqrt(max(1 - cosine**2, 1e-12))
    chance = np.zeros(len(rows))
    for one in np.unique(number[rows]):
        here = np.flatnonzero(number[rows] == one)
        agree = np.interp(slope * np.abs(units[rows[here]] @ _hyperplanes(units.shape[1], int(one))), DEVIATIONS, BELOW)
        share = np.column_stack([np.ones(len(here)), np.cumprod(agree, axis=1), np.zeros(len(here))])
        chance[here] = share[np.arange(len(here)), bits[here]]
    return np.log1p(-np.minimum(chance, 1 - 1e-12))


def _compare_sorted(window: int, cosine: float, even: int, batch_rows: int = 8192) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of near neighbours within a task's rows, each row's
    :func:`chance_apart` where its whole window is in the task, and the rows at
    its ends, which :func:`_compare_seam` compares with those of the next task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = held = None  # the first rows of all, the last of what came before
        for batch in batches:
            for at in range(0, batch.num_rows, batch_rows):
                part = batch.slice(at, batch_rows)
                new = part.column("pass").to_numpy(), part.column("row").to_numpy(), matrix(part.column("unit")), part.column("key").to_numpy()
                if first is None or len(first[0]) < window:
                    first = tuple(x[:window] if f is None else np.concatenate([f, x])[:window] for f, x in zip(first or (None,) * 3, new))
                held = new if held is None else tuple(np.concatenate([h, x]) for h, x in zip(held, new))
                number, rows, units, keys = held
                yield _found(number, rows, units, window, cosine)
                if len(rows) > 2 * window:
                    inner = np.arange(window, len(rows) - window)
                    apart = pa.array(chance_apart(number, keys, units, inner, window, cosine, even))
                    columns = {"row": pa.array(rows[inner]), "apart": apart}
                    yield pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(len(inner), f.type)) for f in PAIRS], schema=PAIRS)
                held = tuple(x[-2 * window :] for x in held)
        task = TaskContext.get().partitionId()
        for seam, place, ends in ((task - 1, 1, first), (task, 0, held and tuple(x[-window:] for x in held[:3]))):
            if ends is not None:
                number, rows, units = ends
                places = place * window + np.arange(len(rows))
                yield pa.RecordBatch.from_arrays([
                    *(pa.nulls(len(rows), pa.int64()) for _ in range(2)), pa.array(np.full(len(rows), seam, np.int32)),
                    pa.array(places.astype(np.int32)), pa.array(number), pa.array(rows), pa.array(list(units), pa.list_(pa.float64())),
                    pa.nulls(len(rows), pa.float64()),
                ], schema=PAIRS)

    return run


def _compare_seam(window: int, cosine: float) -> Callable[[pa.Table], pa.RecordBatch]:
    def run(group: pa.Table) -> pa.RecordBatch:
        found = _found(group.column("pass").to_numpy(), group.column("row").to_numpy(), matrix(group.column("unit")), window, cosine)
        return found.select(["src", "dst"])

    return run


def _join_linked(cosine: float) -> Callable[[pa.Table], pa.RecordBatch]:
    """One edge for each row that is linked to an earlier one, directly or not."""

    def run(group: pa.Table) -> pa.RecordBatch:
        units, rows = matrix(group.column("unit")), group.column("row").to_numpy()
        left, right, linked = block_links(group, lambda a, b: units[a] @ units[b].T >= cosine)
        root = local_roots(linked, left, right, len(rows))
        joined = np.flatnonzero(root != np.arange(len(rows)))
        return pa.RecordBatch.from_arrays([pa.array(rows[joined]), pa.array(rows[root[joined]])], ["src", "dst"])

    return run


def _count_links(cosine: float) -> Callable[[pa.Table], pa.RecordBatch]:
    def run(group: pa.Table) -> pa.RecordBatch:
        units = matrix(group.column("unit"))
        left, right, linked = block_links(group, lambda a, b: units[a] @ units[b].T >= cosine)
        count = np.zeros(len(units), np.int64)
        count[left] = linked.sum(axis=1)
        if left is not right:
            count[right] = linked.sum(axis=0)
        return pa.RecordBatch.from_arrays([group.column("row").combine_chunks(), pa.array(count)], ["row", "links"])

    return run


def _find_edges(units: DataFrame, cosine: float, window: int, miss: float, passes_at_once: int, block: int, few: int) -> DataFrame:
    """Edges that join the similar rows of ``units`` (row, unit), whose vectors
    all have one number of dimensions, to groups."""
    count = units.count()
    passes = passes_needed(count, cosine, window, miss)
    edges, chances, rest, done, width = units.select(F.col("row").alias("src"), F.col("row").alias("dst")).limit(0), None, units, 0, window
    while done < passes or (count > few and width < WIDEST):
        if done >= passes:
            width *= 2
        numbers = range(done, min(passes, done + passes_at_once) if done < passes else done + passes_at_once)
        done = numbers.stop
        # Enough rows in each task that its two ends don't meet.
        tasks = max(1, min(int(units.sparkSession.conf.get("spark.sql.shuffle.partitions")), count // (8 * width)))
        keyed = rest.mapInArrow(_sort_keys(numbers), "pass int, key long, row long, unit array<double>")
        ordered = keyed.repartitionByRange(tasks, "pass", "key", "row").sortWithinPartitions("pass", "key", "row")
        found = stored(ordered.mapInArrow(_compare_sorted(width, cosine, even_bits(count, width)), PAIRS_SQL), "pairs")
        seams = found.where("seam is not null").drop("src", "dst").repartition("seam").sortWithinPartitions("seam", "place")
        across = seams.mapInArrow(by_group(["seam"], _compare_seam(width, cosine)), "src long, dst long")
        edges = edges.unionByName(found.where("src is not null").select("src", "dst")).unionByName(across)
        measured = found.where("apart is not null").select("row", "apart")
        chances = measured if chances is None else chances.unionByName(measured)
        if done >= passes:
            # A pair is as good as seen once one of its rows is, so that row can go.
            seen = chances.groupBy("row").agg(F.sum("apart").alias("apart")).where(F.col("apart") <= math.log(miss))
            rest = stored(rest.join(seen, "row", "left_anti"), "rest")
            count = rest.count()
    everyone = in_block_pairs(rest.withColumn("all", F.lit(0)), "all", "row", block)
    return edges.unionByName(everyone.mapInArrow(by_group(["all", "first", "second"], _join_linked(cosine)), "src long, dst long"))


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.95, window: int = 48, miss: float = 1e-3, passes_at_once: int = 8, block: int = 2048,
    few: int = 16_384,
) -> DataFrame:
    """Link the rows of ``vectors`` (vec_id, embedding) whose cosine is at
    least ``cosine``, and group linked rows.

    Returns vec_id, ``n_links`` (other rows linked directly), ``component_id``
    (smallest vec_id reachable by links, itself included) and ``kept`` (vec_id
    is component_id). Cosines are worked out in double precision. Null, empty
    and zero vectors, and those with null or non-finite components, link with
    nothing. Only vectors with the same number of dimensions can be linked; each
    number is searched on its own. Rows that share a vec_id are linked like any
    others. Other columns are ignored.

    No pair below ``cosine`` is ever linked. A pair above it stays unlinked
    only if no pass brings its two groups together; ``miss`` bounds that
    chance for a lone pair at exactly ``cosine``, however crowded its
    direction is. Once at most ``few`` rows are left above that chance, they
    are all compared with each other."""
    rows = stored(
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        .withColumn("row", F.monotonically_increasing_id()),
        "vectors",
    )
    usable = stored(usable_vectors(rows.select("row", "embedding"), "embedding").withColumn("size", F.size("embedding")), "usable")
    none = usable.limit(0)
    units, edges = none.select("row", F.col("embedding").alias("unit")), none.select(F.col("row").alias("src"), F.col("row").alias("dst"))
    for (size,) in usable.select("size").distinct().orderBy("size").collect():
        alike = usable.where(F.col("size") == size).select("row", "embedding")
        found = stored(alike.mapInArrow(_normalise, "row long, unit array<double>"), "units")
        units = units.unionByName(found)
        edges = edges.unionByName(_find_edges(found, cosine, window, miss, passes_at_once, block, few))
    groups = stored(components(edges), "groups")
    members = units.join(groups.withColumnRenamed("node", "row"), "row")
    links = (
        in_block_pairs(members, "component", "row", block)
        .mapInArrow(by_group(["component", "first", "second"], _count_links(cosine)), "row long, links long")
        .groupBy("row").agg(F.sum("links").alias("n_links"))
    )
    # Rows are numbered in input order; a group is named after its smallest vec_id.
    named = rows.select("row", "vec_id").join(groups.withColumnRenamed("node", "row"), "row", "left").join(links, "row", "left")
    smallest = named.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("smallest"))
    result = named.join(smallest, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("smallest", "vec_id").alias("component_id")
    )
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
