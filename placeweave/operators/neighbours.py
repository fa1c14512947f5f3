"""The k nearest offers of the same market, found exactly.

Offers are sorted along a curve that keeps near places together, and each run
of them is searched on its own: no pairs of offers are shuffled. An offer is
settled when everything as near as its k-th neighbour lies inside its run. The
others are searched again along curves that bend elsewhere. The few that are
left, such as those at a very crowded address, look at the cells around their
own, on the grid that suits the distance they have found so far. For them,
offers at one place are reduced to the k + 1 with the smallest codes, as no
offer can have more of them among its k nearest others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeweave.functions.geo import EARTH_RADIUS_KM, haversine_km
from placeweave.operators.spatial import GLOBE_CELL_DEG, block_bound_km, grid_levels
from placeweave.sources.tables import stored

# The finest cells are about 28 m wide.
LEVELS = grid_levels(0.00025, 10)
SMALL_MARKET = 2000
# Moved by a third of its length, a curve bends far from where it did before.
SHIFTS = (0.0, 1 / 3, 2 / 3)
STEPS = 1 << 29  # of a coordinate along the curve: 360 degrees
SPREAD = ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555))


def _first(df: DataFrame, keys: list[str], order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows per key. Spark drops the others before it shuffles."""
    line = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_n", F.row_number().over(line)).where(F.col("_n") <= n).drop("_n")


def _cell(c: str, size: float) -> Column:
    return F.floor(F.col(c) / size)


def _nearest(pairs: DataFrame, place: list[str], n: int) -> DataFrame:
    """(place, found): the ``n`` nearest codes of each place among ``pairs``."""
    away = haversine_km(F.col("lat"), F.col("lon"), F.col("o_lat"), F.col("o_lon"))
    near = _first(pairs.select(*place, away.alias("km"), "code", "value"), place, ["km", "code"], n)
    return near.groupBy(*place).agg(F.array_sort(F.collect_list(F.struct("km", "code", "value"))).alias("found"))


def _along(lat: np.ndarray, lon: np.ndarray, shift: float) -> np.ndarray:
    """Where places lie on the curve: the bits of both coordinates in turn. It
    never falls when a coordinate grows."""
    at = np.zeros(len(lat), np.int64)
    for c, bit in ((lat, 1), (lon, 0)):
        x = np.clip(np.floor((c / 360 + 0.5 + shift) * STEPS), 0, 2 * STEPS - 1).astype(np.int64)
        for by, mask in SPREAD:
            x = (x | (x << by)) & mask
        at |= x << bit
    return at


def _placed(shift: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.append_column("at", pa.array(_along(b["lat"].to_numpy(), b["lon"].to_numpy(), shift)))

    return place


def _km(lat: np.ndarray, lon: np.ndarray, o_lat: np.ndarray, o_lon: np.ndarray) -> np.ndarray:
    a = np.sin(np.radians(o_lat - lat) / 2) ** 2 + np.cos(np.radians(lat)) * np.cos(np.radians(o_lat)) * np.sin(np.radians(o_lon - lon) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1, np.sqrt(a)))


def _search_run(run: pa.Table, k: int, shift: float, first: bool, last: bool) -> pa.RecordBatch:
    """The nearest offers of those rows of a run that ask for them, or null where
    nearer ones may lie outside. ``first``, ``last``: the market starts or ends here."""
    run = run.combine_chunks()
    lat, lon, at = (run[c].to_numpy() for c in ("lat", "lon", "at"))
    rank = pc.rank(run["code"], tiebreaker="dense").to_numpy().astype(np.int64)
    asks, offered = np.flatnonzero(run["asks"].to_numpy()), np.flatnonzero(run["offered"].to_numpy())
    up, east = np.radians(lat), np.radians(lon)
    points = np.stack([np.cos(up) * np.cos(east), np.cos(up) * np.sin(east), np.sin(up)], 1)
    points -= points.mean(0)
    square = (points**2).sum(1)
    n = min(len(offered), k + 9)
    near, km, sure = np.zeros((len(asks), k), np.int64), np.full((len(asks), k), np.inf), np.ones(len(asks), bool)
    for start in range(0, len(asks) if n else 0, 500):
        q = asks[start : start + 500]
        apart = square[q, None] + square[offered] - 2 * points[q] @ points[offered].T
        some = np.argpartition(apart, n - 1, 1)[:, :n]
        o = offered[some]
        away = np.where(rank[o] == rank[q, None], np.inf, _km(lat[q, None], lon[q, None], lat[o], lon[o]))
        order = np.lexsort((rank[o], away))[:, :k]
        part = slice(start, start + len(q))
        near[part, : order.shape[1]], km[part, : order.shape[1]] = np.take_along_axis(o, order, 1), np.take_along_axis(away, order, 1)
        if n < len(offered):  # offers left out must be farther than those found, whatever the rounding
            reach = (2 * np.sin(np.minimum(km[part, -1] / EARTH_RADIUS_KM, np.pi) / 2)) ** 2
            sure[part] = reach * (1 + 1e-6) + 1e-14 * square.max() < np.take_along_axis(apart, some, 1).max(1)
    far = km[:, -1]
    if not (first and last):
        angle = np.minimum(far / EARTH_RADIUS_KM, 3) * (1 + 1e-9) + 1e-11
        ratio = np.sin(np.minimum(angle, np.pi / 2)) / np.maximum(np.cos(up[asks]), 1e-300)
        dlat, dlon = np.degrees(angle), np.degrees(np.arcsin(np.minimum(ratio, 1)))
        sure &= (ratio < 1) & (np.abs(lon[asks]) + dlon < 180) & (np.abs(lat[asks]) + dlat < 90)
        sure &= first | (_along(lat[asks] - dlat, lon[asks] - dlon, shift) > at[0])
        sure &= last | (_along(lat[asks] + dlat, lon[asks] + dlon, shift) < at[-1])
    kept = np.isfinite(km) & sure[:, None]
    ends, chosen = np.concatenate([[0], kept.sum(1).cumsum()]), near[kept]
    found = pa.StructArray.from_arrays([pa.array(km[kept]), run["code"].combine_chunks().take(pa.array(chosen)), run["value"].combine_chunks().take(pa.array(chosen))], ["km", "code", "value"])
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found, mask=pa.array(~sure))
    out = run.select([c for c in run.column_names if c not in ("at", "asks", "offered", "far")]).take(pa.array(asks))
    out = out.append_column("far", pa.array(np.fmin(far, run["far"].to_numpy()[asks]))).append_column("nearest", lists)
    return out.combine_chunks().to_batches()[0] if len(asks) else None


def _search(market: list[str], k: int, shift: float, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Search sorted rows in runs of ``size`` to twice as many offers of one market."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, now, first = None, None, False
        for batch in batches:
            start = 0
            for end in sorted({e for c in market for e in pc.run_end_encode(batch[c]).run_ends.to_pylist()}):
                key, rows = [batch[c][start].as_py() for c in market], pa.Table.from_batches([batch.slice(start, end - start)])
                if key != now:
                    if held is not None:
                        yield _search_run(held, k, shift, first, True)
                    held, first, now = rows, now is not None, key
                else:
                    held = pa.concat_tables([held, rows])
                while len(held) >= 2 * size:
                    yield _search_run(held.slice(0, size), k, shift, first, False)
                    held, first = held.slice(size), False
                start = end
        if held is not None:
            yield _search_run(held, k, shift, first, False)

    return lambda batches: (found for found in search(batches) if found is not None)


def _around(pending: DataFrame, offers: DataFrame, market: list[str], k: int) -> DataFrame:
    """The nearest offers of ``pending`` ones among the cells around their own, on
    the finest grid where those hold everything within the distance ``far``."""
    place = [*market, "lat", "lon"]
    level = F.coalesce(*[F.when(F.col("far") < block_bound_km(F.col("lat"), F.col("lon"), s), s) for s in LEVELS[:-1]], F.lit(GLOBE_CELL_DEG))
    places = stored(pending.groupBy(*place).agg(F.min("far").alias("far")).select(*place, level.alias("level")), "places")
    others = stored(_first(offers.select(*place, "code", "value"), place, ["code"], k + 1), "places").withColumnsRenamed({"lat": "o_lat", "lon": "o_lon"})
    around = [F.explode(F.array(*[F.lit(d) for d in (-1, 0, 1)])).alias(name) for name in ("di", "dj")]
    found = []
    for (size,) in places.select("level").distinct().collect():
        cells = others.select(*market, _cell("o_lat", size).alias("ci"), _cell("o_lon", size).alias("cj"), "o_lat", "o_lon", "code", "value")
        probes = places.where(F.col("level") == size).select(*place, around[0]).select("*", around[1]).select(
            *place, (_cell("lat", size) + F.col("di")).alias("ci"), (_cell("lon", size) + F.col("dj")).alias("cj")
        )
        found.append(_nearest(probes.join(cells, [*market, "ci", "cj"]), place, k + 1))
    nearest = F.slice(F.filter("found", lambda o: o["code"] != F.col("code")), 1, k)
    return pending.join(stored(reduce(DataFrame.unionByName, found), "neighbours"), place).select(*offers.columns, nearest.alias("nearest"))


def nearest_offers(offers: DataFrame, market: list[str], k: int, small: int = SMALL_MARKET) -> DataFrame:
    """Add to ``offers`` (market columns, code, lat, lon, value) an array
    ``nearest`` of up to ``k`` structs (km, code, value): the nearest offers of
    other codes in the same market, nearest first, the smaller code on equal
    distance. A code has one offer per market; no column may be null. Markets of
    up to ``small`` offers are searched whole, larger ones in runs of at least as many."""
    columns = offers.columns
    ddl = lambda df: ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    value = offers.schema["value"].dataType.simpleString()
    result = f"{ddl(offers)}, far double, nearest array<struct<km: double, code: string, value: {value}>>"
    flags = lambda df, asks, offered: df.withColumns({"asks": F.lit(asks), "offered": F.lit(offered)})
    no_bound = F.lit(float("inf")).alias("far")
    rows, settled = flags(offers.select("*", no_bound), True, True), []
    for shift in SHIFTS:
        placed = rows.mapInArrow(_placed(shift), f"{ddl(rows)}, at long")
        lined = placed.repartitionByRange(*market, "at").sortWithinPartitions(*market, "at")
        found = stored(lined.mapInArrow(_search(market, k, shift, max(small, 1)), result), "neighbours")
        settled.append(found.where("nearest is not null").select(*columns, "nearest"))
        pending = found.where("nearest is null").select(*columns, "far")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        rows = flags(offers.select("*", no_bound), False, True).unionByName(flags(pending, True, False))
    return reduce(DataFrame.unionByName, [*settled, _around(pending, offers, market, k)])
