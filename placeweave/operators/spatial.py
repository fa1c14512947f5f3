"""Exact nearest-neighbour search on a multi-resolution grid.

Reference points are bucketed into square cells; a query point looks only at
the 3x3 block of cells around its own. The nearest candidate found there is
provably the nearest overall when it is closer than any point outside the
block can be (a haversine lower bound from the block's edges); otherwise the
point moves on to a grid four times coarser. Every point starts on the
finest grid, so dense areas (a neighbourhood holding a large share of all
listings) resolve on tiny cells with few candidates each, and only the few
points far from every reference climb to coarse cells: no query point is
compared with all references of its area. The last level spans the globe, so every point
resolves. Each level's resolved and still-pending points are checkpointed
(written to the cluster's checkpoint folder): the next level's plan then
starts from those files, so plans stay small however many levels run and a
lost executor never forces earlier levels to be recomputed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions.geo import EARTH_RADIUS_KM, haversine_km

# Finest cells are about 11 m; each level is four times coarser.
FINEST_CELL_DEG = 0.0001
LEVELS = 11
GLOBE_CELL_DEG = 180.0


def grid_levels(finest: float = FINEST_CELL_DEG, levels: int = LEVELS) -> list[float]:
    return [finest * 4**k for k in range(levels)] + [GLOBE_CELL_DEG]


def block_bound_km(lat: Column, lon: Column, s: float) -> Column:
    """Smallest possible distance from (lat, lon) to any point outside the 3x3
    block of cells of size ``s`` degrees around it."""
    i = F.floor(lat / s)
    j = F.floor(lon / s)
    dlat = F.least(lat - (i - 1) * s, (i + 2) * s - lat)
    dlon = F.least(lon - (j - 1) * s, (j + 2) * s - lon)
    lat_lo, lat_hi = F.radians((i - 1) * s), F.radians((i + 2) * s)
    cos_min = F.greatest(F.lit(0.0), F.least(F.cos(lat_lo), F.cos(lat_hi)))
    by_lat = EARTH_RADIUS_KM * F.radians(dlat)
    hav = F.cos(F.radians(lat)) * cos_min * F.pow(F.sin(F.radians(dlon) / 2), 2)
    by_lon = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(hav)))
    return F.least(by_lat, by_lon)


def nearest_reference(points: DataFrame, references: DataFrame, levels: list[float] | None = None) -> DataFrame:
    """For each distinct (lat, lon) of ``points``: the ``ref_id`` of the nearest
    of ``references`` (lat, lon, ref_id) by haversine distance, the smallest
    ``ref_id`` on equal distance, and that distance in km."""
    levels = levels or grid_levels()
    refs = references.select("lat", "lon", "ref_id").distinct().checkpoint()
    pending = points.select("lat", "lon").distinct().checkpoint()
    offsets = F.array(*[F.struct(F.lit(a).alias("di"), F.lit(b).alias("dj")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    resolved_parts: list[DataFrame] = []
    for s in levels:
        if pending.isEmpty():
            break
        cells = refs.select(
            F.floor(F.col("lat") / s).alias("ci"), F.floor(F.col("lon") / s).alias("cj"),
            F.col("lat").alias("r_lat"), F.col("lon").alias("r_lon"), "ref_id",
        )
        probes = pending.select("lat", "lon", F.explode(offsets).alias("o")).select(
            "lat", "lon",
            (F.floor(F.col("lat") / s) + F.col("o.di")).alias("ci"),
            (F.floor(F.col("lon") / s) + F.col("o.dj")).alias("cj"),
        )
        d = haversine_km(F.col("lat"), F.col("lon"), F.col("r_lat"), F.col("r_lon"))
        best = (
            probes.join(cells, ["ci", "cj"])
            .groupBy("lat", "lon")
            .agg(F.min(F.struct(d.alias("distance_km"), F.col("ref_id"))).alias("b"))
            .select("lat", "lon", F.col("b.ref_id").alias("ref_id"), F.col("b.distance_km").alias("distance_km"))
        )
        if s < GLOBE_CELL_DEG:
            best = best.where(F.col("distance_km") < block_bound_km(F.col("lat"), F.col("lon"), s))
        best = best.checkpoint()
        resolved_parts.append(best)
        pending = pending.join(best.select("lat", "lon"), ["lat", "lon"], "left_anti").checkpoint()
    nothing = refs.select("lat", "lon", "ref_id", F.lit(0.0).alias("distance_km")).limit(0)
    return reduce(DataFrame.unionByName, resolved_parts, nothing)
