"""Areas where many codes crowd together, as groups of touching dense grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.operators.graph import connected_components
from placeweave.operators.reconcile import broadcast_if_small
from placeweave.sources.tables import stored


def hotspots(points: DataFrame, cells_per_degree: int, times_mean: int = 2) -> DataFrame:
    """Group the dense cells of ``points`` (code, latitude, longitude).

    A cell is dense if it has at least ``times_mean`` times as many codes as the
    mean cell with any. Dense cells that touch, at a corner too, form one
    hotspot, named after its smallest cell. Repeated points count once; points
    without coordinates are left out. Codes are counted by combined aggregates,
    so one crowded cell never has to fit in one task."""
    cell = lambda c: F.floor(F.col(c) * cells_per_degree).cast("int")
    located = points.dropna(subset=["latitude", "longitude"])
    codes = stored(located.select(F.struct(cell("latitude").alias("lat_cell"), cell("longitude").alias("lon_cell")).alias("cell"), "code").distinct(), "cells")
    counts = codes.groupBy("cell").agg(F.count(F.lit(1)).alias("listings"))
    cells, listings = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("listings"), F.lit(0))).first()
    dense = stored(counts.where(F.col("listings") * cells >= times_mean * listings).select("cell"), "dense")
    # Half of the eight neighbours are enough: the other half link back.
    ahead = F.array(*[
        F.struct((F.col("cell.lat_cell") + a).alias("lat_cell"), (F.col("cell.lon_cell") + b).alias("lon_cell")) for a, b in ((0, 1), (1, -1), (1, 0), (1, 1))
    ])
    touching = dense.select(F.col("cell").alias("src"), F.explode(ahead).alias("dst")).join(dense.withColumnRenamed("cell", "dst"), "dst", "left_semi")
    groups = stored(connected_components(dense.withColumnRenamed("cell", "node"), touching).withColumnRenamed("node", "cell"), "groups")
    members = codes.join(broadcast_if_small(groups), "cell").select("component", "code").distinct()
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("cells"))
    return members.groupBy("component").agg(F.count(F.lit(1)).alias("listings")).join(sizes, "component").select("component.*", "cells", "listings")
