"""Connected components by alternating star contractions.

Links are rewritten until every node points straight at the smallest node of
its component. A *large star* links each node's larger neighbours to its
smallest neighbour; a *small star* does the same with its smaller ones. Each
step keeps the components as they are, and the number of rounds grows with
the logarithm of the component size, not with its longest path. Every step
is a combined aggregation and a join on the node, so a node with very many
links is split like any skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.sources.tables import stored


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("src").agg(F.min("dst").alias("low")).withColumnRenamed("src", "of")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = _smallest(both).withColumn("low", F.least("of", "low"))
    larger = both.where(F.col("dst") > F.col("src")).join(low, F.col("src") == F.col("of"))
    return larger.select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    low = _smallest(links)
    moved = links.join(low, F.col("src") == F.col("of")).where(F.col("dst") != F.col("low"))
    return (
        moved.select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        .unionByName(low.select(F.col("of").alias("src"), F.col("low").alias("dst")))
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes`` (node), ``edges`` (src, dst) -> (node, component) where
    component is the smallest node (binary order for strings) of its
    component. Edge endpoints are nodes even when ``nodes`` lacks them; edges
    with a null end and loops link nothing."""
    ends = edges.where(F.col("src") != F.col("dst"))
    links = stored(ends.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        links = stored(_small_star(_large_star(links)), "links")
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node")).where("node is not null")
    everything = nodes.select("node").unionByName(ends).distinct()
    found = links.withColumnRenamed("src", "of").withColumnRenamed("dst", "component")
    return everything.join(found, F.col("node") == F.col("of"), "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
