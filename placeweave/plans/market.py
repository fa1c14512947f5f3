"""Reports on asking prices and listing features per reconciled place."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeweave.functions.dates import snapshot_date
from placeweave.operators import market as mk
from placeweave.operators import standardize as st
from placeweave.operators.quantiles import exact_quantile
from placeweave.operators.reconcile import IDS, broadcast_if_bounded, reconcile, with_ids
from placeweave.plans.context import Inputs
from placeweave.sources.state import input_files, merge_incrementally
from placeweave.sources.tables import read_raw


def _listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Inputs(spark, raw_dir).reconciled_listings()


def neighbourhood_price_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Listings, observations, median price per m² and price range per place.

    Counts and the price range are one aggregation; the median is another,
    exact without holding a place's rows in one task, and joined on the place
    IDs (bounded by the crosswalk)."""
    inp = Inputs(spark, raw_dir)
    rows = with_ids(inp.reconciled_listings())
    counts = rows.groupBy(*IDS).agg(
        F.count_distinct("propertyCode").alias("listings"),
        F.count(F.lit(1)).alias("observations"),
        F.avg(mk.positive("price")).alias("avg_price"),
        F.min(mk.positive("price")).alias("min_price"),
        F.max(mk.positive("price")).alias("max_price"),
    )
    positive = rows.where(F.col("priceByArea") > 0)
    median = exact_quantile(positive, IDS, "priceByArea", 0.5, "median_price_per_m2", inp.portal)
    return (
        counts.join(broadcast_if_bounded(median, inp.portal), IDS, "left")
        .select(*IDS, "listings", "observations", "median_price_per_m2", "avg_price", "min_price", "max_price")
    )


def district_price_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Neighbourhood, district and city level in one rollup aggregation."""
    out = with_ids(_listings(spark, raw_dir)).rollup(*IDS).agg(
        F.grouping_id().alias("g"),
        F.count(F.lit(1)).alias("observations"),
        F.avg(mk.positive("priceByArea")).alias("avg_price_per_m2"),
    )
    level = F.when(F.col("g") == 0, "neighbourhood").when(F.col("g") == 1, "district").otherwise("all")
    return out.select(level.alias("level"), *IDS, "observations", "avg_price_per_m2")


def top_neighbourhoods_by_listings(spark: SparkSession, raw_dir: str, n: int = 10) -> DataFrame:
    per_id = (
        _listings(spark, raw_dir)
        .where(F.col("neighborhood_id").isNotNull())
        .groupBy("neighborhood_id")
        .agg(F.min("neighborhood_n_reconciled").alias("label"), F.count_distinct("propertyCode").alias("listings"))
    )
    top = per_id.orderBy(F.desc("listings"), "neighborhood_id").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("listings"), "neighborhood_id"))
    return top.select(rank.cast("int").alias("rank"), "neighborhood_id", "label", "listings")


def rooms_by_district_pivot(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct listings per district and room count (0..3, 4 and more)."""
    rooms = F.col("rooms")
    bucket = F.when(rooms >= 4, "rooms_4_plus").when(rooms >= 0, F.concat(F.lit("rooms_"), rooms.cast("string")))
    # Rows with null rooms count in no column but still give their district a row.
    codes = (
        _listings(spark, raw_dir)
        .where(F.col("district_id").isNotNull())
        .select("district_id", bucket.alias("bucket"), "propertyCode")
        .distinct()
    )
    buckets = ["rooms_0", "rooms_1", "rooms_2", "rooms_3", "rooms_4_plus"]
    pivot = codes.groupBy("district_id").pivot("bucket", buckets).count()
    return pivot.select("district_id", *[F.coalesce(F.col(b), F.lit(0)).cast("long").alias(b) for b in buckets])


def listing_feature_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return (
        _listings(spark, raw_dir)
        .where(F.col("neighborhood_id").isNotNull())
        .groupBy("neighborhood_id")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            mk.share(F.count_if(F.col("hasLift")), F.count("hasLift")).alias("lift_share"),
            mk.share(F.count_if(F.col("exterior")), F.count("exterior")).alias("exterior_share"),
            (F.count_if(mk.has_parking()) / F.count(F.lit(1))).alias("parking_share"),
        )
    )


def parking_price_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    parking = _listings(spark, raw_dir).where(F.col("district_id").isNotNull() & mk.has_parking())
    return parking.groupBy("district_id").agg(
        F.count_distinct("propertyCode").alias("listings_with_parking"),
        (F.count_if(F.col("parkingSpace.isParkingSpaceIncludedInPrice")) / F.count(F.lit(1))).alias("included_share"),
        F.avg("parkingSpace.parkingSpacePrice").alias("avg_parking_price"),
    )


def approx_price_quantiles(spark: SparkSession, raw_dir: str, accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th percentiles of price per m² per place from a
    bounded-memory quantile sketch (rank error about 1/accuracy)."""
    rows = _listings(spark, raw_dir).where(F.col("neighborhood_id").isNotNull() & (F.col("priceByArea") > 0))
    q = F.percentile_approx("priceByArea", [0.1, 0.5, 0.9], accuracy)
    out = rows.groupBy("neighborhood_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("neighborhood_id", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def approx_distinct_listings_by_district(spark: SparkSession, raw_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct listings per district and snapshot."""
    rows = _listings(spark, raw_dir).where(F.col("district_id").isNotNull())
    return rows.groupBy("district_id", snapshot_date().alias("snapshot_date")).agg(
        F.approx_count_distinct("propertyCode", rsd).alias("approx_listings")
    )


def distinct_listings_by_period(spark: SparkSession, raw_dir: str, state_dir: str | None = None, log2_size: int = 14) -> DataFrame:
    """Estimated distinct listings per district and month, quarter and year.

    Each district and snapshot keeps one summary of its codes (a sketch of at
    most 2^``log2_size`` bytes). Periods are counted by merging summaries, and a
    later snapshot file only adds its own: listing rows are read once. The
    standard error is below 1%; small counts are exact. Summaries belong to the
    crosswalk they were made with; after a change of it, new ones are made."""
    inp = Inputs(spark, raw_dir)
    crosswalk = hashlib.sha1(repr(sorted(input_files(read_raw(spark, raw_dir, "portal_lookup")))).encode()).hexdigest()[:12]
    root = os.path.join(state_dir or inp.out("distinct_listings_by_period", "state", "distinct_listings"), crosswalk)
    key = ["district_id", "snapshot_date"]

    def summarise(rows: DataFrame) -> DataFrame:
        placed = reconcile(st.format_listings(rows, inp.city), inp.portal).where("district_id is not null")
        return placed.groupBy("district_id", snapshot_date().alias("snapshot_date")).agg(F.hll_sketch_agg("propertyCode", log2_size).alias("codes"))

    def merge(state: DataFrame | None, new: DataFrame) -> DataFrame:
        return new if state is None else state.unionByName(new).groupBy(*key).agg(F.hll_union_agg("codes").alias("codes"))

    summaries = merge_incrementally(spark, root, read_raw(spark, raw_dir, "listing_snapshot"), summarise, merge)
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("snapshot_date", p).alias("period_start")) for p in ("month", "quarter", "year")]))
    return summaries.select("district_id", "codes", periods.alias("p")).groupBy("district_id", "p.period", "p.period_start").agg(
        F.count(F.lit(1)).alias("snapshots"), F.hll_sketch_estimate(F.hll_union_agg("codes")).alias("approx_listings")
    )


def approx_frequent_spellings(spark: SparkSession, raw_dir: str, min_share: float = 0.01) -> DataFrame:
    """Raw neighbourhood spellings making up at least ``min_share`` of all
    listing rows. Counts are exact (a map-side combined count per value), which
    is within any approximation bound; the row total comes from file metadata."""
    listings = Inputs(spark, raw_dir).listings
    total = listings.count()
    counts = listings.groupBy("neighborhood").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= F.lit(min_share * total))


def coordinate_outliers(spark: SparkSession, raw_dir: str, max_km: float = 3.0) -> DataFrame:
    inp = Inputs(spark, raw_dir)
    rows = inp.reconciled_listings().where(
        F.col("neighborhood_id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    out = mk.far_from_centre(rows.select("propertyCode", "source_file", "neighborhood_id", "latitude", "longitude"), "neighborhood_id", max_km, inp.portal)
    return out.select("propertyCode", "source_file", "neighborhood_id", "latitude", "longitude", "distance_km")


def price_outliers_by_neighbourhood(spark: SparkSession, raw_dir: str) -> DataFrame:
    inp = Inputs(spark, raw_dir)
    rows = inp.reconciled_listings().where(F.col("neighborhood_id").isNotNull() & (F.col("priceByArea") > 0))
    cols = rows.select("propertyCode", "source_file", "neighborhood_id", "priceByArea")
    out = mk.interquartile_outliers(cols, "neighborhood_id", "priceByArea", inp.portal)
    return out.select("propertyCode", "source_file", "neighborhood_id", "priceByArea", "q1", "q3")
