"""Where listings stand among their neighbours, and where they crowd together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.functions.dates import snapshot_date
from placeweave.operators.hotspots import hotspots
from placeweave.operators.neighbours import nearest_offers
from placeweave.plans.context import Inputs
from placeweave.sources.tables import stored

# A five-hundredth of a degree is about 200 metres.
HOTSPOT_CELLS_PER_DEGREE = 500


def comparable_listings(spark: SparkSession, raw_dir: str, comparables: int = 5) -> DataFrame:
    """Each listing's price per m² against the median of its nearest listings of
    the same snapshot, type and number of rooms: offers that are too dear or
    unusually cheap stand out. Of several rows of a listing and date, the one
    fetched last counts; rows without a place, rooms or price per m² don't."""
    market = ["snapshot_date", "propertyType", "rooms"]
    rows = Inputs(spark, raw_dir).formatted_listings().withColumn("snapshot_date", snapshot_date())
    rows = rows.where("priceByArea > 0").dropna(subset=["rooms", "latitude", "longitude"])
    latest = F.min(F.struct((-F.unix_micros("fetched_at")).alias("age"), "priceByArea", "propertyType", "rooms", "latitude", "longitude"))
    offers = rows.groupBy("propertyCode", "snapshot_date").agg(latest.alias("o")).select(
        *market[:1], "o.propertyType", "o.rooms", F.col("propertyCode").alias("code"),
        F.col("o.latitude").alias("lat"), F.col("o.longitude").alias("lon"), F.col("o.priceByArea").alias("value"),
    )
    compared = nearest_offers(stored(offers, "offers"), market, comparables)
    prices, n = F.array_sort(F.transform("nearest", lambda o: o["value"])), F.size("nearest")
    middle = lambda at: F.get("prices", F.floor(at).cast("int"))
    median = (middle((F.col("comparables") - 1) / 2) + middle(F.col("comparables") / 2)) / 2
    found = compared.withColumns({"prices": prices, "comparables": n}).withColumn("comparable_price_per_m2", median)
    return found.select(
        F.col("code").alias("propertyCode"), "snapshot_date", F.col("value").alias("priceByArea"), "comparables",
        (1000 * F.get("nearest", F.col("comparables") - 1)["km"]).alias("farthest_m"), "comparable_price_per_m2",
        (100 * (F.col("value") - F.col("comparable_price_per_m2")) / F.col("comparable_price_per_m2")).alias("difference_pct"),
    )


def listing_hotspots(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Areas where listings crowd together, whatever neighbourhood they are filed under."""
    listings = Inputs(spark, raw_dir).formatted_listings().select(F.col("propertyCode").alias("code"), "latitude", "longitude")
    return hotspots(listings, HOTSPOT_CELLS_PER_DEGREE)
