"""Streaming jobs over listing snapshot rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.functions.dates import snapshot_date, snapshot_start_ts
from placeweave.operators import reconcile as rc
from placeweave.operators import standardize as st
from placeweave.plans.columns import FORMATTED_LISTING_COLUMNS, LISTING_COLUMNS, LISTINGS_UNEMPLOYMENT_COLUMNS
from placeweave.plans.context import Inputs
from placeweave.sources.tables import read_if_present, read_table
from placeweave.streaming.common import run_folder, run_to_end, table_stream

LISTINGS = "listing_snapshot"


def stream_listing_ingest(
    spark: SparkSession, raw_dir: str, run_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Format listing rows as they arrive and append them to the formatted
    listings table through the file sink, whose commit log makes every batch
    land exactly once across stops and restarts."""
    folder = run_folder(spark, raw_dir, "listing_ingest", LISTINGS, run_dir)
    rows = table_stream(spark, raw_dir, LISTINGS, max_files_per_trigger)
    formatted = st.format_listings(rows).select(*FORMATTED_LISTING_COLUMNS)
    sink = os.path.join(folder, "formatted_listings")
    q = (
        formatted.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return read_table(spark, sink)


def _first_arrivals(batch: DataFrame) -> DataFrame:
    """Earliest-fetched row per (propertyCode, source_file)."""
    payload = [c for c in batch.columns if c not in ("propertyCode", "source_file")]
    firsts = batch.groupBy("propertyCode", "source_file").agg(
        F.min_by(F.struct(*payload), F.col("fetched_at")).alias("r")
    )
    return firsts.select("propertyCode", "source_file", "r.*")


def stream_listing_dedup(
    spark: SparkSession,
    raw_dir: str,
    run_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    max_lateness_days: int = 60,
) -> DataFrame:
    """Keep the first arrival of each listing per snapshot file, dropping
    repeats and rows fetched more than ``max_lateness_days`` after their
    snapshot date.

    Each batch keeps its earliest row per key and drops it if an earlier batch
    already emitted one fetched no later. An earlier row that arrives in a later
    batch is kept too, and takes the other's place when the table is read. Because rows later than the limit are dropped, a
    key can only recur within ``max_lateness_days`` of its snapshot date, so
    the lookup of emitted keys reads only the output partitions of snapshot
    dates from the batch's oldest onwards: the state it consults is bounded by
    the lateness limit, not by the stream's length. Output for batch ``n`` is
    written to its own folder and replaced whole on replay."""
    folder = run_folder(spark, raw_dir, "listing_dedup", LISTINGS, run_dir)
    out = os.path.join(folder, "first_arrivals")
    limit = F.expr(f"INTERVAL {int(max_lateness_days)} DAYS")
    rows = table_stream(spark, raw_dir, LISTINGS, max_files_per_trigger)
    timely = rows.where(F.col("fetched_at") <= snapshot_start_ts() + limit)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        firsts = _first_arrivals(batch).withColumn("snapshot_date", snapshot_date())
        oldest = firsts.agg(F.min("snapshot_date")).first()[0]
        if oldest is None:
            return
        emitted = read_if_present(spark, out)
        if emitted is not None:
            seen = emitted.where(
                (F.col("batch_id") < batch_id) & (F.col("snapshot_date") >= F.lit(oldest))
            ).select(F.col("propertyCode").alias("code"), F.col("source_file").alias("file"), F.col("fetched_at").alias("at"))
            known = (F.col("propertyCode") == F.col("code")) & (F.col("source_file") == F.col("file")) & (F.col("fetched_at") >= F.col("at"))
            firsts = firsts.join(seen, known, "left_anti")
        firsts.write.mode("overwrite").partitionBy("snapshot_date").parquet(os.path.join(out, f"batch_id={batch_id}"))

    q = (
        timely.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    emitted = read_if_present(spark, out)
    if emitted is None:
        return spark.createDataFrame([], rows.schema).select(*LISTING_COLUMNS)
    return _first_arrivals(emitted.select(*LISTING_COLUMNS)).select(*LISTING_COLUMNS)


def _static_totals(inp: Inputs) -> DataFrame:
    """Job-seeker totals per place ID, computed once and materialised in the
    checkpoint folder so micro-batches never recompute them."""
    totals = inp.unemployment_totals().select(*rc.IDS, "annual_unemployment")
    return totals.checkpoint(eager=True)


def stream_listing_enrichment(
    spark: SparkSession, raw_dir: str, run_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Enrich listing rows as they arrive with reconciled place IDs and the
    static job-seeker totals (stream-static joins against broadcast sides)
    and append them exactly once; the final table equals the batch flagship."""
    folder = run_folder(spark, raw_dir, "listing_enrichment", LISTINGS, run_dir)
    inp = Inputs(spark, raw_dir)
    totals = rc.broadcast_if_small(_static_totals(inp))
    rows = table_stream(spark, raw_dir, LISTINGS, max_files_per_trigger)
    enriched = rc.reconcile(st.format_listings(rows), inp.portal).join(totals, rc.IDS, "left")
    sink = os.path.join(folder, "listings_unemployment")
    q = (
        enriched.select(*LISTINGS_UNEMPLOYMENT_COLUMNS)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return read_table(spark, sink)


def stream_daily_price_by_neighbourhood(
    spark: SparkSession,
    raw_dir: str,
    run_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    lateness_days: int = 7,
    city: str = st.HUB_CITY,
) -> DataFrame:
    """Per snapshot date and reconciled neighbourhood: observations and mean
    price per m².

    Rows fetched more than ``lateness_days`` after their snapshot date are
    dropped. Each batch writes its own partial sums, replaced whole on
    replay, and the published figures add them up. No state is held between
    batches, so files may arrive in any order and a later run only adds."""
    folder = run_folder(spark, raw_dir, "daily_price", LISTINGS, run_dir)
    sums = os.path.join(folder, "partial_sums")
    inp = Inputs(spark, raw_dir)
    limit = F.expr(f"INTERVAL {int(lateness_days)} DAYS")
    rows = table_stream(spark, raw_dir, LISTINGS, max_files_per_trigger)
    timely = rows.where(F.col("fetched_at") <= snapshot_start_ts() + limit)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        listings = rc.reconcile(st.format_listings(batch, city), inp.portal).where(F.col("neighborhood_id").isNotNull())
        priced = F.when(F.col("priceByArea") > 0, F.col("priceByArea"))
        partial = listings.groupBy(snapshot_date().alias("snapshot_date"), "neighborhood_id").agg(
            F.count(F.lit(1)).alias("observations"), F.sum(priced).alias("total"), F.count(priced).alias("priced")
        )
        partial.write.mode("overwrite").parquet(os.path.join(sums, f"batch_id={batch_id}"))

    q = (
        timely.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return read_table(spark, sums).groupBy("snapshot_date", "neighborhood_id").agg(
        F.sum("observations").alias("observations"), F.try_divide(F.sum("total"), F.sum("priced")).alias("avg_price_per_m2")
    )
