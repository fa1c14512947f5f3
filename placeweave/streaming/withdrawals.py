"""Alerts for listings that have left the portal, from the stream of listing rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeweave.functions.dates import snapshot_date, snapshot_start_ts
from placeweave.operators import standardize as st
from placeweave.operators.reconcile import broadcast_if_small
from placeweave.sources.state import commit_marker, latest_version, read_version, version_path
from placeweave.sources.tables import read_if_present, write_table
from placeweave.streaming.common import run_folder, run_to_end, table_stream

SIGHTINGS = "propertyCode string, snapshot_date date, price double"
KEY = ["propertyCode", "last_seen"]


def withdrawals(sightings: DataFrame, missing_days: int) -> DataFrame:
    """One row for each time a listing stays away for ``missing_days``.

    ``sightings`` has a row per listing and snapshot date. The alert falls on the
    first snapshot that many days after the listing was last seen, so a pause
    between snapshots alone raises none."""
    # Snapshot dates are few (one per portal file); ordering them in one task is cheap.
    later = Window.orderBy(F.unix_date("snapshot_date")).rangeBetween(missing_days, Window.unboundedFollowing)
    due = sightings.select("snapshot_date").distinct().select("snapshot_date", F.min("snapshot_date").over(later).alias("alerted_on")).checkpoint()
    back = F.lead("snapshot_date").over(Window.partitionBy("propertyCode").orderBy("snapshot_date"))
    away = sightings.withColumn("back_on", back).join(broadcast_if_small(due), "snapshot_date")
    missed = away.where("alerted_on is not null and (back_on is null or back_on > alerted_on)")
    return missed.select("propertyCode", F.col("snapshot_date").alias("last_seen"), "alerted_on", F.col("price").alias("last_price"))


def stream_withdrawal_alerts(
    spark: SparkSession,
    raw_dir: str,
    run_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    missing_days: int = 30,
    lateness_days: int = 7,
    city: str = st.HUB_CITY,
) -> DataFrame:
    """Alert once when a listing has been missing for ``missing_days``.

    Each batch stores where its listings were seen, replaced whole on replay, so
    files may arrive in any order. At the end of a run the alerts that follow
    are stored with the number of the run that raised them first: those of the
    latest run are new, all others were raised before. Rows fetched more than
    ``lateness_days`` after their snapshot date are dropped. An alert is taken
    back if a row that arrives later shows that the listing was there."""
    folder = run_folder(spark, raw_dir, "withdrawal_alerts", "listing_snapshot", run_dir)
    seen, raised = os.path.join(folder, "sightings"), os.path.join(folder, "alerts")
    limit = F.expr(f"INTERVAL {int(lateness_days)} DAYS")
    rows = table_stream(spark, raw_dir, "listing_snapshot", max_files_per_trigger)
    timely = st.format_listings(rows.where(F.col("fetched_at") <= snapshot_start_ts() + limit), city)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sightings = batch.groupBy("propertyCode", snapshot_date().alias("snapshot_date")).agg(F.min("price").alias("price"))
        write_table(sightings, os.path.join(seen, f"batch_id={batch_id}"))

    q = (
        timely.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    stored = read_if_present(spark, seen)
    sightings = spark.createDataFrame([], SIGHTINGS) if stored is None else stored
    alerts = withdrawals(sightings.groupBy("propertyCode", "snapshot_date").agg(F.min("price").alias("price")), missing_days)
    last = latest_version(spark, raised)
    run = (last or 0) + 1
    if last is None:
        numbered = alerts.withColumn("run", F.lit(run))
    else:
        before = read_version(spark, raised, last).select(*KEY, "run")
        numbered = alerts.join(before, KEY, "left").withColumn("run", F.coalesce("run", F.lit(run)))
    write_table(numbered, version_path(raised, run))
    commit_marker(spark, raised, run)
    return read_version(spark, raised, run).drop("run")
