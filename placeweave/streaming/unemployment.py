"""Streaming upsert of job-seeker records from stored API responses."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.operators import standardize as st
from placeweave.sources.state import commit_marker, latest_version, read_version, version_path
from placeweave.sources.tables import read_if_present
from placeweave.streaming.common import run_folder, run_to_end, table_stream

RECORD_TABLE_COLUMNS = [
    "_id", "request_url", "fetched_at", "district", "neighborhood", "tract", "year", "month", "count",
    "demand_type", "sex",
]
RECORD_TABLE_SCHEMA = (
    "_id bigint, request_url string, fetched_at timestamp, district string, neighborhood string, tract string, "
    "year int, month int, count int, demand_type string, sex string"
)


def stream_unemployment_records(
    spark: SparkSession, raw_dir: str, run_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Unpack the records of successful responses as they arrive and upsert
    them by ``_id``: the latest fetched version of each record wins.

    Each batch writes its latest records to its own folder of a change log,
    replaced whole on replay. After the run the log is compacted into the
    published record table, so the stream itself keeps no state."""
    folder = run_folder(spark, raw_dir, "unemployment_records", "unemployment_page", run_dir)
    log = os.path.join(folder, "record_changes")
    pages = table_stream(spark, raw_dir, "unemployment_page", max_files_per_trigger)
    records = st.standardize_record_columns(st.unemployment_records(pages))
    payload = [c for c in RECORD_TABLE_COLUMNS if c != "_id"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("_id").agg(F.max_by(F.struct(*payload), _version_order()).alias("r"))
        latest.select("_id", "r.*").write.mode("overwrite").parquet(os.path.join(log, f"batch_id={batch_id}"))

    q = (
        records.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return compact_records(spark, folder)


def _version_order() -> Column:
    """Later fetches win, then greater request URLs, then greater rows, so
    the order and size of batches don't matter."""
    return F.struct("fetched_at", "request_url", F.struct(*[c for c in RECORD_TABLE_COLUMNS if c != "_id"]).alias("row"))


def _latest_per_id(changes: DataFrame) -> DataFrame:
    payload = [c for c in RECORD_TABLE_COLUMNS if c != "_id"]
    return changes.groupBy("_id").agg(F.max_by(F.struct(*payload), _version_order()).alias("r")).select("_id", "r.*")


def compact_records(spark: SparkSession, folder: str) -> DataFrame:
    """The record table: the newest compacted version plus the change-log
    batches written after it, reduced to the latest version per ``_id``.
    When newer batches exist, the result is written as a new compacted
    version (numbered by the last batch it includes) and committed, so later
    reads skip the batches it covers by partition pruning."""
    log = os.path.join(folder, "record_changes")
    compacted = os.path.join(folder, "record_table")
    changes = read_if_present(spark, log)
    current = latest_version(spark, compacted)
    if changes is None and current is None:
        return spark.createDataFrame([], RECORD_TABLE_SCHEMA)
    parts = []
    if current is not None:
        parts.append(read_version(spark, compacted, current).withColumn("batch_id", F.lit(current)))
    if changes is not None:
        newer = changes if current is None else changes.where(F.col("batch_id") > F.lit(current))
        parts.append(newer.select("_id", *[c for c in RECORD_TABLE_COLUMNS if c != "_id"], "batch_id"))
    last = None if changes is None else changes.agg(F.max("batch_id")).first()[0]
    if current is not None and (last is None or last <= current):
        return read_version(spark, compacted, current).select(*RECORD_TABLE_COLUMNS)
    table = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    table = _latest_per_id(table).select(*RECORD_TABLE_COLUMNS)
    table.write.mode("overwrite").parquet(version_path(compacted, last))
    commit_marker(spark, compacted, last)
    return read_version(spark, compacted, last).select(*RECORD_TABLE_COLUMNS)
