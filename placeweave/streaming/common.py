"""Stream sources and run folders shared by the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from placeweave.sources.state import input_files, save_files, saved_files
from placeweave.sources.tables import output_root, read_raw


def table_stream(spark: SparkSession, raw_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of one raw table, a file or a folder of part files, as a
    stream. The schema is taken from the table's own footer."""
    # A pattern that matches this one name: Spark streams a path without
    # wildcards only if it is a folder.
    path = os.path.join(raw_dir, f"{table}.parque[t]")
    reader = spark.readStream.schema(read_raw(spark, raw_dir, table).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_folder(spark: SparkSession, raw_dir: str, job: str, table: str, run_dir: str | None = None) -> str:
    """Where a streaming job keeps its checkpoint and sink: ``run_dir``, or a
    folder that belongs to the job and the input, so that the next call
    resumes. A stream never takes back rows; if a file it has read was
    replaced or removed, the job starts over in a new folder."""
    if run_dir:
        return run_dir
    base = os.path.join(output_root(spark, raw_dir), "streams", job)
    files, number = input_files(read_raw(spark, raw_dir, table)), 0
    while (seen := saved_files(spark, os.path.join(base, f"run={number}", "files"))) - files:
        number += 1
    folder = os.path.join(base, f"run={number}")
    if seen != files:
        save_files(spark, os.path.join(folder, "files"), files)
    return folder


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
