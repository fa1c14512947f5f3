"""Versioned state tables for incremental merges.

A state table lives in ``<root>/v=<n>/data`` beside the list of input files
it was merged from, ``<root>/v=<n>/files``. A version counts only once its
commit marker ``<root>/_commits/v=<n>`` exists, written after both: a run
stopped midway leaves an uncommitted folder that the next run replaces, so
readers never see partial state.

New input is recognised by file, not by any time in the rows, so rows that
arrive late or out of order are always merged. If a merged file has changed
or gone, the state is built anew from all files.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.sources.tables import read_if_present

FileKey = tuple[str, int, int]


def input_files(table: DataFrame) -> set[FileKey]:
    """Path, modification time and size of each file that a scan reads."""
    m = F.col("_metadata")
    rows = table.select(m["file_path"], F.unix_micros(m["file_modification_time"]), m["file_size"]).distinct()
    return {tuple(r) for r in rows.collect()}


def save_files(spark: SparkSession, path: str, files: set[FileKey]) -> None:
    spark.createDataFrame(sorted(files), "path string, modified bigint, size bigint").write.mode("overwrite").parquet(path)


def saved_files(spark: SparkSession, path: str) -> set[FileKey]:
    found = read_if_present(spark, path)
    return set() if found is None else {tuple(r) for r in found.collect()}


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The newest committed version, if any."""
    commits = read_if_present(spark, os.path.join(root, "_commits"))
    return None if commits is None else commits.agg(F.max("v")).first()[0]


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(root, version))


def version_path(root: str, version: int, part: str = "data") -> str:
    return os.path.join(root, f"v={version}", part)


def commit_marker(spark: SparkSession, root: str, version: int) -> None:
    spark.createDataFrame([(version,)], "v int").write.mode("overwrite").parquet(os.path.join(root, "_commits", f"v={version}"))


def merge_incrementally(
    spark: SparkSession, root: str, table: DataFrame,
    prepare: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame | None, DataFrame], DataFrame],
) -> DataFrame:
    """Merge the files of ``table`` (a plain scan) that the state at ``root``
    does not hold yet, and return the state.

    ``prepare`` turns raw rows into rows to merge. ``merge(state_or_None,
    rows)`` must give the same state in whatever order rows come."""
    files, version = input_files(table), latest_version(spark, root)
    known = set() if version is None else saved_files(spark, version_path(root, version, "files"))
    if version is not None and files == known:
        return read_version(spark, root, version)
    if version is None or known - files:
        state, new = None, table
    else:
        state = read_version(spark, root, version)
        new = table.where(F.col("_metadata.file_path").isin([path for path, _, _ in files - known]))
    version = (version or 0) + 1
    merge(state, prepare(new)).write.mode("overwrite").parquet(version_path(root, version))
    save_files(spark, version_path(root, version, "files"), files)
    commit_marker(spark, root, version)
    return read_version(spark, root, version)
