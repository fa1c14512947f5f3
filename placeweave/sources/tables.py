"""Raw tables, zone layout and whole-table writes.

Raw inputs are Parquet tables named after their source (``listing_snapshot``,
``unemployment_page``, ``income_row``, ``official_lookup``, ``portal_lookup``)
in one directory. Outputs go to zones (``formatted``, ``exploitation``,
``quarantine``, ``state``) under an output root that lives in shared storage:
the session setting ``placeweave.output.dir`` if present, otherwise a folder
below the cluster's ``spark.checkpoint.dir``. Each raw directory and each job
gets its own subfolder, so jobs over different inputs never overwrite each
other. Callers that want one shared warehouse pass ``out_root``.

Every write replaces a table whole (``mode("overwrite")``): a rerun after a
stop rewrites the table from scratch, never appends, so no table can hold rows
of two runs.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("listing_snapshot", "unemployment_page", "income_row", "official_lookup", "portal_lookup")

OUTPUT_DIR_SETTING = "placeweave.output.dir"


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(raw_dir, f"{name}.parquet"))


def spread_input(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the session's
    parallelism (a small file with one row group is read by a single task)
    round-robin over all cores. Large inputs already split into many tasks
    and are returned unchanged, so this adds no shuffle at scale. Catalyst
    still pushes filters and column pruning below the repartition."""
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return df
    return df.repartition(target) if partitions < target else df


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session. Only a local session
    without one gets a fresh temporary folder (as in tests)."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running placeweave jobs")
    d = tempfile.mkdtemp(prefix="placeweave-ckpt-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new folder name in the storage that the driver and all executors share."""
    return os.path.join(checkpoint_root(spark), "placeweave-steps", f"{label}-{uuid.uuid4().hex}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to shared storage and read back. Later jobs start from
    the written rows, so a lost executor never causes earlier steps to run
    again, and values such as partition numbers stay what they were. Unlike a
    checkpoint, the rows are computed once and compressed."""
    path = shared_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession, raw_dir: str, job: str | None = None) -> str:
    """Default output folder for the jobs over ``raw_dir``. With ``job`` given,
    each job gets its own folder, so one job rewriting its tables never
    replaces files another job's result is still reading."""
    base = spark.conf.get(OUTPUT_DIR_SETTING, None) or os.path.join(checkpoint_root(spark), "placeweave")
    tag = hashlib.sha1(raw_dir.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(base, tag, job) if job else os.path.join(base, tag)


def zone_path(root: str, zone: str, table: str) -> str:
    return os.path.join(root, zone, table)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` whole. Zstandard makes listing rows, mostly
    text, smaller than Spark's default codec does."""
    w = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there
    yet. Spark's own file system decides; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
