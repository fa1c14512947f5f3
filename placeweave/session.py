"""Runtime settings for running the jobs on a cluster.

The jobs never depend on these for correctness; they size the work. With
adaptive execution on, Spark re-plans each stage from the sizes it actually
measured: it merges small shuffle partitions up to the advisory size, turns
joins whose build side proves small into broadcasts, and splits partitions
of a skewed join key (a neighbourhood holding a third of all listings) into
several tasks. File splits and shuffle partitions are sized so one task
handles a few hundred megabytes, which fits executor memory with room for
sorting and hashing.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Setting name -> value; all are runtime SQL settings.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 * 1024**2, minimum: int = 8) -> int:
    """Initial shuffle partition count so each holds about ``target_bytes`` of
    a shuffle as large as the input; adaptive execution merges any that end
    up small."""
    return max(minimum, -(-input_bytes // target_bytes))


def apply_runtime_settings(spark: SparkSession, input_bytes: int | None = None, overwrite: bool = False) -> dict[str, str]:
    """Apply the settings that were not given explicitly when the session was
    built (all of them with ``overwrite``). With ``input_bytes``, also size
    the initial shuffle partitions. Returns what was set."""
    wanted = dict(RUNTIME_SETTINGS)
    if input_bytes is not None:
        wanted["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(shuffle_partitions_for(input_bytes))
    explicit = {k for k, _ in spark.sparkContext.getConf().getAll()}
    applied = {}
    for key, value in wanted.items():
        if overwrite or key not in explicit:
            spark.conf.set(key, value)
            applied[key] = value
    return applied
