"""Reading corpus tables and telling their rows apart."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """The corpus table ``name`` (a Parquet file or folder) in ``corpus_dir``."""
    return spark.read.parquet(os.path.join(corpus_dir, f"{name}.parquet"))


def content_key(*columns: str) -> Column:
    """A 64-bit key of a row's content; rows with equal content share it."""
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0null")) for c in columns])
