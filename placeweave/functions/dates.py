"""Snapshot dates, which exist only in listing file names (YYYY_MM_DD_portal.json)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def snapshot_date(source_file: Column | str = "source_file") -> Column:
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.to_date(F.substring(c, 1, 10), "yyyy_MM_dd")


def snapshot_start_ts(source_file: Column | str = "source_file") -> Column:
    """00:00 UTC of the snapshot date as a timestamp, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(snapshot_date(source_file)).cast("long") * 86400)
