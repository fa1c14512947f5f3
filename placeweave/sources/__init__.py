"""Readers of raw landing data and zone tables, and whole-table writers."""

from placeweave.sources.tables import (
    RAW_TABLES,
    read_raw,
    read_table,
    write_table,
    zone_path,
    output_root,
)

__all__ = [
    "RAW_TABLES",
    "read_raw",
    "read_table",
    "write_table",
    "zone_path",
    "output_root",
]
