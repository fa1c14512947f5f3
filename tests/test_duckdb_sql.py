"""Every job with a DuckDB statement of its result returns exactly its rows, on the
smallest scale and on the tables with nulls, repeats and repeated keys."""

import pytest

from placeweave.plans import  market
from placeweave.plans import duckdb_sql as ref
from placeweave.streaming import listings as listing_streams
from tests.oracle import assert_same, duck


def test_dedup_keeps_earliest_fetch_per_listing_and_file(spark, odd_dir):
    """Rows tied on fetched_at may differ elsewhere, so only the fixed columns compare."""
    got = listing_streams.stream_listing_dedup(spark, odd_dir).select("propertyCode", "source_file", "fetched_at")
    sql = f"SELECT propertyCode, source_file, fetched_at FROM ({ref.STREAM_LISTING_DEDUP_SQL})"
    assert_same(got, duck(odd_dir), sql)
