"""Distinct listings per period from stored summaries."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from placeweave.functions.dates import snapshot_date
from placeweave.plans.context import Inputs
from placeweave.plans.market import distinct_listings_by_period
from tests.oracle import rows_of
from tests.test_streaming import stage


def exact(spark, raw):
    rows = Inputs(spark, raw).reconciled_listings().where("district_id is not null").withColumn("day", snapshot_date())
    found = {}
    for period in ("month", "quarter", "year"):
        per = rows.groupBy("district_id", F.trunc("day", period)).agg(F.count_distinct("day"), F.count_distinct("propertyCode"))
        found |= {(district, period, start): (days, listings) for district, start, days, listings in per.collect()}
    return found


@pytest.mark.parametrize("tables", ["sf_medium", "odd_dir"])
def test_estimates_stay_close(spark, request, tables):
    raw = request.getfixturevalue(tables)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in distinct_listings_by_period(spark, raw).collect()}
    expected = exact(spark, raw)
    assert got.keys() == expected.keys()
    for key, (days, listings) in expected.items():
        assert got[key][0] == days
        assert abs(got[key][1] - listings) <= (1 if listings < 20 else 0.05 * listings)


def test_later_files_add_to_stored_summaries(spark, sf_small, scratch):
    """Merging file by file gives the same counts as one pass over all rows."""
    raw, state = os.path.join(scratch, "raw"), os.path.join(scratch, "state")
    os.makedirs(raw)
    for path, piece in stage(sf_small, raw, "listing_snapshot", 3):
        pq.write_table(piece, path)
        got = distinct_listings_by_period(spark, raw, state)
    assert rows_of(got) == rows_of(distinct_listings_by_period(spark, sf_small, os.path.join(scratch, "whole")))
