"""The published table kept up to date batch by batch."""

import datetime as dt

from pyspark.sql import functions as F

from placeweave.operators import reconcile as rc
from placeweave.plans import upkeep
from placeweave.plans.columns import LISTINGS_UNEMPLOYMENT_COLUMNS
from placeweave.plans.context import Inputs
from tests.oracle import rows_of


def test_two_batches_equal_one_table_and_repeats_change_nothing(spark, sf_small, scratch):
    inp = Inputs(spark, sf_small)
    cut = F.lit(dt.datetime(2023, 9, 1, tzinfo=dt.timezone.utc))
    early, late = F.col("fetched_at") < cut, F.col("fetched_at") >= cut
    table = upkeep.PublishedListings(spark, scratch, inp.portal, inp.official)
    table.apply(dt.date(2023, 1, 1), inp.listings.where(early), inp.pages.where(early))
    table.apply(dt.date(2023, 9, 1), inp.listings.where(late), inp.pages.where(late))
    published, report = rows_of(table.rows()), rows_of(table.report())
    totals = rc.with_ids(inp.unemployment_totals()).groupBy(*rc.IDS).agg(F.sum("annual_unemployment").alias("annual_unemployment"))
    expected = inp.reconciled_listings().join(totals, rc.IDS, "left").select(*LISTINGS_UNEMPLOYMENT_COLUMNS)
    assert published == rows_of(expected)
    assert table.report().agg(F.sum("corrected")).first()[0] > 0

    again = upkeep.PublishedListings(spark, scratch, inp.portal, inp.official)
    again.apply(dt.date(2023, 9, 1), inp.listings.where(late), inp.pages.where(late))
    assert rows_of(again.rows()) == published and rows_of(again.report()) == report


def test_each_month_reads_its_own_rows_only(spark, sf_small, scratch, monkeypatch):
    plans = {}

    def planned(self, batch, listings, pages):
        plans[batch] = listings._jdf.queryExecution().executedPlan().toString()

    monkeypatch.setattr(upkeep.PublishedListings, "apply", planned)
    upkeep.incremental_publication(spark, sf_small, scratch)
    assert len(plans) > 1 and all("PartitionFilters: [isnotnull(month" in plan for plan in plans.values())
