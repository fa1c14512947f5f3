"""Dwellings under several codes, on offers made up for the test."""

import datetime as dt
import os

import pytest

from placeweave.operators.graph import connected_components
from placeweave.operators.history import daily_prices
from placeweave.plans import analytics, history
from placeweave.plans.context import Inputs
from placeweave.sources.tables import read_raw
from tests.oracle import rows_of

PORTAL = (
    "propertyCode string, source_file string, price double, propertyType string, size double, rooms long, bathrooms long, floor string, "
    "latitude double, longitude double"
)
ADS = PORTAL.replace("source_file string", "agency string, listed_on date")
STEP = 0.00018  # about 20 metres


@pytest.fixture()
def offers(spark, scratch):
    flat = ("flat", 80.0, 3, 1, "2")
    portal = [
        ("10", "2024_01_05_portal.json", 300_000.0, *flat, 41.0, 2.0),
        ("10", "2024_01_05_portal.json", 300_000.0, *flat, 41.0, 2.0),
        ("10", "2024_02_05_portal.json", 290_000.0, *flat, 41.0, 2.0),
        ("11", "2024_05_05_portal.json", 0.0, *flat, 41.0 + STEP, 2.0),  # relisted 20 m further
        ("20", "2024_01_05_portal.json", 310_000.0, "flat", 80.0, 3, 1, "3", 41.0, 2.0),  # another floor
        ("21", "2024_01_05_portal.json", 310_000.0, "flat", 95.0, 3, 1, "2", 41.0, 2.0),  # another size
        ("22", "2024_01_05_portal.json", 310_000.0, *flat, 41.01, 2.0),  # a kilometre away
        ("23", "2024_01_05_portal.json", 310_000.0, "flat", None, 3, 1, "2", 41.0, 2.0),
        ("24", "2024_01_05_portal.json", 310_000.0, *flat, None, None),
    ]
    ads = [
        ("90", "One", dt.date(2024, 3, 1), 285_000.0, *flat, 41.0 + 2 * STEP, 2.0),
        ("90", "Two", dt.date(2024, 6, 1), 280_000.0, *flat, 41.0 + 2 * STEP, 2.0),
        ("90", "Two", dt.date(2024, 6, 1), 270_000.0, *flat, 41.0 + 2 * STEP, 2.0),
        ("91", "One", dt.date(2024, 6, 1), 100_000.0, "chalet", 80.0, 3, 1, "2", 41.0, 2.0),
    ]
    spark.createDataFrame(portal, PORTAL).write.parquet(os.path.join(scratch, "listing_snapshot.parquet"))
    spark.createDataFrame(ads, ADS).write.parquet(os.path.join(scratch, "agency_listing.parquet"))
    return scratch


def test_relistings_meet_and_other_flats_do_not(spark, offers):
    found = {r.propertyCode: (r.dwelling_id, r.dwelling_codes) for r in analytics.property_entity_resolution(spark, offers).collect()}
    assert {c for c, (d, _) in found.items() if d == "10"} == {"10", "11", "90"}
    assert all(found[c] == (c, 1) for c in ("20", "21", "22", "23", "24", "91"))


def test_price_changes_over_all_codes(spark, offers):
    (row,) = analytics.dwelling_price_changes(spark, offers).collect()
    assert tuple(row)[:9] == ("10", 3, 2, dt.date(2024, 1, 5), dt.date(2024, 6, 1), 300_000.0, 270_000.0, 270_000.0, 300_000.0)
    assert row.change_pct == pytest.approx(-10)


@pytest.mark.parametrize("tables", ["sf_medium", "odd_dir"])
def test_competing_offers_equal_a_plain_join(spark, request, tables):
    """Every ad is compared with every listing of its dwelling, then with every price version."""
    raw = request.getfixturevalue(tables)
    read_raw(spark, raw, "agency_listing").select("propertyCode", "agency", "listed_on", "price").distinct().createOrReplaceTempView("ads")
    analytics.property_entity_resolution(spark, raw).createOrReplaceTempView("dwellings")
    history.listing_time_on_market(spark, raw).createOrReplaceTempView("stays")
    history.listing_price_history(spark, raw).createOrReplaceTempView("versions")
    plain = spark.sql("""
        SELECT a.propertyCode, agency, listed_on, a.price, s.propertyCode, v.price, try_divide(100 * (a.price - v.price), v.price)
        FROM ads a JOIN dwellings d ON d.propertyCode = a.propertyCode JOIN dwellings e ON e.dwelling_id = d.dwelling_id
        JOIN stays s ON s.propertyCode = e.propertyCode AND listed_on BETWEEN first_seen AND last_seen
        JOIN versions v ON v.propertyCode = s.propertyCode AND valid_from <= listed_on AND (valid_to IS NULL OR valid_to > listed_on)""")
    expected = rows_of(plain)
    assert expected or tables == "odd_dir"
    assert rows_of(analytics.competing_offers(spark, raw)) == expected


@pytest.mark.parametrize("job", [analytics.property_entity_resolution, analytics.dwelling_price_changes])
def test_only_codes_that_meet_are_linked(spark, offers, monkeypatch, job):
    """Most dwellings have one code; clustering them would only cost time."""
    linked = []

    def clustered(nodes, edges):
        linked.extend(edges.collect())
        return connected_components(nodes, edges)

    monkeypatch.setattr(analytics, "connected_components", clustered)
    job(spark, offers).collect()
    assert linked and {code for link in linked for code in link} == {"10", "11", "90"}


def test_offers_are_not_shuffled_for_every_block(spark, offers):
    """Each offer falls into four blocks; only the links found there are shuffled, once."""
    links = analytics._dwelling_links(analytics._all_offers(Inputs(spark, offers)), analytics.DWELLING_ATTRIBUTES)
    after_blocks = links._jdf.queryExecution().executedPlan().toString().split("Generate")[0]
    assert after_blocks.count("Exchange") == 1


def test_competing_offers_read_prices_of_shared_dwellings_only(spark, sf_small, monkeypatch):
    priced = []

    def daily(listings):
        priced.extend(r.propertyCode for r in listings.select("propertyCode").distinct().collect())
        return daily_prices(listings)

    monkeypatch.setattr(analytics.hs, "daily_prices", daily)
    analytics.competing_offers(spark, sf_small)
    shared = {r.propertyCode for r in analytics.property_entity_resolution(spark, sf_small).where("dwelling_codes > 1").collect()}
    assert priced and set(priced) <= shared
