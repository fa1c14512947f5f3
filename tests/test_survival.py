"""Survival of listings, worked out by hand, on listings made up for the test."""

import pytest

from placeweave.operators.history import survival


def test_listings_still_there_count_as_at_risk_only(spark):
    listings = [("a", 0, False), ("a", 5, False), ("a", 5, False), ("a", 5, True), ("a", 9, True), ("a", 12, False), ("b", 3, True), ("c", 4, False)]
    got = survival(spark.createDataFrame(listings, "area string, days_listed int, still_listed boolean"), "area").orderBy("area", "days").collect()
    assert [tuple(r)[:4] for r in got] == [("a", 0, 6, 1), ("a", 5, 5, 2), ("a", 12, 1, 1), ("c", 4, 1, 1)]
    assert [r.share_remaining for r in got] == pytest.approx([5 / 6, 5 / 6 * 3 / 5, 0, 0])
