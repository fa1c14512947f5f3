"""Results that involve dates and times do not depend on the session time zone."""

import pytest

from placeweave.plans import audits, history
from placeweave.streaming import listings as listing_streams
from tests.oracle import rows_of

JOBS = [
    audits.late_arrival_report,
    audits.snapshot_file_stats,
    history.snapshot_diff,
    history.listing_time_on_market,
    listing_streams.stream_daily_price_by_neighbourhood,
    listing_streams.stream_listing_dedup,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_west_and_east_of_utc(spark, sf_small, job):
    results = []
    for zone in ("America/Los_Angeles", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            results.append(rows_of(job(spark, sf_small)))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1]
