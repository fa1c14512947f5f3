"""Listing state and price history on hand-built snapshots (made-up listings)."""

import datetime as dt
import os
import random
import shutil

import pyarrow.parquet as pq

from pyspark.sql import functions as F

from placeweave.operators import history as hs
from placeweave.plans.history import listing_latest_state, listing_price_history, unemployment_record_upsert
from tests.oracle import rows_of
from tests.test_streaming import OTHER_TABLES

SCHEMA = "propertyCode string, source_file string, fetched_at timestamp, price double, size double, rooms int, district_n string, neighborhood_n string"


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def obs(code, day, hour, price):
    return (code, f"2024_01_{day:02d}_portal.json", dt.datetime(2024, 1, day, hour), price, 50.0, 2, "d", "n")


DATA = [
    obs("a", 1, 5, 100.0), obs("a", 1, 9, 90.0), obs("a", 1, 9, 80.0),  # same fetch: lowest price wins
    obs("a", 3, 5, 90.0), obs("a", 5, 5, 90.0), obs("a", 7, 5, 70.0),
    obs("b", 3, 1, 0.0), obs("b", 5, 1, 50.0), obs("b", 5, 1, 50.0),
    obs("c", 7, 2, 10.0),
]


def test_state_merge_is_order_independent(spark):
    whole = hs.state_view(hs.merge_listing_state(None, rows(spark, DATA)))
    expected = sorted(tuple(r) for r in whole.collect())
    files = sorted({d[1] for d in DATA})
    random.Random(7).shuffle(files)
    state = None
    for f in files:
        batch = rows(spark, [d for d in DATA if d[1] == f])
        state = hs.merge_listing_state(state, batch).checkpoint()
    assert sorted(tuple(r) for r in hs.state_view(state).collect()) == expected
    a = [r for r in whole.collect() if r.propertyCode == "a"][0]
    assert (a.snapshots, a.price, str(a.first_seen), str(a.last_seen)) == (4, 70.0, "2024-01-01", "2024-01-07")


def test_price_versions_and_cuts(spark):
    daily = hs.daily_prices(rows(spark, DATA))
    versions = sorted((r.propertyCode, r.version, str(r.valid_from), str(r.valid_to), r.price) for r in hs.price_versions(daily).collect())
    assert versions == [
        ("a", 1, "2024-01-01", "2024-01-03", 80.0),
        ("a", 2, "2024-01-03", "2024-01-07", 90.0),
        ("a", 3, "2024-01-07", "None", 70.0),
        ("b", 1, "2024-01-03", "2024-01-05", 0.0),
        ("b", 2, "2024-01-05", "None", 50.0),
        ("c", 1, "2024-01-07", "None", 10.0),
    ]
    cuts = [(r.propertyCode, str(r.snapshot_date), r.previous_price, r.price) for r in hs.price_cuts(daily).collect()]
    assert cuts == [("a", "2024-01-07", 90.0, 70.0)]


def test_files_merge_in_any_order(spark, sf_small, scratch):
    """Newest rows first, then a run without new files, then a replaced table."""
    raw = scratch + "/raw"
    jobs = {"listing_snapshot": (listing_latest_state, listing_price_history), "unemployment_page": (unemployment_record_upsert,)}
    os.makedirs(raw)
    for name in OTHER_TABLES:
        shutil.copyfile(f"{sf_small}/{name}.parquet", f"{raw}/{name}.parquet")
    for table, queries in jobs.items():
        folder = f"{raw}/{table}.parquet"
        os.makedirs(folder)
        rows = pq.read_table(f"{sf_small}/{table}.parquet").sort_by("fetched_at")
        third = rows.num_rows // 3
        parts = [rows.slice(2 * third), rows.slice(third, third), rows.slice(0, third)]
        for i, part in enumerate(parts):
            pq.write_table(part, f"{folder}/part-{i}.parquet")
            merged = [q(spark, raw, state_dir=f"{scratch}/{q.__name__}") for q in queries]
        again = [q(spark, raw, state_dir=f"{scratch}/{q.__name__}") for q in queries]
        for query, one, two in zip(queries, merged, again):
            assert rows_of(one) == rows_of(two) == rows_of(query(spark, sf_small))
        for i in range(3):
            pq.write_table(parts[0].slice(0, 50 if i == 0 else 0), f"{folder}/part-{i}.parquet")
        for query in queries:
            assert rows_of(query(spark, raw, state_dir=f"{scratch}/{query.__name__}")) == rows_of(query(spark, raw))


def test_snapshot_changes(spark):
    df = rows(spark, DATA)
    out = {str(r.snapshot_date): tuple(r)[1:] for r in hs.snapshot_changes(hs.daily_prices(df), hs.snapshot_steps(df)).collect()}
    assert out["2024-01-01"][1:] == (1, 1, 0, 0, 0)
    assert out["2024-01-03"][1:] == (2, 1, 0, 1, 0)
    assert out["2024-01-05"][1:] == (2, 0, 0, 1, 1)
    assert out["2024-01-07"][1:] == (2, 1, 1, 1, 0)


def test_time_on_market(spark):
    out = {r.propertyCode: r for r in hs.time_on_market(rows(spark, DATA), F.to_date(F.lit("2024-01-07"))).collect()}
    assert (out["a"].days_listed, out["a"].still_listed, out["b"].still_listed, out["b"].snapshots) == (6, True, False, 2)


def test_relisting_events(spark):
    df = rows(spark, DATA + [obs("d", 1, 4, 10.0), obs("d", 7, 4, 10.0)])
    events = hs.relisting_events(hs.daily_prices(df), hs.snapshot_steps(df)).collect()
    got = [(r.propertyCode, str(r.last_seen_before), str(r.returned_on), r.missed_snapshots, r.gap_days) for r in events]
    assert got == [("d", "2024-01-01", "2024-01-07", 2, 6)]
