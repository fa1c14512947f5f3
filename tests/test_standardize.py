"""Cleaning rules on small made-up rows, one case per edge."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from placeweave.operators import standardize as st
from placeweave.plans.market import rooms_by_district_pivot
from placeweave.sources.tables import read_table, write_table

LISTING = "propertyCode string, municipality string, district string, neighborhood string, numPhotos bigint, rooms bigint, bathrooms bigint"


def test_municipality_filter_is_exact(spark):
    df = spark.createDataFrame(
        [("1", "Rocafosca", "A", "X", 3, 2, 1), ("2", "Elsewhere", "A", "X", 3, 2, 1),
         ("3", "rocafosca", "A", "X", 3, 2, 1), ("4", None, "A", "X", 3, 2, 1),
         ("5", "Rocafosca", None, "X", 3, 2, 1), ("6", "Rocafosca", "A", "", 3, 2, 1)],
        LISTING,
    )
    out = st.format_listings(df)
    assert sorted(r.propertyCode for r in out.collect()) == ["1", "6"]  # empty names stay, null names go
    assert dict(out.dtypes)["rooms"] == "int" and dict(out.dtypes)["numPhotos"] == "int"
    assert out.columns[-2:] == ["district_n", "neighborhood_n"]


def test_sentinel_in_either_name_drops_the_record(spark):
    recs = spark.createDataFrame(
        [("No consta", "X"), ("A", "No consta"), ("A", "X"), ("A", "no consta"), (None, "X")],
        "Nom_Districte string, Nom_Barri string",
    )
    kept = st.filter_sentinels(recs, ["Nom_Districte", "Nom_Barri"])
    assert sorted((r.Nom_Districte, r.Nom_Barri) for r in kept.collect()) == [("A", "X"), ("A", "no consta")]


def test_records_keep_latest_fetch(spark):
    pages = spark.createDataFrame(
        [("u1", dt.datetime(2024, 1, 1), True, [(1, "3"), (2, "<5")]),
         ("u1", dt.datetime(2024, 2, 1), True, [(1, "4")]),
         ("u2", dt.datetime(2024, 3, 1), False, None)],
        "request_url string, fetched_at timestamp, success boolean, recs array<struct<_id:bigint, Nombre:string>>",
    ).select("request_url", "fetched_at", "success", F.struct(F.col("recs").alias("records")).alias("result"))
    latest = st.latest_record_versions(st.unemployment_records(pages), with_copies=True)
    got = sorted((r._id, r.Nombre, r.copies) for r in latest.collect())
    assert got == [(1, "4", 2), (2, "<5", 1)]


def test_second_write_replaces_first(spark, scratch):
    path = scratch + "/t"
    write_table(spark.createDataFrame([(1,), (2,)], "x int"), path)
    write_table(spark.createDataFrame([(3,)], "x int"), path)
    assert [r.x for r in read_table(spark, path).collect()] == [3]


def test_flatten_structs_names_and_nulls(spark):
    df = spark.createDataFrame([(1, ("a", True)), (2, None)], "k int, s struct<x:string, y:boolean>")
    flat = st.flatten_structs(df)
    assert flat.columns == ["k", "s.x", "s.y"]
    assert [tuple(r) for r in flat.orderBy("k").collect()] == [(1, "a", True), (2, None, None)]


def test_rooms_pivot_keeps_districts_without_room_counts(spark, scratch):
    # Made-up tables: one district whose only listing has no room count.
    raw = scratch + "/raw"
    os.makedirs(raw)
    lookup = pa.table({
        "district": ["D", "E"], "neighborhood": ["N", "M"], "district_n_reconciled": ["D", "E"], "district_n": ["d", "e"],
        "district_id": ["Q1", "Q3"], "neighborhood_n_reconciled": ["N", "M"], "neighborhood_n": ["n", "m"], "neighborhood_id": ["Q2", "Q4"],
    })
    pq.write_table(lookup, os.path.join(raw, "portal_lookup.parquet"))
    listings = pa.table({
        "propertyCode": ["1", "2", "3"], "municipality": ["Rocafosca"] * 3, "district": ["D", "D", "E"],
        "neighborhood": ["N", "N", "M"], "rooms": pa.array([2, 5, None], pa.int64()),
        "numPhotos": pa.array([1, 1, 1], pa.int64()), "bathrooms": pa.array([1, 1, 1], pa.int64()),
    })
    pq.write_table(listings, os.path.join(raw, "listing_snapshot.parquet"))
    got = {r.district_id: tuple(r)[1:] for r in rooms_by_district_pivot(spark, raw).collect()}
    assert got == {"Q1": (0, 0, 1, 0, 1), "Q3": (0, 0, 0, 0, 0)}


def test_income_tract_outliers(spark, scratch):
    from placeweave.plans.indicators import income_tract_outliers

    # Made-up tables: nine ordinary tracts and one far above them in one place-year.
    raw = scratch + "/raw"
    os.makedirs(raw)
    pq.write_table(pa.table({
        "district": ["Dist"], "neighborhood": ["Barri"], "district_n_reconciled": ["Dist"], "district_n": ["dist"],
        "district_id": ["Q1"], "neighborhood_n_reconciled": ["Barri"], "neighborhood_n": ["barri"], "neighborhood_id": ["Q2"],
    }), os.path.join(raw, "official_lookup.parquet"))
    n = 10
    pq.write_table(pa.table({
        "source_file": ["2020.csv"] * n, "data_year": ["2020"] * n, "district_code": ["1"] * n, "district_name": ["Dist"] * n,
        "neighborhood_code": ["1"] * n, "neighborhood_name": ["Barri"] * n, "tract_code": [f"{i:02d}" for i in range(n)],
        "residents": ["10"] * n, "income_index": ["100"] * (n - 1) + ["300"],
    }), os.path.join(raw, "income_row.parquet"))
    got = [(r.tract, round(r.place_income, 6), round(r.place_sd, 6), round(r.z, 6)) for r in income_tract_outliers(spark, raw).collect()]
    assert got == [("09", 120.0, 60.0, 3.0)]
