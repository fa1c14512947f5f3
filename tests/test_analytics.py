"""Quality and consistency of the analyses whose output has no single exact form."""

import math

from pyspark.sql import functions as F

from placeweave.functions.dates import snapshot_date
from placeweave.operators import model as md
from placeweave.plans import analytics, market
from placeweave.plans.context import Inputs


def test_price_model_beats_area_median_baseline(spark, sf_medium):
    pred = analytics.price_per_m2_model(spark, sf_medium)
    rows = md.one_row_per_snapshot(Inputs(spark, sf_medium).reconciled_listings().withColumn("snapshot_date", snapshot_date()))
    split = F.to_date(F.lit("2024-07-01"))
    train, test = rows.where(F.col("snapshot_date") < split), rows.where(F.col("snapshot_date") >= split)
    med = train.where(F.col("neighborhood_id").isNotNull()).groupBy("neighborhood_id").agg(F.median("priceByArea").alias("m"))
    overall = train.agg(F.median("priceByArea")).first()[0]
    joined = test.join(pred, ["propertyCode", "snapshot_date"], "left").join(med, "neighborhood_id", "left")
    assert joined.where(F.col("predicted_price_per_m2").isNull()).count() == 0
    assert pred.count() == test.count()
    err = lambda c: F.median(F.abs(c - F.col("priceByArea")) / F.col("priceByArea"))
    r = joined.agg(err(F.col("predicted_price_per_m2")).alias("model"), err(F.coalesce("m", F.lit(overall))).alias("base")).first()
    assert r.model <= 0.9 * r.base


def test_approximate_reports_within_bounds(spark, sf_medium):
    inp = Inputs(spark, sf_medium)
    listings = inp.reconciled_listings()
    exact = listings.where(F.col("district_id").isNotNull()).groupBy("district_id", snapshot_date().alias("snapshot_date")).agg(
        F.count_distinct("propertyCode").alias("exact")
    )
    approx = market.approx_distinct_listings_by_district(spark, sf_medium)
    for r in exact.join(approx, ["district_id", "snapshot_date"], "full").collect():
        tolerance = 1 if r.exact < 20 else 0.05 * r.exact
        assert abs(r.approx_listings - r.exact) <= tolerance

    rows = listings.where(F.col("neighborhood_id").isNotNull() & (F.col("priceByArea") > 0))
    values = {}
    for r in rows.select("neighborhood_id", "priceByArea").collect():
        values.setdefault(r.neighborhood_id, []).append(r.priceByArea)
    for r in market.approx_price_quantiles(spark, sf_medium).collect():
        v = sorted(values[r.neighborhood_id])
        n = len(v)
        assert r.n == n
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1

    raw = inp.listings
    n = raw.count()
    truth = {r.neighborhood: r.c for r in raw.groupBy("neighborhood").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.neighborhood: r.approx_rows for r in market.approx_frequent_spellings(spark, sf_medium).collect()}
    for name, count in truth.items():
        if count >= 0.01 * n:
            assert name in got
        if count < 0.005 * n:
            assert name not in got
    for name, c in got.items():
        assert abs(c - truth[name]) <= 0.005 * n


def test_clusters_and_index_are_consistent(spark, sf_small):
    clusters = analytics.name_variant_clusters(spark, sf_small).collect()
    by_cluster = {}
    for r in clusters:
        by_cluster.setdefault(r.cluster, []).append(r.node)
    for c, members in by_cluster.items():
        assert c == min(members)
        assert all(r.cluster_size == len(by_cluster[r.cluster]) for r in clusters if r.cluster == c)
    dwellings = analytics.property_entity_resolution(spark, sf_small)
    inp = Inputs(spark, sf_small)
    codes = inp.listings.select("propertyCode").union(inp.agency_ads.select("propertyCode")).distinct().count()
    assert dwellings.count() == codes
    index = analytics.listing_price_index(spark, sf_small).orderBy("month").collect()
    assert math.isclose(index[0]["index"], 100.0)
    assert all(r["index"] > 0 for r in index)


def test_price_model_settles_ties_by_price_per_area(spark):
    schema = "propertyCode string, snapshot_date string, fetched_at int, price double, neighborhood_id string, priceByArea double, size double, rooms int"
    rows = [("a", "d", 2, 100.0, "x", area, 50.0, 2) for area in (3.0, 7.0, 5.0)] + [("a", "d", 2, 120.0, "x", 9.0, 50.0, 2), ("a", "d", 1, 1.0, "x", 11.0, 50.0, 2)]
    others = {c: F.lit(None) for c in ["propertyType", *md.ATTRIBUTES] if c not in schema}
    for order in (rows, rows[::-1]):
        listings = spark.createDataFrame(order, schema).withColumns(others)
        assert [r.priceByArea for r in md.one_row_per_snapshot(listings).collect()] == [7.0]
