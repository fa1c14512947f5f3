"""Join semantics of reconciliation on small made-up crosswalks."""

from pyspark.sql import Row

from placeweave.operators import reconcile as rc

LOOKUP_SCHEMA = "district string, neighborhood string, district_n_reconciled string, district_n string, district_id string, neighborhood_n_reconciled string, neighborhood_n string, neighborhood_id string"


def lookup(spark, rows):
    return spark.createDataFrame(rows, LOOKUP_SCHEMA)


def test_repeated_line_doubles_and_missing_key_keeps_row(spark):
    lk = lookup(spark, [
        ("A", "X", "A", "a", "D1", "X", "x", "N1"),
        ("A", "X", "A", "a", "D1", "X", "x", "N1"),
        ("A", "Y", "A", "a", "D1", "Y", "y", "N2"),
    ])
    data = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), ("a", "z", 3)], "district_n string, neighborhood_n string, v int")
    out = rc.reconcile(data, lk).orderBy("v").collect()
    assert [r.v for r in out] == [1, 1, 2, 3]
    assert out[-1].neighborhood_id is None and out[-1].district_n_reconciled is None
    assert rc.lookup_match_count(data, lk).first()[0] == 3


def test_totals_and_attach(spark):
    rows = spark.createDataFrame(
        [("D1", "N1", "a", "x", "A", "X", 5), ("D1", "N1", "a", "x", "A", "X", None), ("D1", "N1", "a", "x2", "A", "X", 2),
         (None, None, "q", "q", None, None, 4), ("D2", "N3", "b", "w", "B", "W", None)],
        "district_id string, neighborhood_id string, district_n string, neighborhood_n string, district_n_reconciled string, neighborhood_n_reconciled string, count int",
    )
    totals = rc.unemployment_totals(rows)
    got = {(r.neighborhood_id, r.neighborhood_n): r.annual_unemployment for r in totals.collect()}
    assert got == {("N1", "x"): 5, ("N1", "x2"): 2, (None, "q"): 4, ("N3", "w"): None}
    listings = spark.createDataFrame([("D1", "N1", 1), (None, None, 2), ("D9", "N9", 3)], "district_id string, neighborhood_id string, k int")
    out = rc.attach_unemployment(listings, totals).orderBy("k", "annual_unemployment").collect()
    # An ID pair with two spellings repeats the listing; null IDs never match.
    assert [(r.k, r.annual_unemployment) for r in out] == [(1, 2), (1, 5), (2, None), (3, None)]


def test_unmatched_keys(spark):
    data = spark.createDataFrame([Row(district_n="a"), Row(district_n="a"), Row(district_n="b")])
    lk = spark.createDataFrame([Row(district_n="a"), Row(district_n="c")])
    got = sorted((r.side, r.district_n, r.rows) for r in rc.unmatched_keys(data, lk, ["district_n"]).collect())
    assert got == [("data_only", "b", 1), ("lookup_only", "c", 0)]
