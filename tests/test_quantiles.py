"""Exact grouped quantiles against Spark's percentile on made-up values."""

import random

import pytest
from pyspark.sql import functions as F

from placeweave.operators.quantiles import exact_quantile


@pytest.mark.parametrize("p", [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0])
def test_matches_percentile(spark, p):
    rnd = random.Random(11)
    rows = []
    for g in range(6):
        size = [1, 2, 3, 10, 5000, 20000][g]  # from single rows to a large group
        for _ in range(size):
            rows.append((f"g{g}", float(rnd.choice([rnd.randint(0, 50), rnd.random() * 1000]))))
    rows += [("g9", None), ("g9", 4.0), ("g9", 4.0), ("g9", 4.0)]  # nulls and ties
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.q for r in exact_quantile(df, ["g"], "v", p, "q", accuracy=200).collect()}
    want = {r.g: r.q for r in df.groupBy("g").agg(F.percentile("v", p).alias("q")).collect()}
    assert got.keys() == want.keys()
    for g in want:
        assert got[g] == pytest.approx(want[g], rel=1e-12, abs=1e-12)


def test_heavy_ties_collapse(spark):
    # A third of the rows share one value at the median; others spread around it.
    rows = [("g", 3000.0)] * 3000 + [("g", float(v)) for v in range(6000)]
    df = spark.createDataFrame(rows, "g string, v double")
    for p in (0.25, 0.5, 0.75):
        got = exact_quantile(df, ["g"], "v", p, "q", accuracy=100).first().q
        want = df.agg(F.percentile("v", p)).first()[0]
        assert got == pytest.approx(want)
