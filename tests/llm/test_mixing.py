"""Source mixing: targets by plain arithmetic, and what is taken."""

import os
import re

import pytest
from pyspark.sql import functions as F

from placeweave.llm.mixing import mix_sources, running_total
from placeweave.llm.queries import source_mix

SCHEMA = "doc_id long, text string, source string"


def targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight; give what is over a limit to the rest, until none is above."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, (s or "").encode())))}
    full, total = {}, sum(sizes.values())
    while True:
        rest = {s: w for s, w in weight.items() if s not in full}
        left = total - sum(full.values())
        shares = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        over = {s: most * sizes[s] for s in rest if shares[s] > most * sizes[s]}
        if not over:
            return full | shares
        full |= over


def check(rows, docs):
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes = {}
    for _, text, source in docs:
        sizes[source] = sizes.get(source, 0) + size(text)
    want, largest = targets(sizes), {}
    assert sorted((str(r.doc_id), r.size) for r in rows) == sorted((str(d), size(t)) for d, t, _ in docs)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert r.taken in [k * r.size for k in range(4)]
        largest[r.source] = max(largest.get(r.source, 0), r.size)
    for source, target in want.items():
        taken = sum(r.taken for r in rows if r.source == source)
        assert abs(taken - target) <= largest[source] + 0.02 * target


def test_tables(spark, data_root, sf_small, sf_medium):
    for folder in (sf_small, sf_medium, os.path.join(data_root, "odd")):
        docs = [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        first = source_mix(spark, folder).collect()
        check(first, docs)
        assert sorted(map(str, source_mix(spark, folder).collect())) == sorted(map(str, first))


def test_limits_and_odd_rows(spark):
    docs = [(i, "w " * 10, "a") for i in range(5)] + [(100 + i, "v " * 10, "Ω") for i in range(400)]
    docs += [(None, "x y", None), (7, None, "empty"), (7, "", "empty"), (8, "z", "b")]
    got = mix_sources(spark.createDataFrame(docs, SCHEMA)).withColumn("taken", F.col("size") * F.col("times")).collect()
    check(got, docs)
    assert {r.times for r in got if r.source == "a"} == {3}
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    assert {r.times for r in mix_sources(spark.createDataFrame([(1, None, None)], SCHEMA)).collect()} == {0}


def test_running_total(spark):
    rows = [(i % 3, i * 7919 % 1000, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g int, k int, v long")
    for group in ([], ["g"]):
        got = {(r.g, r.k, r.v): r.total for r in running_total(df, group, ["k", "v"], "v", "total").collect()}
        sums = {}
        for g, k, v in sorted(rows, key=lambda r: (r[1], r[2])):
            key = g if group else None
            sums[key] = sums.get(key, 0) + v
            assert got[g, k, v] == sums[key]
