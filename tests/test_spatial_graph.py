"""Nearest-reference search and connected components against brute force
on random made-up points and graphs."""

import math
import random


from placeweave.operators.graph import connected_components
from placeweave.operators.spatial import nearest_reference


def hav(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_reference_equals_brute_force(spark):
    rnd = random.Random(3)
    refs = [(41.3 + rnd.random() * 0.1, 2.1 + rnd.random() * 0.1, f"N{rnd.randint(1, 9)}") for _ in range(300)]
    refs += [(41.35, 2.15, "N1"), (41.35, 2.15, "N0")]  # same spot, two IDs: the smaller wins
    refs += [(-33.9, 151.2, "FAR")]  # far away: only the globe-wide level finds it
    pts = [(41.3 + rnd.random() * 0.1, 2.1 + rnd.random() * 0.1) for _ in range(200)]
    pts += [(41.35, 2.15), (-34.0, 151.0), (48.85, 2.35)]
    out = nearest_reference(
        spark.createDataFrame(pts, "lat double, lon double"),
        spark.createDataFrame(refs, "lat double, lon double, ref_id string"),
    ).collect()
    got = {(r.lat, r.lon): (r.ref_id, r.distance_km) for r in out}
    assert len(got) == len(set(pts))
    for p in set(pts):
        best = min((hav(p, (r[0], r[1])), r[2]) for r in refs)
        assert got[p][0] == best[1]
        assert abs(got[p][1] - best[0]) < 1e-9


def test_connected_components_equals_union_find(spark):
    rnd = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    expected = {n: min(members) for members in comp.values() for n in members}
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    assert {r.node: r.component for r in got.collect()} == expected


def test_long_chain_is_one_component(spark):
    n = 700
    edges = spark.range(n - 1).selectExpr("(id * 311) % 700 AS src", "((id + 1) * 311) % 700 AS dst")
    got = connected_components(spark.range(n).toDF("node"), edges).groupBy("component").count().collect()
    assert [tuple(r) for r in got] == [(0, n)]


def test_nothing_to_fill(spark):
    references = spark.createDataFrame([(1.0, 2.0, "a")], "lat double, lon double, ref_id string")
    got = nearest_reference(references.select("lat", "lon").limit(0), references)
    assert got.columns == ["lat", "lon", "ref_id", "distance_km"] and got.count() == 0
