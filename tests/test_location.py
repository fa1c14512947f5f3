"""Nearest offers and crowded areas, on points made up for the test."""

import math
import random

import pytest

from placeweave.operators import neighbours
from placeweave.operators.hotspots import hotspots
from placeweave.operators.neighbours import nearest_offers

OFFER = "market int, code string, lat double, lon double, value double"


def km(a, b):
    (lat1, lon1), (lat2, lon2) = ((math.radians(x), math.radians(y)) for x, y in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def offers():
    """A crowded address, a dense quarter, scattered places and one far away."""
    r = random.Random(5)
    spots = [(41.0, 2.0)] * 20 + [(41 + r.random() / 500, 2 + r.random() / 500) for _ in range(60)]
    spots += [(41 + r.random(), 2 + r.random()) for _ in range(20)] + [(-35.0, -60.0)]
    r.shuffle(spots)
    rows = [(1, f"{i}", *spot, float(i)) for i, spot in enumerate(spots)]
    return rows + [(2, "a", 41.0, 2.0, 1.0), (2, "b", 41.1, 2.0, 2.0), (3, "a", 41.0, 2.0, 3.0)]


@pytest.mark.parametrize("small", [0, 10, 1000])
def test_nearest_offers_equal_brute_force(spark, small):
    """The result is the same whether markets are searched whole or cell by cell."""
    rows = offers()
    got = nearest_offers(spark.createDataFrame(rows, OFFER), ["market"], 3, small=small).collect()
    assert len(got) == len(rows)
    for row in got:
        others = [o for o in rows if o[0] == row.market and o[1] != row.code]
        best = sorted((round(km((row.lat, row.lon), o[2:4]), 9), o[1], o[4]) for o in others)[:3]
        assert [(round(n.km, 9), n.code, n.value) for n in row.nearest] == best


def test_runs_settle_nearly_all_offers(spark, monkeypatch):
    """Only offers that no run settles are paired with others, so few rows are shuffled."""
    r, left = random.Random(7), []
    rows = [(1, f"{i}", 41 + r.random() / 10, 2 + r.random() / 10, 1.0) for i in range(5000)]
    around = neighbours._around
    monkeypatch.setattr(neighbours, "_around", lambda pending, *rest: left.append(pending.count()) or around(pending, *rest))
    found = nearest_offers(spark.createDataFrame(rows, OFFER), ["market"], 3, small=500)
    assert found.where("size(nearest) = 3").count() == 5000 and sum(left) < 250


def test_hotspots_join_at_corners(spark):
    """Cells (0, 0), (1, 1) and (5, 5) are dense; the first two touch at a corner."""
    crowd = lambda cell, codes: [(c, cell + 0.5, cell + 0.5) for c in codes]
    points = crowd(0, "abcdef") + crowd(1, "efghij") + crowd(5, "klmnop") * 2
    points += [(f"lone{i}", 20.5 + 2 * i, 0.5) for i in range(9)] + [("z", None, 1.0)]
    found = hotspots(spark.createDataFrame(points, "code string, latitude double, longitude double"), 1)
    assert sorted(map(tuple, found.collect())) == [(0, 0, 2, 10), (5, 5, 1, 6)]


def test_no_points_have_no_hotspots(spark):
    assert hotspots(spark.createDataFrame([], "code string, latitude double, longitude double"), 1).count() == 0
