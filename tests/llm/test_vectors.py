"""Vector operators against brute force."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from placeweave.llm.collision_search import nearest_vectors
from placeweave.llm.embedding_dedup import near_duplicate_vectors, passes_needed
from placeweave.llm.queries import duplicate_vectors, vector_neighbours

SCHEMA = "vec_id long, embedding array<double>"
BAD = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] + [0.0] * 15, [1.0, 2.0]]


def clustered(seed=0, groups=25, dims=16):
    random = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        centre = random.standard_normal(dims)
        size = 300 if g == 0 else random.integers(1, 12)
        rows += list((centre + random.standard_normal((size, dims)) * random.uniform(0.05, 0.2)) * random.uniform(0.1, 9))
    return [rows[i] for i in random.permutation(len(rows))]


def brute_force(vectors, cosine):
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= cosine
    np.fill_diagonal(linked, False)
    root = np.arange(len(vectors))
    while True:
        low = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1))
        if (low == root).all():
            return linked.sum(axis=1), root
        root = low


@pytest.mark.parametrize("block", [2048, 50])
def test_near_duplicates_equal_brute_force(spark, block):
    vectors = clustered()
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(10_000 + i, v) for i, v in enumerate(BAD)]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), window=8, block=block).collect()}
    links, root = brute_force(vectors, 0.95)
    assert len(got) == len(rows)
    assert [got[i].n_links for i in range(len(vectors))] == links.tolist()
    assert [got[i].component_id for i in range(len(vectors))] == root.tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert all(got[10_000 + i].n_links == 0 and got[10_000 + i].kept for i in range(len(BAD)))


def test_lone_pairs_in_a_dense_cone(spark):
    random = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    n, pairs = 12_000, 400
    cone = unit(np.sqrt(0.8) * np.eye(64)[0] + np.sqrt(0.2) * unit(random.standard_normal((n, 64))))
    aside = random.standard_normal((pairs, 64))
    aside = unit(aside - (aside * cone[:pairs]).sum(axis=1, keepdims=True) * cone[:pairs])
    vectors = np.concatenate([cone, 0.951 * cone[:pairs] + np.sqrt(1 - 0.951**2) * aside])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    links = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    assert links.sum() >= 2 * pairs
    for few in (16_384, 1000):
        got = near_duplicate_vectors(rows, few=few).orderBy("vec_id").toPandas()
        assert np.abs(got["n_links"].to_numpy() - links).sum() <= 0.01 * links.sum()


def test_passes_grow_slowly():
    assert passes_needed(1000, 0.95, 48, 1e-3) < passes_needed(10**6, 0.95, 48, 1e-3) < 12 * passes_needed(1000, 0.95, 48, 1e-3)


def test_search_finds_most_neighbours(spark):
    random = np.random.default_rng(3)
    vectors = random.standard_normal((3000, 16)) * random.uniform(0.2, 2, (3000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(20 * 10_000 + i, v) for i, v in enumerate(BAD)]
    got = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, block=700).toPandas()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    asked = range(0, 3000, 20)
    found = got.groupby("query_id")["vec_id"].apply(set)
    hits = [len(found[q] & set(np.argsort(-scores[q])[:20])) / 20 for q in asked]
    assert set(found.index) == set(asked) and np.mean(hits) >= 0.9
    np.testing.assert_allclose(got["score"], scores[got["query_id"], got["vec_id"]], rtol=1e-12)
    for _, one in got.sort_values("rank").groupby("query_id"):
        assert one["rank"].tolist() == list(range(1, 21))
        assert (-one["score"]).is_monotonic_increasing


def test_long_vectors_hide_no_neighbours(spark):
    random = np.random.default_rng(11)
    vectors = random.standard_normal((16_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7::4000] *= 3
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    got = nearest_vectors(rows, F.col("vec_id") % 80 == 0).toPandas().groupby("query_id")["vec_id"].apply(set)
    asked = np.arange(0, 16_000, 80)
    scores = vectors[asked] @ vectors.T
    scores[np.arange(len(asked)), asked] = -np.inf
    recall = np.mean([len(got[q] & set(np.argsort(-s)[:20])) / 20 for q, s in zip(asked, scores)])
    assert recall >= 0.9


def test_each_number_of_dimensions_is_searched(spark):
    random = np.random.default_rng(12)
    groups = {0: random.standard_normal((400, 8)), 1000: random.standard_normal((60, 5)), 2000: np.ones((3, 2))}
    for vectors in groups.values():
        vectors[1] = vectors[0] * 2
    rows = spark.createDataFrame([(first + i, v.tolist()) for first, vectors in groups.items() for i, v in enumerate(vectors)], SCHEMA)
    links = {r.vec_id: r.n_links for r in near_duplicate_vectors(rows).collect()}
    near = {q: set(part["vec_id"]) for q, part in nearest_vectors(rows, F.col("vec_id") % 20 == 0, k=5).toPandas().groupby("query_id")}
    for first, vectors in groups.items():
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        assert [links[first + i] for i in range(len(units))] == ((units @ units.T >= 0.95).sum(axis=1) - 1).tolist()
        for query in range(0, len(vectors), 20):
            scores = vectors @ vectors[query]
            scores[query] = -np.inf
            assert near[first + query] == {first + int(i) for i in np.argsort(-scores)[: min(5, len(vectors) - 1)]}


def test_few_and_equal_vectors(spark):
    rows = [(20, [1.0, 0.0]), (7, [1.0, 0.0]), (3, [1.0, 0.0]), (20, [1.0, 0.0])]
    got = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert sorted((r["rank"], r.vec_id) for r in got) == [(1, 3), (1, 3), (2, 7), (2, 7), (3, 20), (3, 20)]
    linked = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.n_links, r.component_id) for r in linked} == {(3, 3)}
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest_vectors(empty, F.lit(True)).count() == near_duplicate_vectors(empty).count() == 0


def test_tables(spark, data_root, sf_small):
    for folder in (sf_small, os.path.join(data_root, "odd")):
        n = spark.read.parquet(f"{folder}/embeddings.parquet").count()
        assert duplicate_vectors(spark, folder).count() == n
        assert vector_neighbours(spark, folder).count() > 0
