"""The class-based language model: counts against plain Python, probabilities
that sum to one, classes that were planted, and held-out texts."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from placeweave.llm.class_scores import score_texts
from placeweave.llm.word_classes import ClassModel, exchange, following

SCHEMA = "doc_id long, text string, learn boolean, n_tokens string, score int, chunk int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")] + [None]


def likelihood(pairs, own, classes):
    member = np.eye(classes)[own]
    h = lambda x: float((x * np.log(np.maximum(x, 1))).sum())
    return h(member.T @ pairs @ member) - h(pairs.sum(axis=1) @ member) - h(pairs.sum(axis=0) @ member)


def test_exchange_leaves_no_better_move():
    rng = np.random.default_rng(1)
    pairs = rng.poisson(2.0, (14, 14)).astype(float)
    own = exchange(pairs, 4)
    assert own[0] == 0 and (own[1:] > 0).all()
    reached = likelihood(pairs, own, 4)
    for word, other in itertools.product(range(1, 14), range(1, 4)):
        moved = own.copy()
        moved[word] = other
        assert likelihood(pairs, moved, 4) <= reached + 1e-5


def test_exchange_finds_planted_classes():
    draw = random.Random(2)
    pairs = np.zeros((31, 31))
    last = 0
    for i in range(30_000):  # nouns 1-15 and verbs 16-30 take turns
        word = 0 if i % 9 == 8 else draw.randint(1, 15) + 15 * (i % 9 % 2)
        pairs[last, word] += 1
        last = word
    own = exchange(pairs, 3)
    assert len(set(own[1:16])) == len(set(own[16:])) == 1 and own[1] != own[16]


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(3)
    counts, own = rng.integers(1, 9, 40), np.arange(40) % 5
    table = np.zeros((5, 5))
    sizes = np.bincount(own, counts)
    table[:] = np.outer(sizes, sizes) / sizes.sum()
    model = ClassModel(table, np.bincount(own).astype(float), 0.4)
    known = 10 ** (model.bridge(0)[:, own] + model.emission(counts, own))
    unseen = following(table) @ (0.4 * model.types / sizes)
    assert np.allclose(known.sum(axis=1) + unseen, 1)
    steps = following(table) * (0.4 * model.types / sizes)
    assert np.allclose(10 ** model.bridge(5), np.linalg.matrix_power(steps, 5) @ following(table))
    assert np.isfinite(model.bridge(1_000_000)).all()


def test_counts_and_base_score(spark):
    draw = random.Random(4)
    words = ["Éa", "b", "B", "c d", "x" * 400, "ß", "0"]
    rows = [(i if i % 20 else None, " ".join(draw.choices(words, k=draw.randint(0, 12))) if i % 7 else draw.choice([None, "", " \n", f"new{i}"]), i % 4 > 0) for i in range(200)]
    rows += rows[:20]
    docs = spark.createDataFrame([(*r, "extra", 1, 2) for r in rows], SCHEMA)
    got = score_texts(docs, F.col("learn")).collect()
    seen = Counter(t for _, text, learn in rows if learn for t in tokens_of(text))
    total, different = sum(seen.values()), len(seen)
    expected = Counter()
    for key, text, learn in rows:
        tokens = tokens_of(text)
        base = sum(math.log10((seen[t] + 0.1) / (total + 0.1 * (different + 1))) for t in tokens)
        expected[key, learn, len(tokens), sum(seen[t] > 0 for t in tokens), total, round(base, 6)] += 1
    assert Counter((*r[:5], round(r.base_score, 6)) for r in got) == expected
    assert all(r.score < 0 for r in got)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", None, "", 0, 0), (2, None, False, "", 0, 0)], SCHEMA)
    assert [(r.n_tokens, r.n_known, r.base_score, r.score) for r in score_texts(docs, F.col("learn")).orderBy("doc_id").collect()] == [(3, 0, 0.0, 0.0), (1, 0, 0.0, 0.0)]
    assert score_texts(docs.limit(0), F.col("learn")).count() == 0


def test_held_out_texts_are_likelier_than_by_word_counts(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    kept = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    base, score = score_texts(docs, kept).where("not learned").agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.85 * base
