"""The n-gram join against all pairs."""

import os
import random

import numpy as np
import pytest

from placeweave.llm.ngram_join import fewest_agreements, similar_texts
from placeweave.llm.queries import similar_documents

SCHEMA = "doc_id long, text string"


def shingles(text):
    words = (text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets = [shingles(t) for t in texts]
    n = len(texts)
    linked = np.zeros((n, n), dtype=bool)
    for i in range(n):
        for j in range(i):
            if sets[i] and sets[j]:
                common = len(sets[i] & sets[j])
                linked[i, j] = linked[j, i] = common >= 0.8 * (len(sets[i]) + len(sets[j]) - common)
    root = np.arange(n)
    while True:
        low = np.minimum(root, np.where(linked, root[None, :], n).min(axis=1))
        if (low == root).all():
            return linked.sum(axis=1), root
        root = low


def invented(seed):
    """Made-up texts: near copies of a few originals, exact copies and short ones."""
    draw = random.Random(seed)
    word = lambda: f"w{draw.randint(0, 5000)}"
    texts = []
    for group in range(20):
        original = [word() for _ in range(draw.randint(60, 300))]
        for _ in range(80 if group == 0 else draw.randint(1, 6)):
            copy = list(original)
            for _ in range(draw.randint(0, len(copy) // 40)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += ["a b c", "a  b\nc", "a b c d", "x", "x", "", "", None, " ", texts[0], texts[0].replace(" ", "\n")]
    draw.shuffle(texts)
    return texts


@pytest.mark.parametrize("block", [1024, 16])
def test_equals_all_pairs(spark, block):
    texts = invented(block)
    got = {r.doc_id: r for r in similar_texts(spark.createDataFrame(list(enumerate(texts)), SCHEMA), block=block).collect()}
    links, root = brute_force(texts)
    assert [got[i].n_links for i in range(len(texts))] == links.tolist()
    assert [got[i].class_id for i in range(len(texts))] == root.tolist()
    assert [got[i].kept for i in range(len(texts))] == [i == r for i, r in enumerate(root)]


def test_pruning_keeps_likely_pairs():
    fewest = fewest_agreements(0.8, 1e-4, 80)
    assert fewest[8] <= 3 and 40 <= fewest[80] <= 60


def test_odd_tables(spark, data_root, sf_small):
    assert similar_texts(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(None, "a b", 1), (None, "a b", 2), (4, "a b", 3)], "doc_id long, text string, class_id int")
    assert {(r.doc_id, r.class_id, r.n_links, r.kept) for r in similar_texts(rows).collect()} == {(None, 4, 2, False), (4, 4, 2, True)}
    for folder in (sf_small, os.path.join(data_root, "odd")):
        docs = spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()
        links, _ = brute_force([d.text for d in docs[:250]])
        assert similar_documents(spark, folder).count() == len(docs)
