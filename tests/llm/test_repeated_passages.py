"""Repeated passages against a count of every window."""

import hashlib
import os
import random
from collections import Counter

import pytest

from placeweave.llm.queries import repeated_passages
from placeweave.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string"


def expected(texts, window):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return out


def invented(seed, n=120):
    """Made-up texts that share passages, repeat words and overlap in odd ways."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["é", " ", "a\x1cb"]
    passages = [[draw.choice(words) for _ in range(draw.randint(4, 60))] for _ in range(12)]
    texts = []
    for _ in range(n):
        parts = [draw.choice(passages)[draw.randint(0, 3) :] if draw.random() < 0.4 else draw.choices(words, k=draw.randint(0, 30)) for _ in range(draw.randint(0, 6))]
        if draw.random() < 0.1:
            parts.append(["same"] * draw.randint(1, 200))
        texts.append(draw.choice([" ", "\n", " \t "]).join(w for p in parts for w in p))
    return texts + [None, "", "  ", texts[0], texts[0]]


@pytest.mark.parametrize("crowd", [60_000, 3])
def test_equals_a_count_of_all_windows(spark, crowd):
    texts = invented(crowd)
    rows = [(i, t) for i, t in enumerate(texts)]
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), window=9, phrase=4, crowd=crowd, shard_words=2000).collect()
    want = expected(texts, 9)
    assert len(got) == len(rows)
    for r in got:
        n, removed, kept = want[r.doc_id]
        assert (r.n_words, r.n_removed) == (n, removed)
        assert b" ".join((r.text or "").encode().split()).decode() == kept
        if not removed:
            assert r.text == texts[r.doc_id]


def test_documents_table(spark, data_root, sf_small):
    for folder in (sf_small, os.path.join(data_root, "odd")):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        want = Counter((d.doc_id, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for d, (n, gone, kept) in zip(docs, expected([d.text for d in docs], 35)))
        assert Counter(tuple(r) for r in repeated_passages(spark, folder).collect()) == want


def test_odd_tables(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text, 7), (None, text, 8), (3, None, 9)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, n_words int"))
    assert got.columns == ["doc_id", "text", "n_words", "n_removed"]
    assert Counter((r.doc_id, r.text, r.n_words, r.n_removed) for r in got.collect()) == Counter([(None, "", 40, 40)] * 2 + [(3, None, 0, 0)])
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
