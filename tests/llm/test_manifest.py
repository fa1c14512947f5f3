"""Manifests against trees built by hand."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from placeweave.llm import manifest as mf

SCHEMA = "doc_id long, lang string, text string, leaf string, tree long"
COLUMNS = ["doc_id", "lang", "text"]


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def build(nodes, fanout):
    """The top of ``nodes`` and each one's siblings on its way there."""
    level, members, beside = nodes, [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(level) > 1:
        above, joined = [], []
        for i in range(0, len(level), fanout):
            run = level[i : i + fanout]
            for j in range(len(run)):
                for leaf in members[i + j]:
                    beside[leaf] += run[:j] + run[j + 1 :]
            above.append(h(*run))
            joined.append([leaf for m in members[i : i + fanout] for leaf in m])
        level, members = above, joined
    return level[0], beside


def expected(rows, fanout):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], h(*[field(v) for v in row[:3]])))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in order:
        leaves = [leaf for _, leaf in sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))]
        trees[g] = (leaves, *build(leaves, fanout))
    root, upper = build([trees[g][1] for g in order], fanout)
    return sorted(
        (leaf, trees[g][1], root, h(*beside, *upper[i]))
        for i, g in enumerate(order) for leaf, beside in zip(trees[g][0], trees[g][2])
    )


def documents(count):
    langs = ["en", "de", None, "ça", "", "en", "en", "en"]
    rows = [(i * 7 % 1009 if i % 50 else None, langs[i % 8] if i % 31 else f"l{i}", None if i % 9 == 0 else "x é" * (i % 5)) for i in range(count)]
    return rows + rows[:count // 10]


@pytest.mark.parametrize("fanout,part,count", [(2, 4, 300), (3, 4, 250), (2, 4096, 120), (5, 5, 130), (2, 4, 1)])
def test_equals_trees_built_by_hand(spark, monkeypatch, fanout, part, count):
    monkeypatch.setattr(mf, "PART", part)
    rows = documents(count)
    docs = spark.createDataFrame([(*r, "extra", 1) for r in rows], SCHEMA)
    proven = mf.merkle_manifest(docs, COLUMNS, fanout=fanout)
    proof = F.col("proof")
    got = proven.select("leaf", "subroot", "root", mf.siblings_digest(proof), mf.folded(F.col("leaf"), proof).alias("again"), mf.folded(F.sha2("leaf", 256), proof).alias("other")).collect()
    assert sorted(tuple(r)[:4] for r in got) == expected(rows, fanout)
    assert all(r.again == r.root != r.other for r in got)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mf.merkle_manifest(docs, COLUMNS, keep=("text",)).columns == ["doc_id", "text", "leaf", "subroot", "root", "proof"]
    assert mf.merkle_manifest(docs, COLUMNS).count() == 0


def test_given_tables(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    got = mf.merkle_manifest(docs, COLUMNS).select("leaf", "subroot", "root", mf.siblings_digest(F.col("proof"))).collect()
    assert sorted(map(tuple, got)) == expected([(r.doc_id, r.lang, r.text) for r in docs.collect()], 2)
