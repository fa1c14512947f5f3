"""Name keys and accent folding against a plain-Python statement of the rule."""

import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from placeweave.functions.text import accent_fold_table, name_key, strip_accents


def py_strip(s):
    if s is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn")


def py_key(s):
    if s is None:
        return None
    return re.sub(r"[-'’ \t\n\x0b\f\r]+", " ", py_strip(s)).lower().strip(" ")


def keys(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [(r[0], r[1]) for r in df.select(strip_accents("s"), name_key("s")).collect()]


def test_fixture_cases(spark):
    cases = [
        "Çà-ï d’Ór",
        " \tA,  b ",
        None,
        "",
        "-",
        "en–dash nbsp·dot",
        "é",
        "Łøßﬁ²",
        "L'Hospitalet - Sant Josep",
    ]
    got = keys(spark, cases)
    assert got[0][1] == "ca i d or"
    assert got[1][1] == "a, b"
    assert got[2] == (None, None)
    assert got[3] == ("", "")
    assert got[4][1] == ""
    assert got[5][1] == "en–dash nbsp·dot"
    assert got[6] == ("e", "e")
    assert got[7] == ("Łøßﬁ²", "łøßﬁ²")
    for value, (stripped, key) in zip(cases, got):
        assert stripped == py_strip(value)
        assert key == py_key(value)


def test_fold_table_is_one_to_one():
    src, dst = accent_fold_table()
    assert len(src) == len(dst) == 2000
    for a, b in zip(src, dst):
        assert py_strip(a) == b


# Made-up place names: letters with and without accents, both apostrophes,
# hyphens and every ASCII white-space character.
NAME_CHARS = st.sampled_from(list("aAeEiIoOuUnNcC çÇàÀéÉèïÏóÒúÜñÑ·-'’\t\n\x0b\f\r,ŁøßlLyY") + ["é", "à"])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(NAME_CHARS, max_size=20).map("".join), min_size=1, max_size=60))
def test_name_key_matches_rule_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", name_key("s").alias("k"), name_key(name_key("s")).alias("kk"), name_key(F.upper("s")).alias("ku")).collect()
    for r in rows:
        assert r["k"] == py_key(r["s"])
        assert r["kk"] == r["k"]
        assert r["ku"] == py_key(r["s"].upper())
