"""Landing-file readers on files written by the tests (made-up contents)."""

import json
import os

import pytest

from placeweave.operators.standardize import union_by_name


def write(path, text, newline="\n"):
    with open(path, "w", encoding="utf-8", newline=newline) as f:
        f.write(text)


def test_union_by_name_widens_structs(spark):
    a = spark.createDataFrame([(1, (True,))], "k int, s struct<a:boolean>")
    b = spark.createDataFrame([(2, (False, 3.0))], "k int, s struct<a:boolean, b:double>")
    c = spark.createDataFrame([(3,)], "k int")
    out = union_by_name([a, b, c]).orderBy("k").collect()
    assert out[0].s.b is None and out[1].s.b == 3.0 and out[2].s is None
