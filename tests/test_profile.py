"""Column profiles and samples against plain Python on made-up rows."""

from placeweave.operators.profile import approx_profile_columns, profile_columns, repeated_rows, sample_values

SCHEMA = "name string, score double, n bigint, empty string, s struct<a:string, b:boolean>"
DATA = [
    ("b", 0.0, 1, None, ("x", True)),
    ("a", -0.0, 1, None, None),
    (None, 1.5, None, None, ("y", None)),
    ("a", None, 2, None, ("x", False)),
    ("b", 0.0, 1, None, ("x", True)),
]


def test_profile_exact_and_approx(spark):
    df = spark.createDataFrame(DATA, SCHEMA)
    exact = {r.column: (r.data_type, r.null_count, r.distinct_count) for r in profile_columns(df, "t").collect()}
    assert exact == {
        "name": ("string", 1, 2),
        "score": ("double", 1, 2),
        "n": ("bigint", 1, 2),
        "empty": ("string", 5, 0),
        "s.a": ("string", 1, 2),
        "s.b": ("boolean", 2, 2),
    }
    approx = {r.column: (r.null_count, r.approx_distinct) for r in approx_profile_columns(df, "t").collect()}
    assert approx["empty"] == (5, 0) and approx["name"] == (1, 2)


def test_sample_values_null_first_code_point_order(spark):
    df = spark.createDataFrame([("é",), ("z",), (None,), ("A",), ("a",), ("z",)], "v string")
    got = [(r.rank, r.value) for r in sample_values(df, "t", k=3).orderBy("rank").collect()]
    assert got == [(1, None), (2, "A"), (3, "a")]


def test_repeated_rows(spark):
    df = spark.createDataFrame(DATA, SCHEMA)
    r = repeated_rows(df, "t").first()
    assert (r.rows, r.distinct_rows, r.repeated_rows) == (5, 4, 1)


def test_distinct_sorted_and_funnel(spark):
    from pyspark.sql import functions as F

    from placeweave.operators.profile import distinct_sorted, row_funnel

    df = spark.createDataFrame([("b",), (None,), ("a",), ("b",)], "v string")
    assert [r.v for r in distinct_sorted(df, "v", 2).collect()] == [None, "a"]
    r = row_funnel(df, F.col("v").isNotNull(), "t").first()
    assert (r.source, r.rows_read, r.rows_kept) == ("t", 4, 3)


def test_instants_at_a_clock_change_differ(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
        df = spark.range(2).selectExpr("timestamp_seconds(1698539400 + 3600 * id) AS at")
        assert [r.distinct_count for r in profile_columns(df, "t").collect()] == [2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_empty_table_has_a_row_per_column(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for profile in (profile_columns, approx_profile_columns):
        rows = profile(empty, "t").collect()
        assert [r.column for r in rows] == ["name", "score", "n", "empty", "s.a", "s.b"]
        assert {tuple(r)[3:] for r in rows} == {(0, 0)}
