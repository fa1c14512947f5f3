from placeweave.functions.casts import is_valid_double, is_valid_int, lenient_double, lenient_int


def test_lenient_casts(spark):
    values = ["-", "12.7", " 12 ", "\t7\n", "71,3", "", "<5", "1.5d", "Infinity", "99999999999", "-3", "+4", ".5", "1e3", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(lenient_int("s"), lenient_double("s"), is_valid_int("s"), is_valid_double("s")).collect()
    ints = [r[0] for r in rows]
    doubles = [r[1] for r in rows]
    assert ints == [None, None, 12, 7, None, None, None, None, None, None, -3, 4, None, None, None]
    assert doubles == [None, 12.7, 12.0, 7.0, None, None, None, None, None, 99999999999.0, -3.0, 4.0, 0.5, 1000.0, None]
    assert rows[-1][2] is None and rows[-1][3] is None
    assert rows[0][2] is False and rows[2][2] is True
