"""Run DuckDB SQL over the raw tables and compare its rows with a DataFrame."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

RAW = ["listing_snapshot", "unemployment_page", "income_row", "official_lookup", "portal_lookup"]


def duck(raw_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(raw_dir, t)}.parquet'")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def assert_same(df, con, sql: str) -> None:
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = rows_of(df)
    missing = list((expected - got).items())[:3]
    extra = list((got - expected).items())[:3]
    assert got == expected, f"rows differ; missing {missing}; unexpected {extra}"
