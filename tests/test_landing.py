"""The pipeline from published CSV and JSON files equals the one from raw
Parquet tables. The files hold the rows of the small test tables."""

import json
import os
from placeweave.sources.tables import write_table


EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_lines(path, lines):
    with open(path, "w", encoding="utf-8") as f:
        f.write(lines)


def test_tables_are_written_compactly(spark, scratch):
    rows = spark.range(20000).selectExpr("concat('https://www.portal.example/inmueble/', 80000000 + id * 7919 % 99991, '/') AS url").coalesce(1)
    size = lambda path: sum(os.path.getsize(os.path.join(path, name)) for name in os.listdir(path) if name.startswith("part-"))
    write_table(rows, f"{scratch}/table")
    rows.write.option("compression", "snappy").parquet(f"{scratch}/plain")
    assert size(f"{scratch}/table") < 0.8 * size(f"{scratch}/plain")
