"""Column profiles, value samples and sorted distinct lists as tables.

Exact profiles unpivot rows into (column, value) pairs that feed a map-side
partial aggregation, so only per-task distinct values are shuffled.
Approximate ones keep one HyperLogLog sketch per column. Samples and sorted lists
keep the first k distinct values per column with a ranking window whose
limit Spark applies per task before the shuffle (window group limit), so a
column with billions of distinct values never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeweave.operators.standardize import flatten_structs


def _value_text(c, data_type: str):
    """A column's values as text for exact distinct counting. Doubles are first
    normalised (-0.0 + 0.0 is 0.0) so text equality matches value equality;
    timestamps are compared as instants, not as local time."""
    if data_type in ("double", "float"):
        c = c + F.lit(0.0)
    elif data_type == "timestamp":
        c = F.unix_micros(c)
    return c.cast("string")


def _column(f):
    return F.col(f"`{f.name}`")


def _described(flat: DataFrame, table: str, figures: Column) -> Column:
    """One struct per column from ``figures``, a map from column name to its numbers."""
    return F.inline(F.array(*[
        F.struct(F.lit(table).alias("table"), F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"), figures[f.name].alias("figures"))
        for f in flat.schema.fields
    ]))


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """One row per column: table, column, data_type, null_count and the exact
    number of distinct non-null values. Struct columns are profiled as their
    'parent.child' fields. An empty table has a row of zeros per column.

    Rows are unpivoted to (column, value) pairs feeding one grouped
    aggregation, so the plan stays the same size however wide the table is."""
    flat = flatten_structs(df)
    values = [
        F.struct(F.lit(f.name).alias("column"), _value_text(_column(f), f.dataType.simpleString()).alias("value")) for f in flat.schema.fields
    ]
    per_value = flat.select(F.inline(F.array(*values))).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    stats = per_value.groupBy("column").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    figures = F.map_from_entries(F.collect_list(F.struct("column", F.struct("null_count", "distinct_count"))))
    return stats.agg(figures.alias("f")).select(_described(flat, table, F.col("f"))).select(
        "table", "column", "data_type", *[F.coalesce(f"figures.{c}", F.lit(0)).alias(c) for c in ("null_count", "distinct_count")]
    )


def approx_profile_columns(df: DataFrame, table: str, log_size: int = 13) -> DataFrame:
    """:func:`profile_columns` with HyperLogLog estimates: one aggregate over the
    table as it is, with one sketch of at most ``2 ** log_size`` bytes per column
    (13 gives a standard error of about 1 %)."""
    flat = flatten_structs(df)
    figures = []
    for f in flat.schema.fields:
        value = F.when(_column(f).isNotNull(), F.xxhash64(_column(f)))
        distinct = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(log_size))), F.lit(0)).cast("long")
        figures.append(F.struct(
            F.lit(table).alias("table"), F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"),
            F.count_if(_column(f).isNull()).alias("null_count"), distinct.alias("approx_distinct"),
        ))
    return flat.agg(F.array(*figures).alias("columns")).select(F.inline("columns"))


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]


def first_distinct_values(values: DataFrame, group: list[str], value: str, k: int) -> DataFrame:
    """The first ``k`` distinct values per group, null first then ascending by
    code point (UTF-8 byte order), with their 1-based rank."""
    distinct = values.select(*group, value).distinct()
    w = Window.partitionBy(*group).orderBy(F.col(value).asc_nulls_first())
    ranked = distinct.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(*group, F.col("rank").cast("int").alias("rank"), value)


def sample_values(df: DataFrame, table: str, k: int = 10) -> DataFrame:
    """Up to ``k`` distinct values of every string column (after flattening
    structs), null counted as one value."""
    flat = flatten_structs(df)
    cols = string_columns(flat)
    if not cols:
        return None
    pairs = flat.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("value")) for c in cols])).alias("p")
    ).select(F.lit(table).alias("table"), "p.column", "p.value")
    return first_distinct_values(pairs, ["table", "column"], "value", k)


def repeated_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows, distinct rows (all columns compared whole, nulls equal) and repeats."""
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(F.lit(table).alias("table"), "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"))


def distinct_sorted(df: DataFrame, column: str, n: int = 100) -> DataFrame:
    """The first ``n`` distinct values of one column, ascending with nulls
    first; planned as a top-k over the distinct values, not a full sort."""
    return df.select(column).distinct().orderBy(F.col(column).asc_nulls_first()).limit(n)


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """A repeatable ``n``-row preview: the first rows in ``order_by`` order."""
    return df.orderBy(*order_by).limit(n)


def row_funnel(df: DataFrame, predicate, source: str) -> DataFrame:
    """Rows before and after a cleaning predicate, counted in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(predicate).alias("rows_kept"),
    ).select(F.lit(source).alias("source"), "rows_read", "rows_kept")
