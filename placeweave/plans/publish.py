"""Jobs that format one source or publish one reconciled table.

Each job writes its table (replacing any earlier one) and returns the rows
read back from storage, so the result is exactly what was published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.operators import reconcile as rc
from placeweave.plans.columns import (
    FORMATTED_INCOME_COLUMNS,
    FORMATTED_LISTING_COLUMNS,
    FORMATTED_UNEMPLOYMENT_COLUMNS,
    INCOME_EXTENDED_COLUMNS,
    LISTINGS_UNEMPLOYMENT_COLUMNS,
    LOOKUP_COLUMNS,
    TOTALS_COLUMNS,
    UNEMPLOYMENT_RECONCILED_COLUMNS,
)
from placeweave.operators.profile import preview
from placeweave.plans.context import Inputs
from placeweave.sources.tables import read_table, write_table


def _publish(inp: Inputs, job: str, df: DataFrame, zone: str, table: str) -> DataFrame:
    path = inp.out(job, zone, table)
    write_table(df, path)
    return read_table(inp.spark, path)


def format_listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hub-city listing rows with int counts and name keys; writes formatted listings."""
    inp = Inputs(spark, raw_dir)
    return _publish(inp, "format_listings", inp.formatted_listings().select(*FORMATTED_LISTING_COLUMNS), "formatted", "listings")


def format_income(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Renamed, cast income lines with name keys; writes formatted income."""
    inp = Inputs(spark, raw_dir)
    return _publish(inp, "format_income", inp.formatted_income().select(*FORMATTED_INCOME_COLUMNS), "formatted", "income")


def format_unemployment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest version of each job-seeker record of recorded places, with keys."""
    inp = Inputs(spark, raw_dir)
    return _publish(inp, "format_unemployment", inp.formatted_unemployment().select(*FORMATTED_UNEMPLOYMENT_COLUMNS), "formatted", "unemployment")


def format_lookups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Copy both crosswalks unchanged; report lines, distinct keys and repeated keys."""
    inp = Inputs(spark, raw_dir)
    parts = []
    for name, lookup in (("official", inp.official), ("portal", inp.portal)):
        written = _publish(inp, "format_lookups", lookup.select(*LOOKUP_COLUMNS), "formatted", f"{name}_lookup")
        per_key = written.groupBy(*rc.KEYS).agg(F.count(F.lit(1)).alias("lines"))
        parts.append(
            per_key.agg(
                F.sum("lines").cast("long").alias("rows"),
                F.count(F.lit(1)).alias("distinct_keys"),
                F.count_if(F.col("lines") > 1).alias("repeated_keys"),
            ).select(F.lit(name).alias("lookup"), F.coalesce("rows", F.lit(0)).alias("rows"), "distinct_keys", "repeated_keys")
        )
    return parts[0].unionByName(parts[1])


def listings_with_unemployment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flagship: every hub-city listing with reconciled place IDs and its
    neighbourhood's job-seeker total; writes the published listing table."""
    inp = Inputs(spark, raw_dir)
    out = inp.listings_with_unemployment().select(*LISTINGS_UNEMPLOYMENT_COLUMNS)
    return _publish(inp, "listings_with_unemployment", out, "exploitation", "listings_unemployment")


def income_extended(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every formatted income line with official IDs and labels; writes the income output."""
    inp = Inputs(spark, raw_dir)
    return _publish(inp, "income_extended", inp.income_extended().select(*INCOME_EXTENDED_COLUMNS), "exploitation", "income_extended")


def unemployment_reconciled(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every formatted job-seeker record with official IDs and labels."""
    return Inputs(spark, raw_dir).unemployment_reconciled().select(*UNEMPLOYMENT_RECONCILED_COLUMNS)


def unemployment_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Job-seeker total per reconciled place: the aggregate attached to listings."""
    return Inputs(spark, raw_dir).unemployment_totals().select(*TOTALS_COLUMNS)


def preview_rows(spark: SparkSession, raw_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` flagship rows by source_file, propertyCode, fetched_at:
    a repeatable preview planned as a top-k (no full sort)."""
    inp = Inputs(spark, raw_dir)
    out = inp.listings_with_unemployment().select(*LISTINGS_UNEMPLOYMENT_COLUMNS)
    return preview(out, ["source_file", "propertyCode", "fetched_at"], n)
