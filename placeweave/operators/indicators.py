"""Neighbourhood indicators: income per place and year, job-seeker series.

Income lines are census tracts; a place's income index is the
population-weighted mean of its tracts' indices (relative, city = 100, not
money). Year-over-year comparisons use a range frame of exactly one year, so
a missing year gives null instead of comparing with an older one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeweave.operators.reconcile import with_ids

IDS = ["district_id", "neighborhood_id"]
REGISTERED_UNEMPLOYED = "Atur Registrat"


def place_income(income_extended: DataFrame) -> DataFrame:
    """Per (district_id, neighborhood_id, year): weighted income, population,
    distinct tracts and lines. Repeated lines count each time."""
    both = F.col("average_family_income").isNotNull() & F.col("population").isNotNull()
    return (
        with_ids(income_extended)
        .groupBy(*IDS, "year")
        .agg(
            F.try_divide(
                F.sum(F.when(both, F.col("average_family_income") * F.col("population"))),
                F.sum(F.when(both, F.col("population"))),
            ).alias("income"),
            F.sum("population").cast("long").alias("population"),
            F.count_distinct("tract").alias("tracts"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def latest_income(place_income_df: DataFrame) -> DataFrame:
    """Per place, its latest year with non-null income: income_year, income, population."""
    return (
        place_income_df.where(F.col("income").isNotNull())
        .groupBy(*IDS)
        .agg(F.max_by(F.struct("year", "income", "population"), F.col("year")).alias("l"))
        .select(*IDS, F.col("l.year").alias("income_year"), F.col("l.income").alias("income"), F.col("l.population").alias("population"))
    )


def income_of_year(place_income_df: DataFrame, year: int | None = None) -> DataFrame:
    """Per place, one income row: that of ``year``, or when no year is given
    the place's latest year with non-null income. Joining it never
    multiplies rows across income years."""
    if year is None:
        return latest_income(place_income_df)
    return place_income_df.where((F.col("year") == F.lit(year)) & F.col("income").isNotNull()).select(
        *IDS, F.col("year").alias("income_year"), "income", "population"
    )


def latest_population(place_income_df: DataFrame) -> DataFrame:
    """Per place, its latest year with population > 0."""
    return (
        place_income_df.where(F.col("population") > 0)
        .groupBy(*IDS)
        .agg(F.max_by(F.struct("year", "population"), F.col("year")).alias("l"))
        .select(*IDS, F.col("l.year").alias("population_year"), F.col("l.population").alias("population"))
    )


def previous_year(value: str, keys: list[str]) -> Column:
    """The same keys' ``value`` for year - 1 exactly (null if that year or the row's own is absent)."""
    w = Window.partitionBy(*keys).orderBy("year").rangeBetween(-1, -1)
    return F.when(F.col("year").isNotNull(), F.max(value).over(w))


def change_pct(current: str, previous: str) -> Column:
    return F.when(
        F.col(previous).isNotNull() & (F.col(previous) != 0) & F.col(current).isNotNull(),
        100.0 * (F.col(current) - F.col(previous)) / F.col(previous),
    )


def registered_unemployed(unemployment_reconciled: DataFrame) -> DataFrame:
    return with_ids(unemployment_reconciled).where(F.col("demand_type") == F.lit(REGISTERED_UNEMPLOYED))


def monthly_unemployed(unemployment_reconciled: DataFrame) -> DataFrame:
    """Per place and year: registered unemployed in the average month with records."""
    return registered_unemployed(unemployment_reconciled).groupBy(*IDS, "year").agg(
        F.try_divide(F.sum("count"), F.count_distinct("month")).alias("avg_monthly_unemployed")
    )
