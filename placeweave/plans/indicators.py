"""Reports on income and job seekers per reconciled neighbourhood."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeweave.functions.dates import snapshot_date
from placeweave.operators import indicators as ind
from placeweave.operators.as_of import as_of_join
from placeweave.operators.quantiles import exact_quantile
from placeweave.operators.reconcile import IDS, broadcast_if_bounded
from placeweave.plans.columns import LISTINGS_UNEMPLOYMENT_COLUMNS, TOTALS_COLUMNS
from placeweave.plans.context import Inputs, with_ids


def income_by_neighbourhood_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Population-weighted income index and population per place and year."""
    return ind.place_income(Inputs(spark, raw_dir).income_extended())


def income_yoy_change(spark: SparkSession, raw_dir: str) -> DataFrame:
    pi = ind.place_income(Inputs(spark, raw_dir).income_extended())
    return (
        pi.withColumn("previous_income", ind.previous_year("income", IDS))
        .withColumn("change_pct", ind.change_pct("income", "previous_income"))
        .select(*IDS, "year", "income", "previous_income", "change_pct")
    )


def income_rank_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Places ranked by income within each year; ties share a rank."""
    pi = ind.place_income(Inputs(spark, raw_dir).income_extended()).where(F.col("income").isNotNull())
    by_year = Window.partitionBy("year")
    return pi.select(
        "year",
        *IDS,
        "income",
        F.rank().over(by_year.orderBy(F.desc("income"))).cast("int").alias("rank"),
        F.count(F.lit(1)).over(by_year).cast("int").alias("places"),
    )


def unemployment_monthly_by_neighbourhood(spark: SparkSession, raw_dir: str) -> DataFrame:
    ur = with_ids(Inputs(spark, raw_dir).unemployment_reconciled())
    return ur.groupBy(*IDS, "year", "month", "demand_type").agg(
        F.sum("count").cast("long").alias("job_seekers"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("count").isNull()).alias("suppressed"),
    )


def unemployment_sex_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    ru = ind.registered_unemployed(Inputs(spark, raw_dir).unemployment_reconciled())
    out = ru.groupBy(*IDS, "year").agg(
        F.coalesce(F.sum(F.when(F.col("sex") == "Dones", F.col("count"))), F.lit(0)).cast("long").alias("women"),
        F.coalesce(F.sum(F.when(F.col("sex") == "Homes", F.col("count"))), F.lit(0)).cast("long").alias("men"),
    )
    total = F.col("women") + F.col("men")
    return out.withColumn("women_share", F.when(total != 0, F.col("women") / total))


def unemployment_per_capita(spark: SparkSession, raw_dir: str) -> DataFrame:
    inp = Inputs(spark, raw_dir)
    unemployed = ind.monthly_unemployed(inp.unemployment_reconciled())
    population = ind.place_income(inp.income_extended()).where(F.col("population") > 0).select(*IDS, "year", "population")
    return unemployed.join(population, [*IDS, "year"], "inner").select(
        *IDS, "year", "avg_monthly_unemployed", "population",
        (1000.0 * F.col("avg_monthly_unemployed") / F.col("population")).alias("per_1000"),
    )


def unemployment_trend_yoy(spark: SparkSession, raw_dir: str) -> DataFrame:
    ru = ind.registered_unemployed(Inputs(spark, raw_dir).unemployment_reconciled())
    per_year = ru.groupBy(*IDS, "year").agg(F.sum("count").cast("long").alias("unemployed"))
    return (
        per_year.withColumn("previous", ind.previous_year("unemployed", IDS))
        .withColumn("change_pct", ind.change_pct("unemployed", "previous"))
        .select(*IDS, "year", "unemployed", "previous", "change_pct")
    )


def _place_income_at(inp: Inputs, year: int | None) -> DataFrame:
    chosen = ind.income_of_year(ind.place_income(inp.income_extended()), year)
    return chosen.select(*IDS, "income_year", F.col("income").alias("average_family_income"), "population")


def unemployment_with_income(spark: SparkSession, raw_dir: str, year: int | None = None) -> DataFrame:
    """Totals with each place's income year, index and population (the place's
    latest year with income unless ``year`` is given); one row per totals row,
    so income years never multiply rows."""
    inp = Inputs(spark, raw_dir)
    totals = inp.unemployment_totals().select(*TOTALS_COLUMNS)
    return totals.join(_place_income_at(inp, year), IDS, "left").select(
        *TOTALS_COLUMNS, "income_year", "average_family_income", "population"
    )


def listings_with_indicators(spark: SparkSession, raw_dir: str, year: int | None = None) -> DataFrame:
    """Flagship rows plus the place's income year, index and population (its
    latest year with income unless ``year`` is given)."""
    inp = Inputs(spark, raw_dir)
    listings = inp.listings_with_unemployment().select(*LISTINGS_UNEMPLOYMENT_COLUMNS)
    income = broadcast_if_bounded(_place_income_at(inp, year), inp.official)
    return listings.join(income, IDS, "left").select(
        *LISTINGS_UNEMPLOYMENT_COLUMNS, "income_year", "average_family_income", "population"
    )


def price_vs_unemployment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean price per m² and job-seeker total per place, with their Pearson
    correlation across places (the same value on every row). The per-place
    table is bounded by the crosswalk's IDs, so one window over it is small."""
    inp = Inputs(spark, raw_dir)
    listings = with_ids(inp.reconciled_listings())
    prices = listings.groupBy(*IDS).agg(F.avg(F.when(F.col("priceByArea") > 0, F.col("priceByArea"))).alias("avg_price_per_m2"))
    totals = inp.unemployment_totals().groupBy(*IDS).agg(F.sum("annual_unemployment").cast("long").alias("annual_unemployment"))
    joined = prices.join(totals, IDS, "left")
    both = F.col("avg_price_per_m2").isNotNull() & F.col("annual_unemployment").isNotNull()
    x = F.when(both, F.col("avg_price_per_m2"))
    y = F.when(both, F.col("annual_unemployment").cast("double"))
    everything = Window.partitionBy()
    n = F.count(x).over(everything)
    r = F.corr(x, y).over(everything)
    return joined.select(
        *IDS, "avg_price_per_m2", "annual_unemployment",
        F.when((n >= 2) & ~F.isnan(r), r).alias("correlation"),
    )


def listings_per_capita(spark: SparkSession, raw_dir: str) -> DataFrame:
    inp = Inputs(spark, raw_dir)
    listings = with_ids(inp.reconciled_listings()).groupBy(*IDS).agg(F.count_distinct("propertyCode").alias("listings"))
    pop = ind.latest_population(ind.place_income(inp.income_extended()))
    return listings.join(broadcast_if_bounded(pop, inp.official), IDS, "left").select(
        *IDS, "listings", "population_year", "population",
        (1000.0 * F.col("listings") / F.col("population")).alias("per_1000"),
    )


def affordability_by_neighbourhood(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Median asking price per m² beside the latest income index, and their ratio."""
    inp = Inputs(spark, raw_dir)
    listings = with_ids(inp.reconciled_listings())
    places = listings.select(*IDS).distinct()
    median = exact_quantile(listings.where(F.col("priceByArea") > 0), IDS, "priceByArea", 0.5, "median_price_per_m2", inp.portal)
    medians = places.join(broadcast_if_bounded(median, inp.portal), IDS, "left")
    income = ind.latest_income(ind.place_income(inp.income_extended())).select(*IDS, "income_year", "income")
    return medians.join(income, IDS, "left").select(
        *IDS, "median_price_per_m2", "income_year", "income",
        F.when(F.col("income") != 0, F.col("median_price_per_m2") / F.col("income")).alias("ratio"),
    )


def income_tract_outliers(spark: SparkSession, raw_dir: str, deviations: float = 2.0) -> DataFrame:
    """Census-tract income lines whose index lies more than ``deviations``
    population-weighted standard deviations from their place's weighted mean
    that year: tracts to check before trusting a neighbourhood's figure.
    Lines need both an index and a positive population to count."""
    lines = with_ids(Inputs(spark, raw_dir).income_extended()).where(
        F.col("average_family_income").isNotNull() & (F.col("population") > 0)
    )
    w = F.col("population").cast("double")
    x = F.col("average_family_income")
    moments = lines.groupBy(*IDS, "year").agg(
        F.sum(w).alias("_w"), F.sum(w * x).alias("_wx"), F.sum(w * x * x).alias("_wxx"), F.count(F.lit(1)).alias("_lines")
    )
    mean = F.col("_wx") / F.col("_w")
    sd = F.sqrt(F.greatest(F.lit(0.0), F.col("_wxx") / F.col("_w") - mean * mean))
    stats = moments.where(F.col("_lines") >= 2).select(*IDS, "year", mean.alias("place_income"), sd.alias("place_sd"))
    z = (x - F.col("place_income")) / F.col("place_sd")
    return (
        lines.join(stats, [*IDS, "year"])
        .where(F.col("place_sd") > 0)
        .select(*IDS, "year", "tract", "average_family_income", "population", "place_income", "place_sd", z.alias("z"))
        .where(F.abs(F.col("z")) > deviations)
    )


def listings_with_indicators_as_of(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each reconciled listing with its place's latest registered unemployed from
    a month before the snapshot's, and latest income from a year before it. Data
    of later periods never changes a row, so models can learn from it."""
    inp = Inputs(spark, raw_dir)
    listings = inp.reconciled_listings().select(
        "propertyCode", "source_file", "fetched_at", snapshot_date().alias("snapshot_date"), *IDS, "price", "priceByArea", "size", "rooms"
    ).withColumns({"_month": F.trunc("snapshot_date", "month"), "_year": F.year("snapshot_date")})
    valid = F.col("month").between(1, 12) & F.col("year").between(1, 9999)
    month = F.when(valid, F.make_date("year", "month", F.lit(1))).alias("unemployment_month")
    unemployed = (
        ind.registered_unemployed(inp.unemployment_reconciled()).where("count is not null")
        .groupBy(*IDS, month).agg(F.sum("count").cast("long").alias("unemployed"))
    )
    income = ind.place_income(inp.income_extended()).where("income is not null").select(*IDS, F.col("year").alias("income_year"), "income", "population")
    found = as_of_join(listings, unemployed, IDS, "_month", "unemployment_month", ["unemployed"])
    return as_of_join(found, income, IDS, "_year", "income_year", ["income", "population"]).drop("_month", "_year")
