"""One published table with every neighbourhood's yearly figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.functions.dates import snapshot_date
from placeweave.operators import indicators as ind
from placeweave.operators.quantiles import exact_quantile
from placeweave.operators.reconcile import IDS, with_ids
from placeweave.plans.analytics import income_projection
from placeweave.plans.context import Inputs
from placeweave.sources.tables import read_table, write_table

KEY = [*IDS, "year"]


def neighbourhood_year_panel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Unemployment, income, population, listings and asking price per place and
    year, as the basis for models and reports; replaces the published panel.

    A place has a row for each year in which any source names it. Income is the
    projected index where none is published yet. What a source lacks is null,
    except that a year without listings has 0."""
    inp = Inputs(spark, raw_dir)
    seekers = with_ids(inp.unemployment_reconciled())
    income = ind.place_income(inp.income_extended()).select(*KEY, F.col("income").alias("published"), "population")
    projected = income_projection(spark, raw_dir).select(*KEY, "projected_income")
    listings = with_ids(inp.reconciled_listings()).select(*IDS, F.year(snapshot_date()).alias("year"), "propertyCode", "priceByArea").checkpoint()
    counts = listings.groupBy(*KEY).agg(F.count_distinct("propertyCode").alias("listings"))
    prices = exact_quantile(listings.where("priceByArea > 0"), KEY, "priceByArea", 0.5, "median_price_per_m2", materialize=False)
    panel = seekers.select(*KEY).unionByName(income.select(*KEY)).unionByName(counts.select(*KEY)).dropna().distinct()
    for part in (ind.monthly_unemployed(seekers), income, projected, counts, prices):
        panel = panel.join(part, KEY, "left")
    either = F.coalesce("published", "projected_income")
    path = inp.out("neighbourhood_year_panel", "exploitation", "neighbourhood_year_panel")
    write_table(panel.select(
        *KEY, F.col("avg_monthly_unemployed").alias("unemployed"), either.alias("income"),
        F.when(either.isNotNull(), F.col("published").isNull()).alias("income_projected"),
        "population", F.coalesce("listings", F.lit(0)).alias("listings"), "median_price_per_m2",
    ), path)
    return read_table(spark, path)
