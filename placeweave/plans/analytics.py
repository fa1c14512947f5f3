"""Analyses beyond the published tables: filling unreconciled neighbourhoods
from nearby listings, place-name families, dwelling clusters, a price model,
income projections and a mix-adjusted price index."""

from __future__ import annotations

import os

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeweave.functions.dates import snapshot_date
from placeweave.functions.text import name_key
from placeweave.operators import history as hs
from placeweave.operators import indicators as ind
from placeweave.operators import model as md
from placeweave.operators import reconcile as rc
from placeweave.operators import standardize as st
from placeweave.operators.graph import connected_components
from placeweave.operators.spatial import nearest_reference
from placeweave.plans.audits import unemployment_record_rows
from placeweave.plans.context import Inputs
from placeweave.sources.tables import stored


def missing_neighbourhood_fill(spark: SparkSession, raw_dir: str, city: str = st.HUB_CITY) -> DataFrame:
    """Hub-city rows whose neighbourhood does not reconcile get the ID of the
    nearest reconciled hub-city listing (haversine; smallest ID on ties)."""
    inp = Inputs(spark, raw_dir)
    hub = st.add_name_keys(st.filter_municipality(inp.listings, city))
    rows = rc.reconcile(hub, inp.portal).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    refs = rows.where(F.col("neighborhood_id").isNotNull()).select(
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.col("neighborhood_id").alias("ref_id")
    )
    targets = rows.where(F.col("neighborhood_id").isNull()).select(
        "propertyCode", "source_file", "fetched_at", "neighborhood", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )
    nearest = nearest_reference(targets, refs)
    return targets.join(nearest, ["lat", "lon"]).select(
        "propertyCode", "source_file", "fetched_at", "neighborhood", F.col("ref_id").alias("filled_id"), "distance_km"
    )


def name_variant_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Connected families of neighbourhood name keys and place IDs: every
    crosswalk line links the key of its raw name and its stored key to its ID."""
    inp = Inputs(spark, raw_dir)
    raw_names = (
        inp.listings.select(F.col("neighborhood").alias("n"))
        .unionByName(inp.income.select(F.col("neighborhood_name").alias("n")))
        .unionByName(unemployment_record_rows(inp.pages).select(F.col("Nom_Barri").alias("n")))
        .unionByName(inp.official.select(F.col("neighborhood").alias("n")))
        .unionByName(inp.portal.select(F.col("neighborhood").alias("n")))
        .distinct()
    )
    key_nodes = raw_names.select(F.concat(F.lit("k:"), name_key("n")).alias("node")).where(F.col("node").isNotNull())
    lines = inp.official.unionByName(inp.portal)
    id_nodes = lines.select(F.concat(F.lit("i:"), F.col("neighborhood_id")).alias("node")).where(F.col("node").isNotNull())
    target = F.concat(F.lit("i:"), F.col("neighborhood_id"))
    edges = lines.select(F.concat(F.lit("k:"), name_key("neighborhood")).alias("src"), target.alias("dst")).unionByName(
        lines.select(F.concat(F.lit("k:"), F.col("neighborhood_n")).alias("src"), target.alias("dst"))
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    labels = connected_components(key_nodes.unionByName(id_nodes), edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select("node", F.col("component").alias("cluster"), "cluster_size")


# Dwellings match when type, size, rooms, bathrooms and floor agree and they
# share a 0.00045-degree cell (about 50 m) of one of four shifted grids: always
# within about 25 m of each other, never beyond a cell.
DWELLING_CELL_DEG = 0.00045


def _dwelling_links(offers: DataFrame, attrs: list[str]) -> DataFrame:
    """(src, dst): each code and the smallest code of every block that it shares.

    A block is the attributes plus a cell on one of four grids offset by half a
    cell, so two codes closer than half a cell in both coordinates always share
    one. Most blocks hold a single code and drop out before any codes are linked."""
    s = DWELLING_CELL_DEG
    rows = offers.dropna(subset=["propertyCode", "latitude", "longitude", "size"]).distinct()
    same = [F.coalesce(F.col(c).cast("string"), F.lit("?")).alias(c) for c in attrs]
    # Offers with equal attributes are brought together once, whatever blocks they fall into.
    alike = rows.select("propertyCode", *same, "latitude", "longitude").repartition(*attrs)
    grids = [
        F.struct(F.lit(a).alias("up"), F.lit(b).alias("right"), F.floor(F.col("latitude") / s + a).alias("i"), F.floor(F.col("longitude") / s + b).alias("j"))
        for a, b in ((0.0, 0.0), (0.5, 0.0), (0.0, 0.5), (0.5, 0.5))
    ]
    blocks = alike.select("propertyCode", *attrs, F.explode(F.array(*grids)).alias("cell"))
    low = F.min("propertyCode").over(Window.partitionBy(*attrs, "cell"))
    return blocks.select(F.col("propertyCode").alias("src"), low.alias("dst")).where("src > dst").distinct()


def _shared_dwellings(offers: DataFrame, attrs: list[str]) -> DataFrame:
    """(propertyCode, dwelling_id, dwelling_codes) of the codes that share a dwelling.

    Codes are clustered by connected components over links to the smallest code
    of each block they share; no pairs of codes are formed."""
    links = stored(_dwelling_links(offers, attrs), "dwelling-links")
    labels = stored(connected_components(links.select(F.col("src").alias("node")).limit(0), links), "dwellings")
    # Per-cluster figures come from a map-side combined aggregate, not a window,
    # so one very large cluster never has to fit in one task.
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("dwelling_codes"))
    return labels.join(sizes, "component").select(F.col("node").alias("propertyCode"), F.col("component").alias("dwelling_id"), "dwelling_codes")


DWELLING_ATTRIBUTES = ["propertyType", "size", "rooms", "bathrooms", "floor"]


def _all_offers(inp: Inputs) -> DataFrame:
    columns = ["propertyCode", *DWELLING_ATTRIBUTES, "latitude", "longitude"]
    return inp.listings.select(*columns).unionByName(inp.agency_ads.select(*columns))


def property_entity_resolution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cluster the codes of portal listings and agency ads that describe one
    dwelling (relistings under new codes, the same flat offered by several agencies)."""
    offers = _all_offers(Inputs(spark, raw_dir))
    shared = _shared_dwellings(offers, DWELLING_ATTRIBUTES)
    # Codes that share no block, or lack coordinates or size, stay on their own.
    codes = offers.where("propertyCode is not null").select("propertyCode").distinct()
    return codes.join(shared, "propertyCode", "left").select(
        "propertyCode", F.coalesce("dwelling_id", "propertyCode").alias("dwelling_id"), F.coalesce("dwelling_codes", F.lit(1)).alias("dwelling_codes")
    )


def dwelling_price_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How the asking price of each dwelling with several codes changed from its
    first to its last offer, over portal listings and agency ads: relisting under
    a new code then hides no price cut. Offers without a price don't count."""
    inp = Inputs(spark, raw_dir)
    dwellings = _shared_dwellings(_all_offers(inp), DWELLING_ATTRIBUTES)
    offers = inp.listings.select("propertyCode", snapshot_date().alias("date"), "price", F.lit(None).cast("string").alias("agency")).unionByName(
        inp.agency_ads.select("propertyCode", F.col("listed_on").alias("date"), "price", "agency")
    )
    first, last = F.min(F.struct("date", "price")), F.max(F.struct("date", (-F.col("price")).alias("price")))
    changes = offers.where("price > 0").join(dwellings, "propertyCode").groupBy(F.col("dwelling_id").alias("dwelling"), F.col("dwelling_codes").alias("codes")).agg(
        F.count_distinct("agency").alias("agencies"), first.alias("first"), last.alias("last"), F.min("price").alias("min_price"), F.max("price").alias("max_price")
    )
    return changes.select(
        "dwelling", "codes", "agencies", F.col("first.date").alias("first_date"), F.col("last.date").alias("last_date"),
        F.col("first.price").alias("first_price"), (-F.col("last.price")).alias("last_price"), "min_price", "max_price",
        (100 * (-F.col("last.price") - F.col("first.price")) / F.col("first.price")).alias("change_pct"),
    )


def competing_offers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Agency ads for dwellings that the portal lists on the day of the ad, with
    both asking prices.

    An ad meets only the price periods of its own dwelling that touch its month,
    so a dwelling relisted for years is not compared with all its past offers."""
    inp = Inputs(spark, raw_dir)
    dwellings = stored(_shared_dwellings(_all_offers(inp), DWELLING_ATTRIBUTES).select("propertyCode", "dwelling_id"), "dwellings")
    daily = stored(hs.daily_prices(inp.formatted_listings().join(dwellings, "propertyCode", "left_semi")), "daily-prices")
    last_seen = daily.groupBy("propertyCode").agg(F.max("snapshot_date").alias("last_seen"))
    until = F.coalesce(F.date_sub("valid_to", 1), "last_seen")
    months = F.sequence(F.trunc("valid_from", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH"))
    periods = hs.price_versions(daily).join(last_seen, "propertyCode").withColumn("until", until).join(dwellings, "propertyCode").select(
        "dwelling_id", F.explode(months).alias("month"), F.col("propertyCode").alias("portal_code"), F.col("price").alias("portal_price"), "valid_from", "until"
    )
    ads = inp.agency_ads.select("propertyCode", "agency", "listed_on", "price").distinct().join(dwellings, "propertyCode").select(
        "dwelling_id", F.trunc("listed_on", "month").alias("month"), F.col("propertyCode").alias("ad_code"), "agency", "listed_on", F.col("price").alias("ad_price")
    )
    live = ads.join(periods, ["dwelling_id", "month"]).where("listed_on between valid_from and until")
    return live.select(
        "ad_code", "agency", "listed_on", "ad_price", "portal_code", "portal_price",
        F.when(F.col("portal_price") != 0, 100 * (F.col("ad_price") - F.col("portal_price")) / F.col("portal_price")).alias("difference_pct"),
    )


def price_per_m2_model(
    spark: SparkSession, raw_dir: str, split_date: str = "2024-07-01", model_dir: str | None = None
) -> DataFrame:
    """Fit on snapshots before ``split_date``, save the model, and predict price
    per m² for every later (listing, snapshot) row."""
    inp = Inputs(spark, raw_dir)
    rows = md.one_row_per_snapshot(inp.reconciled_listings().withColumn("snapshot_date", snapshot_date()))
    split = F.to_date(F.lit(split_date))
    train = rows.where(F.col("snapshot_date") < split).checkpoint()
    test = rows.where(F.col("snapshot_date") >= split)
    per_area, overall = md.area_medians(train)
    per_area = per_area.checkpoint()
    model = md.fit(md.with_features(train, md.training_priors(train), per_area, overall))
    path = model_dir or os.path.join(inp.out("price_per_m2_model", "models", "price_per_m2"), "linear")
    model.write().overwrite().save(path)
    saved = LinearRegressionModel.load(path)
    scored = md.score(saved, md.with_features(test, md.scoring_priors(train), per_area, overall))
    return scored.select("propertyCode", "snapshot_date", "predicted_price_per_m2")


def income_projection(spark: SparkSession, raw_dir: str, horizon: int = 3) -> DataFrame:
    """Project each place's income index for the ``horizon`` years after the
    last income file: its last observed index continued along the
    least-squares yearly trend of its observed years. A place with a single
    year of income has no trend and keeps its index."""
    inp = Inputs(spark, raw_dir)
    pi = ind.place_income(inp.income_extended()).where(F.col("income").isNotNull())
    last_file_year = inp.formatted_income().agg(F.max("year")).first()[0]
    trend = pi.groupBy(*rc.IDS).agg(
        F.coalesce(F.regr_slope("income", "year"), F.lit(0.0)).alias("annual_change"),
        F.count(F.lit(1)).alias("observed_years"),
        F.max_by(F.struct("year", "income"), "year").alias("last"),
    )
    years = F.sequence(F.lit(last_file_year + 1), F.lit(last_file_year + horizon))
    return trend.select(
        *rc.IDS, F.explode(years).alias("year"),
        "annual_change", "observed_years",
        F.col("last.year").alias("base_year"), F.col("last.income").alias("base_income"),
    ).select(
        *rc.IDS, "year",
        (F.col("base_income") + F.col("annual_change") * (F.col("year") - F.col("base_year"))).alias("projected_income"),
        "base_year", "base_income", "annual_change", "observed_years",
    )


def listing_price_index(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly hub-city price-per-m² index adjusted for the mix of listings.

    Strata are (reconciled neighbourhood, property type). Between consecutive
    months, the index moves by the weighted mean change of log price per m²
    over strata present in both months (weights: the mean of the two months'
    observation counts), chained from 100 in the first month. One row per
    listing and snapshot date enters (its latest fetch)."""
    inp = Inputs(spark, raw_dir)
    listings = inp.reconciled_listings().withColumn("snapshot_date", snapshot_date())
    order = F.struct(F.col("fetched_at"), (-F.col("price")).alias("neg_price"))
    daily = listings.groupBy("propertyCode", "snapshot_date").agg(
        F.max_by(F.struct("neighborhood_id", "propertyType", "priceByArea"), order).alias("r")
    ).select("snapshot_date", "r.*").where(F.col("priceByArea") > 0)
    month = F.trunc("snapshot_date", "month")
    stratum = F.concat_ws("|", F.coalesce("neighborhood_id", F.lit("unmatched")), F.coalesce("propertyType", F.lit("?")))
    cells = daily.groupBy(month.alias("month"), stratum.alias("stratum")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.log("priceByArea")).alias("mlog"), F.sum("priceByArea").alias("total")
    )
    months = cells.groupBy("month").agg(
        F.sum("n").alias("observations"), (F.sum("total") / F.sum("n")).alias("mean_price_per_m2")
    )
    # Months are few (one row each), so ordering them in one window is cheap.
    by_month = Window.orderBy("month")
    months = months.withColumn("previous_month", F.lag("month").over(by_month))
    prev = cells.select(F.col("month").alias("previous_month"), "stratum", F.col("n").alias("pn"), F.col("mlog").alias("pmlog"))
    steps = (
        cells.join(months.select("month", "previous_month"), "month")
        .join(prev, ["previous_month", "stratum"])
        .groupBy("month")
        .agg(
            (F.sum(((F.col("n") + F.col("pn")) / 2) * (F.col("mlog") - F.col("pmlog"))) / F.sum((F.col("n") + F.col("pn")) / 2)).alias("step"),
            F.count(F.lit(1)).alias("matched_strata"),
        )
    )
    out = months.join(steps, "month", "left")
    log_index = F.sum(F.coalesce("step", F.lit(0.0))).over(by_month.rowsBetween(Window.unboundedPreceding, 0))
    return out.select(
        "month", "observations", F.coalesce("matched_strata", F.lit(0)).alias("matched_strata"),
        "mean_price_per_m2", (100.0 * F.exp(log_index)).alias("index"),
    )
