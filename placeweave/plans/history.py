"""Jobs over the listing history and the job-seeker record table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.operators import history as hs
from placeweave.operators import standardize as st
from placeweave.plans.context import Inputs
from placeweave.sources.state import merge_incrementally
from placeweave.sources.tables import read_raw


def listing_latest_state(spark: SparkSession, raw_dir: str, state_dir: str | None = None) -> DataFrame:
    """Current state per hub-city listing. With ``state_dir``, only snapshot
    files that the state there does not hold are read and merged; files may
    arrive in any order."""
    inp = Inputs(spark, raw_dir)
    if state_dir is None:
        return hs.state_view(hs.merge_listing_state(None, inp.formatted_listings()))
    prepare = lambda rows: st.format_listings(rows, inp.city)
    return hs.state_view(merge_incrementally(spark, state_dir, read_raw(spark, raw_dir, "listing_snapshot"), prepare, hs.merge_listing_state))


def listing_price_history(spark: SparkSession, raw_dir: str, state_dir: str | None = None) -> DataFrame:
    """Versioned asking prices, one row per period of unchanged price. With
    ``state_dir``, daily prices are kept there and only new snapshot files are
    merged into them; the versions follow from the daily prices, so a late
    file can split or join earlier periods."""
    inp = Inputs(spark, raw_dir)
    if state_dir is None:
        daily = hs.daily_observations(inp.formatted_listings())
    else:
        prepare = lambda rows: hs.daily_observations(st.format_listings(rows, inp.city))
        merge = lambda state, new: new if state is None else hs.merge_daily(state.unionByName(new))
        daily = merge_incrementally(spark, state_dir, read_raw(spark, raw_dir, "listing_snapshot"), prepare, merge)
    return hs.price_versions(daily.select("propertyCode", "snapshot_date", "price"))


def listing_time_on_market(spark: SparkSession, raw_dir: str) -> DataFrame:
    formatted = Inputs(spark, raw_dir).formatted_listings()
    latest = hs.with_snapshot_date(formatted).agg(F.max("snapshot_date")).first()[0]
    return hs.time_on_market(formatted, F.lit(latest))


def snapshot_diff(spark: SparkSession, raw_dir: str) -> DataFrame:
    formatted = Inputs(spark, raw_dir).formatted_listings()
    return hs.snapshot_changes(hs.daily_prices(formatted), hs.snapshot_steps(formatted))


def price_drop_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    return hs.price_cuts(hs.daily_prices(Inputs(spark, raw_dir).formatted_listings()))


def unemployment_record_upsert(spark: SparkSession, raw_dir: str, state_dir: str | None = None) -> DataFrame:
    """The latest fetched version of each job-seeker record; failed responses
    are skipped. With ``state_dir``, only new response files are merged into
    the table kept there, in any order."""
    prepare = lambda pages: st.standardize_record_columns(st.unemployment_records(pages))
    if state_dir is None:
        return hs.merge_records(None, prepare(Inputs(spark, raw_dir).pages))
    return merge_incrementally(spark, state_dir, read_raw(spark, raw_dir, "unemployment_page"), prepare, hs.merge_records)


def listing_relisting_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hub-city listings that drop out of one or more snapshots and come back:
    withdrawn-and-relisted offers, or portal gaps, per listing and return."""
    formatted = Inputs(spark, raw_dir).formatted_listings()
    return hs.relisting_events(hs.daily_prices(formatted), hs.snapshot_steps(formatted))


def listing_survival_by_district(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per district, the share of listings still on the portal after each number
    of days, allowing for those that are still listed."""
    seen = hs.with_snapshot_date(Inputs(spark, raw_dir).reconciled_listings())
    latest = hs.with_snapshot_date(Inputs(spark, raw_dir).formatted_listings()).agg(F.max("snapshot_date")).first()[0]
    per_code = seen.groupBy("propertyCode").agg(
        F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last"), F.collect_set("district_id").alias("districts")
    )
    listings = per_code.select(
        F.explode("districts").alias("district_id"), F.datediff("last", "first").alias("days_listed"), (F.col("last") == F.lit(latest)).alias("still_listed")
    )
    return hs.survival(listings, "district_id")
