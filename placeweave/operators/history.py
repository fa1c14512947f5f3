"""Listing history across dated snapshots: current state, price versions,
time on market, snapshot-to-snapshot changes and price cuts.

A listing's price on a snapshot date is the price of its row of that date
with the latest ``fetched_at`` (the lowest price if several tie). All
per-listing work is keyed by ``propertyCode``; a listing has at most one row
per snapshot date after that reduction, so windows over one listing hold at
most as many rows as there are snapshot dates.

State merges are associative and commutative: merging snapshots in any
order, one at a time or all at once, gives the same table, and a late row of
an old snapshot never replaces a newer observation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeweave.functions.dates import snapshot_date
from placeweave.operators.reconcile import broadcast_if_small

CODE = "propertyCode"
STATE_COLUMNS = ["price", "fetched_at", "size", "rooms", "district_n", "neighborhood_n"]


def with_snapshot_date(df: DataFrame) -> DataFrame:
    return df.withColumn("snapshot_date", snapshot_date())


def observation_order() -> Column:
    """Orders a listing's rows: later snapshot, then later fetch, then lower price."""
    return F.struct(F.col("snapshot_date"), F.col("fetched_at"), (-F.col("price")).alias("neg_price"))


def daily_observations(formatted_listings: DataFrame) -> DataFrame:
    """One row per (propertyCode, snapshot_date): that date's price and the
    fetch it came from (latest fetch; lowest price among equal fetches)."""
    rows = with_snapshot_date(formatted_listings)
    return merge_daily(rows.select(CODE, "snapshot_date", "price", "fetched_at"))


def merge_daily(observations: DataFrame) -> DataFrame:
    """Reduce daily observations (possibly from several merges) to one per
    listing and date; idempotent and independent of order."""
    order = F.struct(F.col("fetched_at"), (-F.col("price")).alias("neg_price"))
    best = observations.groupBy(CODE, "snapshot_date").agg(F.max_by(F.struct("price", "fetched_at"), order).alias("b"))
    return best.select(CODE, "snapshot_date", "b.price", "b.fetched_at")


def daily_prices(formatted_listings: DataFrame) -> DataFrame:
    """One row per (propertyCode, snapshot_date) with that date's price."""
    return daily_observations(formatted_listings).select(CODE, "snapshot_date", "price")


def listing_state_delta(formatted_listings: DataFrame) -> DataFrame:
    """Summarise new listing rows into state rows (one per propertyCode)."""
    rows = with_snapshot_date(formatted_listings)
    return rows.groupBy(CODE).agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.array_sort(F.collect_set("snapshot_date")).alias("dates"),
        F.max_by(F.struct(*STATE_COLUMNS), observation_order()).alias("latest"),
        F.max(observation_order()).alias("latest_order"),
    )


def merge_listing_state(state: DataFrame | None, formatted_listings: DataFrame) -> DataFrame:
    """Upsert new listing rows into the current-state table keyed by propertyCode.
    The state keeps each listing's snapshot dates (bounded by the number of
    snapshot dates) so that repeated or late rows never double-count a date."""
    delta = listing_state_delta(formatted_listings)
    if state is None:
        return delta
    both = state.unionByName(delta)
    return both.groupBy(CODE).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("dates")))).alias("dates"),
        F.max_by(F.col("latest"), F.col("latest_order")).alias("latest"),
        F.max("latest_order").alias("latest_order"),
    )


def state_view(state: DataFrame) -> DataFrame:
    """The published columns of the listing state table."""
    return state.select(
        CODE, "first_seen", "last_seen", F.size("dates").cast("int").alias("snapshots"),
        *[F.col(f"latest.{c}").alias(c) for c in STATE_COLUMNS],
    ).select(CODE, "first_seen", "last_seen", "snapshots", "price", "fetched_at", "size", "rooms", "district_n", "neighborhood_n")


def price_versions(daily: DataFrame) -> DataFrame:
    """Versioned price history: a new version starts on a listing's first date
    and on every date whose price differs from the previous date's."""
    w = Window.partitionBy(CODE).orderBy("snapshot_date")
    changed = F.coalesce(F.col("price") != F.lag("price").over(w), F.lit(True))
    versioned = daily.withColumn("version", F.sum(changed.cast("int")).over(w))
    spans = versioned.groupBy(CODE, "version").agg(
        F.min("snapshot_date").alias("valid_from"), F.first("price").alias("price")
    )
    w2 = Window.partitionBy(CODE).orderBy("version")
    return spans.select(
        CODE, F.col("version").cast("int").alias("version"), "valid_from",
        F.lead("valid_from").over(w2).alias("valid_to"), "price",
    )


def time_on_market(formatted_listings: DataFrame, latest_date: Column) -> DataFrame:
    rows = with_snapshot_date(formatted_listings)
    per = rows.groupBy(CODE).agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count_distinct("snapshot_date").cast("int").alias("snapshots"),
    )
    return per.select(
        CODE, "first_seen", "last_seen", "snapshots",
        F.datediff("last_seen", "first_seen").alias("days_listed"),
        (F.col("last_seen") == latest_date).alias("still_listed"),
    )


def snapshot_steps(formatted_listings: DataFrame) -> DataFrame:
    """Each distinct snapshot date with the previous and next one. Computed
    from the file-name column alone and materialised, so the row-count check
    that licenses broadcasting it is cheap."""
    dates = formatted_listings.select(snapshot_date().alias("snapshot_date")).distinct()
    order = Window.orderBy("snapshot_date")
    # Snapshot dates are few (one per portal file); ordering them in one task is cheap.
    steps = dates.select("snapshot_date", F.lag("snapshot_date").over(order).alias("previous_date"),
                         F.lead("snapshot_date").over(order).alias("next_date"))
    return steps.checkpoint()


def snapshot_changes(daily: DataFrame, steps: DataFrame) -> DataFrame:
    """New, gone, repriced and unchanged listings between consecutive snapshot dates.

    Each listing's dates are compared with its own previous and next ones, so
    daily prices are read once. A listing that misses the next snapshot counts
    as gone there; a day without a price counts as missed."""
    w = Window.partitionBy(CODE).orderBy("snapshot_date")
    seen = daily.where(F.col("price").isNotNull()).select(
        "snapshot_date", "price",
        F.lag("snapshot_date").over(w).alias("last_seen"),
        F.lag("price").over(w).alias("last_price"),
        F.lead("snapshot_date").over(w).alias("seen_next"),
    )
    before = F.coalesce(F.col("last_seen") == F.col("previous_date"), F.lit(False))
    after = F.coalesce(F.col("seen_next") == F.col("next_date"), F.lit(False))
    counts = seen.join(broadcast_if_small(steps), "snapshot_date").groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(~before).alias("new_listings"),
        F.count_if(~after).alias("leaving"),
        F.count_if(before & (F.col("price") != F.col("last_price"))).alias("price_changed"),
        F.count_if(before & (F.col("price") == F.col("last_price"))).alias("price_unchanged"),
    )
    # One row per snapshot date from here on.
    per_date = steps.where(F.col("snapshot_date").isNotNull()).join(counts, "snapshot_date", "left")
    gone = F.lag("leaving").over(Window.orderBy("snapshot_date"))
    return per_date.withColumn("gone_listings", gone).select(
        "snapshot_date", "previous_date",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("listings", "new_listings", "gone_listings", "price_changed", "price_unchanged")],
    )


def price_cuts(daily: DataFrame) -> DataFrame:
    """Every date whose price is below the listing's price on its previous date
    (when that previous price is positive)."""
    w = Window.partitionBy(CODE).orderBy("snapshot_date")
    with_prev = daily.withColumn("previous_price", F.lag("price").over(w))
    cuts = with_prev.where((F.col("previous_price") > 0) & (F.col("price") < F.col("previous_price")))
    return cuts.select(
        CODE, "snapshot_date", "previous_price", "price",
        (100.0 * (F.col("previous_price") - F.col("price")) / F.col("previous_price")).alias("drop_pct"),
    )


def merge_records(state: DataFrame | None, records: DataFrame) -> DataFrame:
    """Upsert job-seeker records by ``_id``: the version with the latest
    ``fetched_at`` (then the greater request URL, then the greater row) wins
    whatever order responses are merged in."""
    both = records if state is None else state.unionByName(records)
    payload = [c for c in both.columns if c != "_id"]
    order = F.struct("fetched_at", "request_url", F.struct(*payload).alias("row"))
    return both.groupBy("_id").agg(F.max_by(F.struct(*payload), order).alias("r")).select("_id", "r.*")


def relisting_events(daily: DataFrame, steps: DataFrame) -> DataFrame:
    """Each return of a listing after missing one or more snapshots: the date
    it was last seen before the gap, the date it came back, how many
    snapshots it missed and the gap in days."""
    order = Window.orderBy("snapshot_date")
    # Snapshot dates are few (one per portal file); numbering them in one task is cheap.
    numbered = broadcast_if_small(
        steps.select("snapshot_date", F.row_number().over(order).alias("ordinal")).checkpoint()
    )
    w = Window.partitionBy(CODE).orderBy("snapshot_date")
    seen = daily.select(CODE, "snapshot_date").join(numbered, "snapshot_date").select(
        CODE, "snapshot_date", "ordinal",
        F.lag("snapshot_date").over(w).alias("last_seen_before"),
        F.lag("ordinal").over(w).alias("previous_ordinal"),
    )
    returns = seen.where(F.col("ordinal") - F.col("previous_ordinal") > 1)
    return returns.select(
        CODE,
        "last_seen_before",
        F.col("snapshot_date").alias("returned_on"),
        (F.col("ordinal") - F.col("previous_ordinal") - 1).cast("int").alias("missed_snapshots"),
        F.datediff("snapshot_date", "last_seen_before").alias("gap_days"),
    )


def survival(listings: DataFrame, group: str) -> DataFrame:
    """Kaplan-Meier estimate per ``group`` of how long listings stay.

    ``listings`` has one row per listing and group: its ``days_listed``, and
    whether it is ``still_listed``. A listing that is still there counts as at
    risk up to its days so far, and never as withdrawn. Returns a row for every
    number of days after which a listing was withdrawn. Listings are first
    counted per number of days, so a window holds at most as many rows as
    there are different spans between two snapshots."""
    per_day = listings.groupBy(group, F.col("days_listed").alias("days")).agg(
        F.count(F.lit(1)).alias("ended"), F.count_if(~F.col("still_listed")).alias("withdrawn")
    )
    as_long = Window.partitionBy(group).orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.partitionBy(group).orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = per_day.withColumn("at_risk", F.sum("ended").over(as_long)).where("withdrawn > 0")
    stays = at_risk.withColumn("share_remaining", F.product(1 - F.col("withdrawn") / F.col("at_risk")).over(so_far))
    return stays.select(group, "days", "at_risk", "withdrawn", "share_remaining")
