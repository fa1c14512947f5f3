"""Reconcile name keys to shared place IDs and attach neighbourhood indicators.

A source joins only its own crosswalk, on its name keys; sources meet each
other only through the shared IDs. Crosswalks are small, fixed dimensions:
they are broadcast after a bounded row count shows they fit, and otherwise
joined by shuffle. The large listing side is always the streamed side, so a
neighbourhood holding a third of all rows never concentrates in one task.
Joins keep plain SQL semantics: a repeated crosswalk line repeats the row.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["district_n", "neighborhood_n"]
IDS = ["district_id", "neighborhood_id"]
LOOKUP_SELECT = [
    "district_n",
    "neighborhood_n",
    "district_n_reconciled",
    "neighborhood_n_reconciled",
    "district_id",
    "neighborhood_id",
]
TOTAL_GROUP = ["district_id", "neighborhood_id", "district_n", "neighborhood_n", "district_n_reconciled", "neighborhood_n_reconciled"]

# Crosswalks above this many lines are joined by shuffle instead of broadcast.
BROADCAST_MAX_ROWS = 2_000_000


# Size checks already made, per DataFrame object (a DataFrame's files are
# fixed when it is created, so its row count cannot change).
_SMALL: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def _fits(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, by a count that stops
    after ``max_rows + 1`` rows."""
    known = _SMALL.get(df)
    if known is None:
        known = df.limit(max_rows + 1).count() <= max_rows
        _SMALL[df] = known
    return known


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint only after a bounded count proves the side is small."""
    return F.broadcast(df) if _fits(df, max_rows) else df


def broadcast_if_bounded(df: DataFrame, bound: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a table whose row count is at most that of ``bound``
    (for example a per-place aggregate, one row per crosswalk ID), checked on
    the small ``bound`` instead of computing ``df`` twice."""
    return F.broadcast(df) if _fits(bound, max_rows) else df


def crosswalk(lookup: DataFrame, broadcast: bool = True) -> DataFrame:
    side = lookup.select(*LOOKUP_SELECT)
    return broadcast_if_bounded(side, lookup) if broadcast else side


class RepeatedKeys(ValueError):
    """A crosswalk has name keys on more than one line."""


def check_unique_keys(lookup: DataFrame) -> None:
    """Raise when any name key occurs on two or more crosswalk lines (such
    keys multiply the rows of every join against the crosswalk)."""
    repeated = lookup.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") > 1).limit(5).collect()
    if repeated:
        raise RepeatedKeys(f"crosswalk keys on several lines: {[tuple(r) for r in repeated]}")


def reconcile(df: DataFrame, lookup: DataFrame, broadcast: bool = True, require_unique: bool = False) -> DataFrame:
    """Left join on the name keys, adding two reconciled labels and two IDs.
    Unmatched rows stay with nulls; the keys move to the front. A repeated
    crosswalk line repeats the row, as a plain join does; ``require_unique``
    checks the crosswalk first and raises instead."""
    if require_unique:
        check_unique_keys(lookup)
    return df.join(crosswalk(lookup, broadcast), KEYS, "left")


def lookup_match_count(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rows of the inner join with the crosswalk (a repeated line counts twice)."""
    return df.join(crosswalk(lookup), KEYS, "inner").agg(F.count(F.lit(1)).alias("rows_matched"))


def with_ids(df: DataFrame) -> DataFrame:
    """Rows whose district_id and neighborhood_id are both present."""
    return df.where(F.col("district_id").isNotNull() & F.col("neighborhood_id").isNotNull())


def unemployment_totals(reconciled_unemployment: DataFrame) -> DataFrame:
    """Job-seeker count per reconciled place across every year, month, sex and
    demand type (despite the historic name ``annual_unemployment``). Null IDs
    group together."""
    return reconciled_unemployment.groupBy(*TOTAL_GROUP).agg(
        F.sum("count").cast("long").alias("annual_unemployment")
    )


def attach_unemployment(listings: DataFrame, totals: DataFrame, official: DataFrame | None = None) -> DataFrame:
    """Left join of reconciled listings to totals on IDs. Null IDs never match;
    no match gives a null total. Totals with IDs come from matched crosswalk
    lines, so there are at most as many as the crosswalk (``official``) has
    lines: that bound licenses broadcasting them, and the listing side is
    never shuffled. Without the crosswalk, adaptive execution decides."""
    side = with_ids(totals).select(*IDS, "annual_unemployment")
    if official is not None:
        side = broadcast_if_bounded(side, official)
    return listings.join(side, IDS, "left")


def unmatched_keys(df: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct keys on one side only: ``data_only`` keys occur in the data but
    on no crosswalk line, ``lookup_only`` keys the other way round. ``rows``
    counts data rows per key (0 for lookup-only keys)."""
    data_keys = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    lookup_keys = lookup.select(*keys).distinct()
    data_only = data_keys.join(lookup_keys, keys, "left_anti").withColumn("side", F.lit("data_only"))
    lookup_only = (
        lookup_keys.join(data_keys.select(*keys), keys, "left_anti")
        .withColumn("rows", F.lit(0).cast("long"))
        .withColumn("side", F.lit("lookup_only"))
    )
    return data_only.unionByName(lookup_only)
