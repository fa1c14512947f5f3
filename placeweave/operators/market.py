"""Listing-market statistics over reconciled listing observations.

All statistics aggregate with partial (map-side) combination, so a
neighbourhood holding a large share of rows never lands whole in one task.
Exact medians and quartiles use ``operators.quantiles.exact_quantile``,
which ranks only a narrow slice of each group; approximate quantiles use
``percentile_approx`` with a bounded sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions.geo import haversine_km
from placeweave.operators.quantiles import exact_quantile
from placeweave.operators.reconcile import broadcast_if_bounded


def positive(c: str) -> Column:
    return F.when(F.col(c) > 0, F.col(c))


def has_parking() -> Column:
    return F.col("parkingSpace").isNotNull() & F.coalesce(F.col("parkingSpace.hasParkingSpace"), F.lit(False))


def share(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator != 0, numerator / denominator)


def interquartile_outliers(df: DataFrame, group: str, value: str, groups_bound: DataFrame) -> DataFrame:
    """Rows whose ``value`` lies outside q1 - 1.5 IQR .. q3 + 1.5 IQR of its group
    (quartiles interpolated between sorted values at p*(n-1), computed
    exactly without holding a group in one task). There are at most as many
    groups as ``groups_bound`` has rows; that licenses broadcasting the
    fences back to the rows."""
    narrow = df.select(group, value).checkpoint()
    q1 = exact_quantile(narrow, [group], value, 0.25, "q1", groups_bound, materialize=False)
    q3 = exact_quantile(narrow, [group], value, 0.75, "q3", groups_bound, materialize=False)
    fences = q1.join(q3, group)
    iqr = F.col("q3") - F.col("q1")
    return df.join(broadcast_if_bounded(fences, groups_bound), group).where(
        (F.col(value) < F.col("q1") - 1.5 * iqr) | (F.col(value) > F.col("q3") + 1.5 * iqr)
    )


def far_from_centre(df: DataFrame, group: str, max_km: float, groups_bound: DataFrame) -> DataFrame:
    """Rows more than ``max_km`` from their group's centre (median latitude,
    median longitude), with the distance. Medians are exact and computed
    without holding a group in one task (coordinates have about one distinct
    value per listing); centres are broadcast back under the group-count
    bound ``groups_bound``."""
    narrow = df.select(group, "latitude", "longitude").checkpoint()
    lat = exact_quantile(narrow, [group], "latitude", 0.5, "c_lat", groups_bound, materialize=False)
    lon = exact_quantile(narrow, [group], "longitude", 0.5, "c_lon", groups_bound, materialize=False)
    centres = lat.join(lon, group)
    d = haversine_km(F.col("latitude"), F.col("longitude"), F.col("c_lat"), F.col("c_lon"))
    return df.join(broadcast_if_bounded(centres, groups_bound), group).withColumn("distance_km", d).where(F.col("distance_km") > max_km)
