"""Exact quantiles per group without holding a whole group in one task.

Spark's exact ``percentile`` merges every distinct value of a group into one
buffer; for a neighbourhood holding a third of all listings and a column such
as latitude (nearly one distinct value per listing) that buffer is huge.
Here a bounded quantile sketch first narrows each wanted rank to a narrow
value range around it; one counting pass checks that the range really holds
the rank (any group where it does not falls back to its whole range) and
counts the rows below it; only the rows inside the range, a tiny slice of
the group, are then reduced to (value, count) pairs and ranked by running
counts to pick the exact values, so even a value repeated across a large
part of a group costs a single row. The result is the
interpolated quantile at position p * (n - 1) (0-based), the same definition
as Spark's ``percentile``: the median of an even count is the mean of the
two middle values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeweave.operators.reconcile import broadcast_if_bounded

DEFAULT_ACCURACY = 20_000


def _holds(rank):
    """The value row whose run of equal values covers 0-based ``rank``."""
    return (F.col("_start") <= rank) & (rank < F.col("_end"))


def exact_quantile(
    df: DataFrame,
    keys: list[str],
    value: str,
    p: float,
    name: str,
    groups_bound: DataFrame | None = None,
    accuracy: int = DEFAULT_ACCURACY,
    materialize: bool = True,
) -> DataFrame:
    """(keys..., ``name``): the exact p-quantile of ``value`` per group, nulls
    ignored. ``groups_bound`` (a table with at least as many rows as there
    are groups) licenses broadcasting the per-group bounds. With
    ``materialize``, the narrow (keys, value) projection is checkpointed once
    so the three passes read it instead of recomputing ``df``."""
    rows = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if materialize:
        rows = rows.checkpoint()
    margin = 3.0 / accuracy
    lo_p, hi_p = max(0.0, p - margin), min(1.0, p + margin)

    def small(t: DataFrame) -> DataFrame:
        return broadcast_if_bounded(t, groups_bound) if groups_bound is not None else t

    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [lo_p, hi_p], accuracy).alias("_b"),
    )
    pos = F.lit(p) * (F.col("_n") - 1)
    stats = stats.select(
        *keys, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"),
        F.floor(pos).cast("long").alias("_i"), F.ceil(pos).cast("long").alias("_j"), (pos - F.floor(pos)).alias("_f"),
    )
    # Check that ranks _i.._j fall inside [_lo, _hi]; otherwise take the whole group.
    with_bounds = rows.join(small(stats), keys)
    counts = with_bounds.groupBy(*keys).agg(
        F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
        F.count_if((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))).alias("_inside"),
    )
    checked = stats.join(counts, keys).select(
        *keys, "_i", "_j", "_f",
        ((F.col("_below") <= F.col("_i")) & (F.col("_below") + F.col("_inside") > F.col("_j"))).alias("_ok"),
        "_lo", "_hi", "_below",
    )
    bounds = checked.select(
        *keys, "_i", "_j", "_f",
        F.when(F.col("_ok"), F.col("_lo")).alias("_lo"),
        F.when(F.col("_ok"), F.col("_hi")).alias("_hi"),
        F.when(F.col("_ok"), F.col("_below")).otherwise(F.lit(0)).alias("_below"),
    )
    inside = rows.join(small(bounds), keys).where(
        (F.col("_lo").isNull() | (F.col("_v") >= F.col("_lo"))) & (F.col("_hi").isNull() | (F.col("_v") <= F.col("_hi")))
    )
    # Equal values collapse to one (value, count) row first, so a value shared
    # by a large part of a group costs one row; ranks come from running counts.
    per_value = inside.groupBy(*keys, "_v", "_i", "_j", "_f", "_below").agg(F.count(F.lit(1)).alias("_c"))
    running = F.sum("_c").over(Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0))
    spans = per_value.withColumn("_end", running + F.col("_below")).withColumn("_start", F.col("_end") - F.col("_c"))
    picked = spans.groupBy(*keys).agg(
        F.max(F.when(_holds(F.col("_i")), F.col("_v"))).alias("_vi"),
        F.max(F.when(_holds(F.col("_j")), F.col("_v"))).alias("_vj"),
        F.first("_f").alias("_f"),
    )
    return picked.select(*keys, (F.col("_vi") + F.col("_f") * (F.col("_vj") - F.col("_vi"))).alias(name))
