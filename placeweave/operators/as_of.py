"""As-of join: give each row the latest value known before its period.

Rows never meet all periods of their key. The few distinct (key, period) pairs
that rows ask about are put in line with the history, each takes the last value
before it, and the answers are joined back on equality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeweave.operators.reconcile import broadcast_if_small


def as_of_join(rows: DataFrame, history: DataFrame, keys: list[str], at: str, period: str, values: list[str]) -> DataFrame:
    """Add to ``rows`` the ``period`` and ``values`` of the latest row of
    ``history`` with the same ``keys`` and a period before ``at``.

    ``history`` has one row per key and period. Null keys or periods match
    nothing; rows without a match get nulls."""
    present = lambda df, columns: df.dropna(subset=columns)
    asked = present(rows.select(*keys, F.col(at).alias("_at")), [*keys, "_at"]).distinct()
    known = present(history, [*keys, period]).select(*keys, F.col(period).alias("_at"), F.struct(period, *values).alias("_known"))
    # At the same period, the question comes before the value.
    line = Window.partitionBy(*keys).orderBy("_at", F.col("_known").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = asked.withColumn("_known", F.lit(None).cast(known.schema["_known"].dataType)).withColumn("_asks", F.lit(True)).unionByName(known.withColumn("_asks", F.lit(False)))
    answers = both.withColumn("_found", F.last("_known", ignorenulls=True).over(line)).where("_asks and _found is not null")
    answers = answers.select(*keys, F.col("_at").alias(at), "_found").checkpoint()
    return rows.join(broadcast_if_small(answers), [*keys, at], "left").select(*rows.columns, "_found.*")
