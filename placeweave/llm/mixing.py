"""Mixing sources to target weights by weighted fair queueing.

Every source serves its documents in a shuffled order, up to ``most`` times
over. A document's virtual finish time is the number of its source's words
served up to it, divided by the source's target. Sorted by finish time, the
sources advance side by side in proportion to their targets, and the mix ends
where the total budget is spent. Half of a document's own words count towards
its time, so that a source's last document is as likely to end above its
target as below.

Running totals over all rows come from a range sort: each range sums its own
rows and starts from the sum of the ranges before it, so a source with a
third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeweave.llm.tables import content_key
from placeweave.sources.tables import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def running_total(df: DataFrame, group: list[str], order: list[str], value: str, total: str) -> DataFrame:
    """Add ``total``, the sum of ``value`` up to and with each row in ``order``
    within its ``group`` (equal rows of an order in any sequence)."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(df.repartitionByRange(tasks, *group, *order).withColumn("range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy(*group, "range").agg(F.sum(value).alias("part"))
    before = before.withColumn("before", F.coalesce(F.sum("part").over(earlier), F.lit(0))).drop("part")
    inside = Window.partitionBy(*group, "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    keys = [*group, "range"]
    before = before.select(*[F.col(c).alias(f"of_{c}") for c in keys], "before")
    joined = ranged.join(before, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in keys])
    return joined.withColumn(total, F.col("before") + F.sum(value).over(inside)).select(*df.columns, total)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """Targets per source from ``sizes`` (source, source_size).

    Sources in code point order, null last, take the ``weights`` in turn and
    share the total of all sizes. No target is above ``most`` times its
    source's size: going through the sources from the one that fills up
    first, each keeps its share or its limit, and what is over is shared by
    the rest."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    limited = limited.withColumn("fills_at", F.col("limit") / F.col("weight"))
    fullest = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    earlier, later = fullest.rowsBetween(Window.unboundedPreceding, -1), fullest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    levels = limited.withColumn("level", rest / F.sum("weight").over(later))
    # The level of the first source that stays below its limit holds for all after it.
    below = F.when(F.col("fills_at") > F.col("level"), F.struct("fills_at", "level"))
    level = F.coalesce(F.min(below).over(everything)["level"], F.lit(float("inf")))
    return levels.select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, text, source).

    Returns doc_id, ``row_key`` (a hash of the row's doc_id, source and text),
    source, ``size`` in words, ``source_size``, ``target`` (words wanted from
    the source) and ``times``, from 0 to ``most``. The order of a source
    depends on ``seed`` and the rows' content, so reruns agree; rows equal in
    doc_id, source and text are taken equally often. Null texts have size 0."""
    sized = stored(
        docs.select("doc_id", content_key("doc_id", "source", "text").alias("row_key"), "source", word_count("text").alias("size")),
        "sizes",
    )
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most), "targets")
    shuffled = sized.where("size > 0").groupBy("source", F.xxhash64("row_key", F.lit(seed)).alias("place")).agg(F.sum("size").alias("size"))
    served = running_total(shuffled, ["source"], ["place"], "size", "served")
    rounds = F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("round")
    served = served.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    finish = (F.col("served") - F.col("size") / 2 + F.col("round") * F.col("source_size")) / F.col("target")
    queue = served.select("*", rounds).withColumn("finish", finish).select("source", "place", "round", "size", "target", "finish")
    spent = running_total(queue, [], ["finish", "source", "place"], "size", "spent")
    budget = F.col("spent") - F.col("size") / 2 <= (targets.agg(F.sum("target")).first()[0] or 0.0)
    # Per source, the last document served before the budget is spent.
    last = (
        spent.where(budget).groupBy("source").agg(F.max(F.struct("round", "place")).alias("last"))
        .withColumnRenamed("source", "of")
    )
    taken = (
        sized.join(targets.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")), "left")
        .join(last, F.col("source").eqNullSafe(F.col("of")), "left")
    )
    place = F.xxhash64("row_key", F.lit(seed))
    times = F.when(F.col("last").isNull() | (F.col("size") == 0), 0).otherwise(F.col("last.round") + (place <= F.col("last.place")).cast("int"))
    return taken.select("doc_id", "row_key", "source", "size", "source_size", "target", times.alias("times"))
