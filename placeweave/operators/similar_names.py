"""The most similar known name by edit distance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.sources.tables import stored

LIMIT_GROWTH = 4


def most_similar(names: DataFrame, known: DataFrame) -> DataFrame:
    """For each of ``names`` (id, name, area), the row of ``known`` (name, area,
    value) with the least Levenshtein distance; on ties one of the same area,
    then the smallest name and value. Returns id, ``distance`` and ``found``, a
    row of ``known``. Names are not null.

    Two names can't be closer than their lengths differ. So names first meet
    only known ones of about their length, and are settled if one is within the
    limit; the few left over go on with a limit four times higher. Within a
    limit, Spark stops comparing two names as soon as they are too far apart."""
    known = stored(known.distinct().withColumn("length", F.char_length("name")), "known-names")
    pending = stored(names.withColumn("length", F.char_length("name")), "names")
    longest = max(df.agg(F.max("length")).first()[0] or 0 for df in (known, pending))
    settled, limit = [], 1
    while not known.isEmpty() and not pending.isEmpty():
        lengths = F.sequence(F.greatest(F.lit(0), F.col("length") - limit), F.col("length") + limit)
        near = pending.select("id", F.col("name").alias("own"), F.col("area").alias("own_area"), F.explode(lengths).alias("length"))
        distance = F.levenshtein(F.col("own"), F.col("name"), limit)
        met = near.join(known, "length").withColumn("distance", distance).where("distance >= 0")
        rank = F.struct("distance", (~F.col("area").eqNullSafe(F.col("own_area"))).alias("elsewhere"), "name", "value", "area")
        best = stored(met.groupBy("id").agg(F.min(rank).alias("best")), "similar")
        settled.append(best.select("id", F.col("best.distance").alias("distance"), F.struct("best.name", "best.area", "best.value").alias("found")))
        if limit >= longest:
            break
        pending = stored(pending.join(best, "id", "left_anti"), "names")
        limit = min(limit * LIMIT_GROWTH, longest)
    kinds = (names.schema["id"].dataType.simpleString(), known.schema["value"].dataType.simpleString())
    nothing = names.sparkSession.createDataFrame([], "id {}, distance int, found struct<name: string, area: string, value: {}>".format(*kinds))
    return reduce(DataFrame.unionByName, settled, nothing)
