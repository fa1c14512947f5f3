"""Price-per-m² model: a linear model over a listing's own earlier asking
price per m², its neighbourhood's training median and its attributes.

Listings recur across snapshots, so the strongest signal for a listing is its
own most recent earlier price per m²; listings never seen before fall back
to their neighbourhood's median, corrected for size, rooms, type, lift and
outlook. Spark ML's linear regression learns how
much to trust each. Features for a row never use that row's own price: in
training, the prior is the listing's value on an earlier snapshot date; when
scoring, it is the listing's last value in the training period.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeweave.operators.quantiles import exact_quantile
from placeweave.operators.reconcile import broadcast_if_small

# Types that differ from the usual flat.
TYPES = ["chalet", "penthouse", "studio"]
ATTRIBUTES = ["size", "rooms", "bathrooms", "hasLift", "exterior"]
FEATURES = ["prior_or_zero", "has_prior", "area_median", "area_median_unseen", *[f"{c}_unseen" for c in [*ATTRIBUTES, *TYPES]]]


def one_row_per_snapshot(listings: DataFrame) -> DataFrame:
    """Per (propertyCode, snapshot_date): the row with the latest fetched_at,
    on ties the lowest price, then the highest price per m²; then only rows with
    a positive price per m²."""
    order = F.struct(F.col("fetched_at"), (-F.col("price")).alias("neg_price"), F.col("priceByArea"))
    cols = ["neighborhood_id", "priceByArea", "propertyType", *ATTRIBUTES]
    best = listings.groupBy("propertyCode", "snapshot_date").agg(F.max_by(F.struct(*cols), order).alias("r"))
    return best.select("propertyCode", "snapshot_date", "r.*").where(F.col("priceByArea") > 0)


def area_medians(train: DataFrame) -> tuple[DataFrame, float | None]:
    """Training median price per m² per neighbourhood, and overall (a scalar)."""
    per_area = exact_quantile(
        train.where(F.col("neighborhood_id").isNotNull()), ["neighborhood_id"], "priceByArea", 0.5, "area_median"
    )
    whole = exact_quantile(train.withColumn("_all", F.lit(0)), ["_all"], "priceByArea", 0.5, "m").first()
    overall = whole["m"] if whole else None
    return per_area, overall


def with_features(rows: DataFrame, prior: DataFrame, per_area: DataFrame, overall: float | None) -> DataFrame:
    """Join the prior (propertyCode[, snapshot_date] -> prior) and the area
    medians, and derive the model's features. The area medians are a
    materialised small table (one row per neighbourhood), so its size check
    is cheap; the overall median is a literal."""
    keys = [c for c in prior.columns if c != "prior"]
    out = rows.join(prior, keys, "left").join(broadcast_if_small(per_area), "neighborhood_id", "left")
    seen_area = F.col("area_median").isNotNull()
    median = F.coalesce(F.col("area_median"), F.lit(overall).cast("double"))
    # A listing's own earlier price already reflects its attributes.
    unseen = lambda value: F.when(F.col("prior").isNull(), F.coalesce(value.cast("double"), F.lit(0.0))).otherwise(0.0)
    return out.select(
        *rows.columns,
        F.coalesce(F.col("prior"), F.lit(0.0)).alias("prior_or_zero"),
        F.col("prior").isNotNull().cast("double").alias("has_prior"),
        median.alias("area_median"),
        unseen(median).alias("area_median_unseen"),
        *[unseen(F.col(c)).alias(f"{c}_unseen") for c in ATTRIBUTES],
        *[unseen(F.col("propertyType") == t).alias(f"{t}_unseen") for t in TYPES],
        seen_area.alias("area_seen"),
    )


def training_priors(train: DataFrame) -> DataFrame:
    """Each training row's prior: the listing's value on its previous snapshot date."""
    w = Window.partitionBy("propertyCode").orderBy("snapshot_date")
    return train.select("propertyCode", "snapshot_date", F.lag("priceByArea").over(w).alias("prior"))


def scoring_priors(train: DataFrame) -> DataFrame:
    """Each listing's last price per m² in the training period."""
    return train.groupBy("propertyCode").agg(F.max_by("priceByArea", "snapshot_date").alias("prior"))


def fit(train_features: DataFrame) -> LinearRegressionModel:
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train_features)
    return LinearRegression(featuresCol="features", labelCol="priceByArea", regParam=0.0).fit(assembled)


def score(model: LinearRegressionModel, rows: DataFrame) -> DataFrame:
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    return model.transform(assembled).withColumnRenamed("prediction", "predicted_price_per_m2")
