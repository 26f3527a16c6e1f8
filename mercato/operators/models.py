"""Predictive jobs on order facts, trained and scored with Spark ML.

Features are built per order with joins and aggregations; training and scoring are
distributed (gradient-boosted trees and k-means in Spark ML), and only model
parameters live on the driver. Orders are split by purchase time: earlier orders
train, later orders are scored, so no scored order's outcome is seen in training.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import calendar_days, ntz_literal

SEED = 17
STATE_COLUMNS = ["customer_state", "seller_state"]
PURCHASE_FEATURES = [
    "purchase_month",
    "purchase_dow",
    "purchase_hour",
    "promised_days",
    "n_items",
    "n_sellers",
    "total_price",
    "total_freight",
    "total_weight",
    "max_volume",
]


def order_outcomes(order_headers: DataFrame) -> DataFrame:
    """One row per order: purchase time, promised date, customer, and the outcome of
    its delivered version (delivery time, late flag, delay and fulfillment days)."""
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    late = F.when(delivered.isNotNull(), ~F.coalesce(delivered <= estimated, F.lit(False)))
    return order_headers.groupBy("order_id").agg(
        F.min("order_purchase_timestamp").alias("purchased"),
        F.max("order_estimated_delivery_date").alias("estimated"),
        F.min("customer_id").alias("customer_id"),
        F.max("order_delivered_customer_date").alias("delivered"),
        F.max(late.cast("int")).alias("late"),
        F.max(calendar_days("order_estimated_delivery_date", "order_delivered_customer_date")).alias("delay_days"),
        F.max(calendar_days("order_purchase_timestamp", "order_delivered_customer_date")).alias("fulfillment_days"),
    )


def basket_features(order_lines: DataFrame, products: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per order: items, sellers, price, freight, weight and largest parcel volume, and
    the state of the order's first seller (by id)."""
    p = products.select(
        "product_id",
        F.col("product_weight_g").cast("double").alias("weight"),
        (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")).cast("double").alias("volume"),
    )
    s = merchants.select("seller_id", "seller_state").where(F.col("seller_state").isNotNull()).groupBy("seller_id").agg(
        F.min("seller_state").alias("seller_state")
    )
    x = order_lines.join(p, "product_id", "left").join(s, "seller_id", "left")
    return x.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("n_items"),
        F.count_distinct("seller_id").cast("double").alias("n_sellers"),
        F.sum("price").cast("double").alias("total_price"),
        F.sum("freight_value").cast("double").alias("total_freight"),
        F.sum("weight").alias("total_weight"),
        F.max("volume").alias("max_volume"),
        F.min_by("seller_state", "seller_id").alias("seller_state"),
    )


def order_features(
    order_headers: DataFrame, order_lines: DataFrame, shoppers: DataFrame, merchants: DataFrame, products: DataFrame
) -> DataFrame:
    """Outcomes plus every fact known at purchase time, one row per order."""
    states = shoppers.select("customer_id", "customer_state").where(F.col("customer_state").isNotNull()).groupBy(
        "customer_id"
    ).agg(F.min("customer_state").alias("customer_state"))
    o = order_outcomes(order_headers).join(states, "customer_id", "left")
    o = o.join(basket_features(order_lines, products, merchants), "order_id", "left")
    return o.select(
        "*",
        F.month("purchased").cast("double").alias("purchase_month"),
        F.dayofweek("purchased").cast("double").alias("purchase_dow"),
        F.hour("purchased").cast("double").alias("purchase_hour"),
        calendar_days("purchased", "estimated").cast("double").alias("promised_days"),
    )


def _split(df: DataFrame, cutoff: dt.datetime):
    c = ntz_literal(cutoff)
    return df.where(F.col("purchased") < c), df.where(F.col("purchased") >= c)


def _prepare(features: list[str], categorical: list[str]) -> list:
    stages = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep").setStringOrderType("alphabetAsc")
        for c in categorical
    ]
    stages.append(
        VectorAssembler(inputCols=features + [f"{c}_ix" for c in categorical], outputCol="features", handleInvalid="keep")
    )
    return stages


def _fill(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.fillna(-1.0, subset=cols).fillna("?", subset=STATE_COLUMNS)


def late_delivery_scores(features: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Probability that each later, labelled order misses its promised date.

    Shallow trees (depth 2) keep the boosted model close to additive, which holds up
    when the training window is short."""
    labelled = _fill(features.where(F.col("late").isNotNull()), PURCHASE_FEATURES).withColumn(
        "label", F.col("late").cast("double")
    )
    train, score = _split(labelled, cutoff)
    model = Pipeline(
        stages=_prepare(PURCHASE_FEATURES, STATE_COLUMNS)
        + [GBTClassifier(maxIter=40, maxDepth=2, stepSize=0.1, seed=SEED, maxBins=64)]
    ).fit(train)
    return model.transform(score).select("order_id", vector_to_array("probability")[1].alias("p_late"))


DELIVERY_FEATURES = PURCHASE_FEATURES + ["delay_days", "fulfillment_days", "on_time"]


def low_review_scores(features: DataFrame, reviews: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Probability that each later delivered, reviewed order gets a 1 or 2 star review,
    from facts known at delivery. ``reviews`` is ``fact_reviews``."""
    r = reviews.select("order_id", (F.col("review_score") <= 2).cast("double").alias("label"))
    x = features.where(F.col("delivered").isNotNull()).join(r, "order_id", "inner")
    x = x.withColumn("on_time", (1 - F.col("late")).cast("double"))
    x = _fill(x, DELIVERY_FEATURES)
    train, score = _split(x, cutoff)
    model = Pipeline(
        stages=_prepare(DELIVERY_FEATURES, STATE_COLUMNS)
        + [GBTClassifier(maxIter=40, maxDepth=4, stepSize=0.1, seed=SEED, maxBins=64)]
    ).fit(train)
    return model.transform(score).select("order_id", vector_to_array("probability")[1].alias("p_low"))


def delivery_days_predictions(features: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Predicted calendar days from purchase to delivery for each later delivered order,
    from facts known at purchase (absolute-error loss, so the median is the baseline)."""
    x = _fill(features.where(F.col("fulfillment_days").isNotNull()), PURCHASE_FEATURES).withColumn(
        "label", F.col("fulfillment_days").cast("double")
    )
    train, score = _split(x, cutoff)
    model = Pipeline(
        stages=_prepare(PURCHASE_FEATURES, STATE_COLUMNS)
        + [GBTRegressor(
                maxIter=60, maxDepth=4, stepSize=0.1, seed=SEED, maxBins=64, lossType="absolute", minInstancesPerNode=20
            )]
    ).fit(train)
    return model.transform(score).select("order_id", F.col("prediction").alias("predicted_days"))


SEGMENT_FEATURES = ["log_revenue", "log_orders", "on_time_rate", "review_score"]


def seller_segments(kpis: DataFrame, k: int = 4) -> DataFrame:
    """Group rollup rows into ``k`` performance segments by k-means over standardised
    log revenue, log order count, on-time rate and review score (missing scores take
    the neutral value 3). Segments are numbered by mean revenue, 0 the highest."""
    x = kpis.select(
        "*",
        F.log1p(F.coalesce(F.col("total_revenue").cast("double"), F.lit(0.0))).alias("log_revenue"),
        F.log1p(F.col("order_count").cast("double")).alias("log_orders"),
        F.coalesce("avg_review_score", F.lit(3.0)).alias("review_score"),
    ).fillna(0.0, subset=["on_time_rate"])
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster"),
        ]
    ).fit(x)
    scored = model.transform(x)
    # One row per cluster (k rows), so the unpartitioned ranking window stays tiny.
    means = scored.groupBy("cluster").agg(F.avg("log_revenue").alias("_rev"))
    ranked = means.select("cluster", F.row_number().over(Window.orderBy(F.col("_rev").desc(), "cluster")).alias("segment"))
    return scored.join(ranked, "cluster").select(
        "seller_id",
        "seller_state",
        "seller_city",
        (F.col("segment") - 1).cast("int").alias("segment"),
        "order_count",
        "total_revenue",
        "on_time_rate",
        "avg_review_score",
    )
