"""Prediction and segmentation jobs over one folder of raw exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import models as M
from mercato.plans.inputs import Marketplace
from mercato.session import run_folder
from mercato.sources.staging import read_table, write_table

# Orders purchased before this time train the models; later orders are scored.
TRAINING_CUTOFF = dt.datetime(2022, 10, 1)


def _features(m: Marketplace) -> DataFrame:
    """The features of all orders, stored once: fitting goes over them many times."""
    features = M.order_features(
        m.raw("order_headers"), m.raw("order_lines"), m.raw("shoppers"), m.raw("merchants"), m.raw("products")
    )
    folder = run_folder(m.spark, "order-features")
    write_table(features, folder, "features")
    return read_table(m.spark, folder, "features")


def late_delivery_model(spark: SparkSession, root: str) -> DataFrame:
    return M.late_delivery_scores(_features(Marketplace(spark, root)), TRAINING_CUTOFF)


def low_review_risk_model(spark: SparkSession, root: str) -> DataFrame:
    m = Marketplace(spark, root)
    return M.low_review_scores(_features(m), m.fact_reviews, TRAINING_CUTOFF)


def delivery_days_model(spark: SparkSession, root: str) -> DataFrame:
    return M.delivery_days_predictions(_features(Marketplace(spark, root)), TRAINING_CUTOFF)


def seller_segments(spark: SparkSession, root: str) -> DataFrame:
    return M.seller_segments(Marketplace(spark, root).seller_kpis)
