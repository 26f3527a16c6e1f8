"""Prediction jobs judged on held-out (later) orders, and the seller segmentation."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from mercato.functions.columns import ntz_literal
from mercato.plans import model_jobs as MJ
from mercato.plans.inputs import Marketplace

FOLDERS = ["sf0.01", "odd"]


def _root(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def _labels(spark, root):
    m = Marketplace(spark, root)
    return MJ._features(m), m


def _auc(df, score_col):
    return BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol="label").evaluate(df)


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_delivery_model(spark, folder):
    feats, _ = _labels(spark, _root(folder))
    labelled = feats.where(F.col("late").isNotNull()).select("order_id", F.col("late").cast("double").alias("label"), "purchased")
    later = labelled.where(F.col("purchased") >= ntz_literal(MJ.TRAINING_CUTOFF))
    scores = MJ.late_delivery_model(spark, _root(folder))
    assert scores.count() == scores.select("order_id").distinct().count() == later.count()
    assert scores.where((F.col("p_late") < 0) | (F.col("p_late") > 1)).count() == 0
    assert _auc(scores.join(later, "order_id"), "p_late") >= 0.65


@pytest.mark.parametrize("folder", FOLDERS)
def test_low_review_model(spark, folder):
    _, m = _labels(spark, _root(folder))
    labels = m.fact_reviews.select("order_id", (F.col("review_score") <= 2).cast("double").alias("label"))
    scores = MJ.low_review_risk_model(spark, _root(folder))
    assert scores.count() == scores.select("order_id").distinct().count()
    assert _auc(scores.join(labels, "order_id"), "p_low") >= 0.65


@pytest.mark.parametrize("folder", FOLDERS)
def test_delivery_days_model_beats_median(spark, folder):
    feats, _ = _labels(spark, _root(folder))
    known = feats.where(F.col("fulfillment_days").isNotNull())
    cutoff = ntz_literal(MJ.TRAINING_CUTOFF)
    median = known.where(F.col("purchased") < cutoff).approxQuantile("fulfillment_days", [0.5], 0)[0]
    preds = MJ.delivery_days_model(spark, _root(folder)).join(known.select("order_id", "fulfillment_days"), "order_id")
    assert preds.count() == known.where(F.col("purchased") >= cutoff).count()
    r = preds.agg(
        F.avg(F.abs(F.col("predicted_days") - F.col("fulfillment_days"))).alias("mae"),
        F.avg(F.abs(F.lit(median) - F.col("fulfillment_days"))).alias("base"),
    ).first()
    assert r["mae"] <= 0.9 * r["base"]


def test_seller_segments_cover_rollup(spark):
    root = _root("sf0.01")
    seg = MJ.seller_segments(spark, root)
    kpis = Marketplace(spark, root).seller_kpis
    assert seg.count() == kpis.count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} == {0, 1, 2, 3}
    top = seg.groupBy("segment").agg(F.avg(F.col("total_revenue").cast("double")).alias("r")).orderBy("segment").collect()
    assert top[0]["r"] == max(t["r"] for t in top)
