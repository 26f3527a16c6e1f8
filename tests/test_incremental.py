"""Incremental refresh on the hand-made marketplace: merging batches gives the full
rollup, and replaying a merge (as after a failure before its ledger entry) adds
nothing twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from mercato.operators import kpis as K
from mercato.operators import star
from mercato.plans import incremental as INC
from tests import golden

BATCHED = ["order_headers", "order_lines", "order_payments", "order_reviews"]


def _split(raw):
    early_orders = ["o1", "o2", "o5", "o9"]
    early = {n: raw[n].where(F.col("order_id").isin(early_orders)) for n in BATCHED}
    late = {n: raw[n].where(~F.col("order_id").isin(early_orders)) for n in BATCHED}
    return early, late


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_merges_equal_full_build_and_replays_are_harmless(spark, tmp_path):
    raw = golden.raw_tables(spark)
    full = star.build_star(raw)
    expected = _rows(K.seller_kpis(full["fact_order_items"], full["dim_seller"], full["fact_reviews"]))
    root = str(tmp_path / "refresh")
    INC.write_dimensions(root, raw["merchants"], raw["products"], raw["category_names"], raw["shoppers"])
    early, late = _split(raw)
    assert INC.merge_batch(spark, root, early, 0)
    assert INC.merge_batch(spark, root, late, 1)
    assert _rows(INC.read_seller_kpis(spark, root)) == expected
    # A repeated merge of a recorded batch is skipped.
    assert not INC.merge_batch(spark, root, late, 1)
    # A merge replayed after a failure that lost its ledger entry gives the same tables.
    ledger = spark.read.parquet(f"{root}/ledger").where("batch_id <> 1")
    ledger.write.mode("overwrite").parquet(f"{root}/ledger-kept")
    spark.read.parquet(f"{root}/ledger-kept").write.mode("overwrite").parquet(f"{root}/ledger")
    assert INC.merge_batch(spark, root, late, 1)
    assert _rows(INC.read_seller_kpis(spark, root)) == expected
