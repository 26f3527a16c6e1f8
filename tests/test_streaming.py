"""Streaming jobs: final tables equal the batch results, and a stopped stream that
is started again over more files neither repeats nor skips input."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from mercato.plans import stream_jobs as ST
from mercato.plans.report_jobs import seller_kpis_table
from mercato.sources.raw import read_raw_table
from mercato.streaming import jobs as S
from mercato.streaming.upsert import compact, upsert_batch
from tests.oracle import assert_same_rows, duck_connection, rows_of_spark

CASES = {
    "stream_fact_orders": (ST.stream_fact_orders, ST.STREAM_FACT_ORDERS_SQL),
    "stream_latest_review": (ST.stream_latest_review, ST.STREAM_LATEST_REVIEW_SQL),
    "stream_daily_seller_revenue": (ST.stream_daily_seller_revenue, ST.STREAM_DAILY_SELLER_REVENUE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_batch(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, root), duck_connection(root), sql)




def test_restart_reads_every_file_once(spark, odd):
    base = tempfile.mkdtemp(prefix="stream-restart-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    reviews = read_raw_table(spark, odd, "order_reviews").withColumn("_part", F.floor(F.rand(3) * 4).cast("int"))
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")

    def land(i):
        reviews.where(F.col("_part") == i).drop("_part").write.parquet(os.path.join(landing, f"batch-{i}"))

    land(0)
    land(1)

    def src():
        return S.stream_table(spark, os.path.join(landing, "*"), "order_reviews", glob="*.parquet", max_files_per_trigger=1)

    S.stream_latest_review(src(), out, ckpt)
    land(2)
    land(3)
    # A repeated last batch, as after a stop before its commit, changes nothing.
    S.stream_latest_review(src(), out, ckpt)
    last = spark.read.parquet(f"{out}/batches").agg(F.max("_batch")).first()[0]
    again = spark.read.parquet(f"{out}/batches").where(F.col("_batch") == last).drop("_batch")
    upsert_batch(spark.createDataFrame(again.collect(), again.schema), out, last)
    kept = S.read_latest_review(spark, out)
    assert_same_rows(kept, duck_connection(odd), ST.STREAM_LATEST_REVIEW_SQL)
    # The second version is made from the first and the batches after it.
    for version in (last - 2, last, last):
        compact(spark, out, kept.schema, S.latest_review, version)
    opened = {f.split("/out/")[1].split("/")[1] for f in S.read_latest_review(spark, out).inputFiles() if "/batches/" not in f}
    assert opened == {f"up_to={last}"}
    result = S.read_latest_review(spark, out)
    assert_same_rows(result, duck_connection(odd), ST.STREAM_LATEST_REVIEW_SQL)

    orders_out, orders_ckpt = os.path.join(base, "orders"), os.path.join(base, "orders-ckpt")
    headers = read_raw_table(spark, odd, "order_headers").withColumn("_part", F.floor(F.rand(5) * 2).cast("int"))
    hl = os.path.join(base, "headers")
    headers.where("_part = 0").drop("_part").write.parquet(os.path.join(hl, "a"))

    def hsrc():
        return S.stream_table(spark, os.path.join(hl, "*"), "order_headers", glob="*.parquet")

    S.stream_fact_orders(hsrc(), orders_out, orders_ckpt)
    S.stream_fact_orders(hsrc(), orders_out, orders_ckpt)
    headers.where("_part = 1").drop("_part").write.parquet(os.path.join(hl, "b"))
    S.stream_fact_orders(hsrc(), orders_out, orders_ckpt)
    result = spark.read.parquet(orders_out)
    assert_same_rows(result, duck_connection(odd), ST.STREAM_FACT_ORDERS_SQL)


def _export_in_parts(spark, root: str, folder, parts: int) -> str:
    """The order export as a folder of files, the last of them dated ten days back."""
    path = str(folder / "order_headers.parquet")
    read_raw_table(spark, root, "order_headers").repartition(parts).write.parquet(path)
    files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    old = time.time() - 10 * 86400
    os.utime(os.path.join(path, files[-1]), (old, old))
    return str(folder)


def test_old_files_of_a_split_export_are_read(spark, odd, tmp_path):
    root = _export_in_parts(spark, odd, tmp_path / "in", 3)
    source = S.stream_table(spark, root, "order_headers", max_files_per_trigger=1)
    S.stream_fact_orders(source, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), duck_connection(odd), ST.STREAM_FACT_ORDERS_SQL)


def test_continuous_stream_can_be_read_and_stopped(spark, odd, tmp_path):
    out = str(tmp_path / "out")
    query = S.stream_latest_review(S.stream_table(spark, odd, "order_reviews"), out, str(tmp_path / "ckpt"), once=False)
    try:
        S.read_latest_review(spark, out).count()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(S.read_latest_review(spark, out), duck_connection(odd), ST.STREAM_LATEST_REVIEW_SQL)


def test_streamed_rollup_equals_the_batch_rollup(spark, odd):
    streamed, batch = ST.stream_seller_kpis(spark, odd), seller_kpis_table(spark, odd)
    def key(row):
        return str(row[:3])

    for a, b in zip(sorted(rows_of_spark(streamed), key=key), sorted(rows_of_spark(batch), key=key), strict=True):
        assert a == pytest.approx(b)
