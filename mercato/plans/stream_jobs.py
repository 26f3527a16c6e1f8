"""Streaming jobs run to completion over the exports under one folder.

Each reads its raw export as a file stream, processes everything available, stops,
and returns the table it maintains. Progress and output live in a fresh folder under
the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.plans.star_jobs import FACT_ORDERS_SQL, FACT_REVIEWS_SQL, with_star
from mercato.session import run_folder
from mercato.sources.staging import read_table, write_table
from mercato.streaming import activity
from mercato.streaming import jobs as S

# Final tables of the streams, stated over the whole exports.
STREAM_FACT_ORDERS_SQL = FACT_ORDERS_SQL
STREAM_LATEST_REVIEW_SQL = FACT_REVIEWS_SQL
STREAM_DAILY_SELLER_REVENUE_SQL = with_star("""
SELECT seller_id, purchase_date, CAST(SUM(item_total) AS DECIMAL(38,2)) AS revenue, COUNT(*) AS item_rows
FROM fact_order_items GROUP BY seller_id, purchase_date
""")
STREAM_SELLER_ACTIVE_PERIODS_SQL = """
WITH sales AS (SELECT DISTINCT l.seller_id, a.order_id, a.order_purchase_timestamp AS sold_at
               FROM order_arrivals a JOIN order_lines l USING (order_id) WHERE l.seller_id IS NOT NULL),
gaps AS (SELECT *, sold_at - LAG(sold_at) OVER (PARTITION BY seller_id ORDER BY sold_at) < INTERVAL 720 HOUR AS goes_on FROM sales),
numbered AS (SELECT *, COUNT(*) FILTER (goes_on IS NOT TRUE) OVER
               (PARTITION BY seller_id ORDER BY sold_at RANGE UNBOUNDED PRECEDING) AS period FROM gaps)
SELECT seller_id, MIN(sold_at) AS first_sale, MAX(sold_at) AS last_sale, COUNT(DISTINCT order_id) AS order_count
FROM numbered GROUP BY seller_id, period
"""


def stream_fact_orders(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "stream_fact_orders")
    S.stream_fact_orders(S.stream_table(spark, root, "order_headers"), f"{out}/table", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table")


def stream_latest_review(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "stream_latest_review")
    S.stream_latest_review(S.stream_table(spark, root, "order_reviews"), f"{out}/table", f"{out}/checkpoint")
    return S.read_latest_review(spark, f"{out}/table")


def stream_daily_seller_revenue(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "stream_daily_seller_revenue")
    lines, orders = S.stream_table(spark, root, "order_lines"), S.static_table(spark, root, "order_headers")
    S.stream_daily_seller_revenue(lines, orders, f"{out}/table", f"{out}/checkpoint")
    return S.read_daily_seller_revenue(spark, f"{out}/table")


def stream_seller_kpis(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "stream_seller_kpis")
    lines, orders = S.stream_table(spark, root, "order_lines"), S.static_table(spark, root, "order_headers")
    reviews = S.static_table(spark, root, "order_reviews")
    S.stream_seller_kpis(lines, orders, reviews, f"{out}/table", f"{out}/checkpoint")
    return S.read_stream_seller_kpis(spark, f"{out}/table", S.static_table(spark, root, "merchants"))


def stream_hourly_orders_watermark(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "stream_hourly_orders_watermark")
    S.stream_hourly_orders(S.stream_table(spark, root, "order_headers"), f"{out}/table", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table")


def stream_seller_active_periods(spark: SparkSession, root: str) -> DataFrame:
    """When sellers are active and when they go quiet, from the stream of orders."""
    out = run_folder(spark, "stream_seller_active_periods")
    pairs = S.static_table(spark, root, "order_lines").select("order_id", "seller_id").distinct()
    write_table(pairs, out, "sellers_of_orders")
    orders = S.stream_table(spark, root, "order_arrivals")
    activity.stream_seller_sales(orders, read_table(spark, out, "sellers_of_orders"), f"{out}/sales", f"{out}/checkpoint")
    return activity.read_active_periods(spark, f"{out}/sales")
