"""Seller rollup and report jobs over one folder of raw exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import kpis as K
from mercato.operators import reports as R
from mercato.operators import trends
from mercato.plans.inputs import Marketplace
from mercato.plans.star_jobs import with_star

# Purchase-date range of the date-range revenue report: January 2022 plus 1 February.
RANGE_LO = dt.date(2022, 1, 1)
RANGE_HI = dt.date(2022, 2, 1)


DATE_RANGE_REVENUE_SQL = with_star(f"""
SELECT seller_id, CAST(SUM(item_total) AS DECIMAL(38,2)) AS revenue, COUNT(*) AS n
FROM fact_order_items
WHERE purchase_date BETWEEN DATE '{RANGE_LO}' AND DATE '{RANGE_HI}'
GROUP BY seller_id
""")

MONTHLY_SELLER_REVENUE_SQL = with_star("""
SELECT seller_id, CAST(date_trunc('month', purchase_date) AS DATE) AS month,
       CAST(SUM(item_total) AS DECIMAL(38,2)) AS revenue, COUNT(*) AS item_rows,
       COUNT(DISTINCT order_id) AS order_count
FROM fact_order_items GROUP BY 1, 2
""")


def seller_kpis_table(spark: SparkSession, root: str) -> DataFrame:
    return Marketplace(spark, root).seller_kpis


def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    m = Marketplace(spark, root)
    return K.headline_from_facts(m.fact_order_items, m.dim_seller, m.fact_reviews)


def top_sellers_by_revenue(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    return R.top_sellers(Marketplace(spark, root).seller_kpis, limit, "total_revenue")


def top_sellers_by_order_count(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    return R.top_sellers(Marketplace(spark, root).seller_kpis, limit, "order_count")


def top_sellers_by_on_time_rate(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    return R.top_sellers(Marketplace(spark, root).seller_kpis, limit, "on_time_rate")


def top_sellers_by_review_score(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    return R.top_sellers(Marketplace(spark, root).seller_kpis, limit, "avg_review_score")


def top5_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The rollup job's console summary: top five by revenue without the city."""
    return top_sellers_by_revenue(spark, root, 5).drop("seller_city")


def busiest_seller(order_lines: DataFrame):
    """Seller id with the most line rows (ties: smallest id)."""
    return R.most_common_value(order_lines, "seller_id")


def seller_detail(spark: SparkSession, root: str, seller_id: str | None = None) -> DataFrame:
    """All rollup columns of one seller; by default the seller with the most lines."""
    m = Marketplace(spark, root)
    if seller_id is None:
        seller_id = busiest_seller(m.raw("order_lines"))
    return R.seller_detail(m.seller_kpis, seller_id)


def fulfillment_all(spark: SparkSession, root: str) -> DataFrame:
    return R.fulfillment_summary(Marketplace(spark, root).fact_order_items)


def fulfillment_by_state(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Fulfillment for one seller state; by default the state most sellers rows name."""
    m = Marketplace(spark, root)
    if state is None:
        state = R.most_common_value(m.raw("merchants"), "seller_state")
    return R.fulfillment_summary(m.fact_order_items, m.dim_seller, state)


def date_range_revenue(spark: SparkSession, root: str, lo=RANGE_LO, hi=RANGE_HI) -> DataFrame:
    return K.revenue_by_seller(Marketplace(spark, root).fact_order_items, lo, hi)


def seller_kpi_trends(spark: SparkSession, root: str) -> DataFrame:
    """Each seller's last 90 days at every month end."""
    m = Marketplace(spark, root)
    return trends.seller_kpi_trends(m.fact_order_items, m.fact_reviews)


def monthly_seller_revenue(spark: SparkSession, root: str) -> DataFrame:
    return K.monthly_seller_revenue(Marketplace(spark, root).fact_order_items)

