"""Reports from the tables that a pipeline run staged, without going back to raw exports.

``staged`` is the folder of those tables, ``<out>/staged`` of a run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators import kpis as K
from mercato.operators import reports as R
from mercato.sources.staging import read_table


def top_sellers(spark: SparkSession, staged: str, limit: int = 10, sort_by: str = "total_revenue") -> DataFrame:
    return R.top_sellers(read_table(spark, staged, "seller_kpis"), limit, sort_by)


def seller_detail(spark: SparkSession, staged: str, seller: str) -> DataFrame:
    return R.seller_detail(read_table(spark, staged, "seller_kpis"), seller)


def headline(spark: SparkSession, staged: str) -> DataFrame:
    return K.headline_kpis(*(read_table(spark, staged, n) for n in ("seller_kpis", "fact_order_items", "fact_reviews")))


def fulfillment(spark: SparkSession, staged: str, state: str | None = None) -> DataFrame:
    """Of all items, or of those that sellers of one state ship."""
    items, sellers = (read_table(spark, staged, n) for n in ("fact_order_items", "dim_seller"))
    return R.fulfillment_summary(items, sellers, state)


def revenue(spark: SparkSession, staged: str, first: str, last: str) -> DataFrame:
    """By seller, for purchases from the day ``first`` to the day ``last``."""
    return K.revenue_by_seller(read_table(spark, staged, "fact_order_items"), first, last)


PACK_SCHEMA = """report string, position int, seller_id string, seller_state string, seller_city string,
order_count bigint, total_revenue decimal(38,2), avg_item_price double, on_time_rate double, avg_delay_days double,
avg_review_score double, distinct_orders bigint"""


def report_pack(spark: SparkSession, staged: str) -> DataFrame:
    """All self-serve reports in one table, whose column ``report`` names them: the ten best
    sellers by each of four figures, the best seller in detail, and fulfillment over all
    items and by seller state. Columns that a report doesn't have are null."""
    kpis, items, sellers = (read_table(spark, staged, n) for n in ("seller_kpis", "fact_order_items", "dim_seller"))
    tops = {f"top_{by}": R.ranked_sellers(kpis, 10, by) for by in R.TOP_SORT_COLUMNS}
    best = R.ranked_sellers(kpis, 1).select("seller_id")
    scopes = R.fulfillment_by_scope(items, sellers)
    overall = F.col("seller_state").isNull()
    fulfillment_lines = scopes.select(
        F.when(overall, "fulfillment_all").otherwise("fulfillment_state").alias("report"),
        "seller_state",
        "on_time_rate",
        "avg_delay_days",
        F.when(overall, F.col("item_rows")).otherwise(F.col("distinct_orders")).alias("order_count"),
        "distinct_orders",
    )
    parts = [df.withColumn("report", F.lit(name)) for name, df in tops.items()]
    parts += [kpis.join(best, "seller_id", "left_semi").withColumn("report", F.lit("seller_detail")), fulfillment_lines]
    lines = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return lines.to(T.StructType.fromDDL(PACK_SCHEMA))


STORED_REPORTS = {f.__name__: f for f in (top_sellers, seller_detail, headline, fulfillment, revenue, report_pack)}
