"""Seller performance over a moving window of days, measured at every month end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import indicator, month_start, ratio
from mercato.operators.kpis import MONEY


def seller_kpi_trends(items: DataFrame, reviews: DataFrame, days: int = 90) -> DataFrame:
    """KPIs of each seller's items bought in the ``days`` days that end with a month end.

    ``items`` is ``fact_order_items`` and ``reviews`` is ``fact_reviews``. Month ends run up
    to that of the last purchase; a seller has a row where its window holds an item.
    Undelivered items count as late, and each item votes with its order's review score.
    ``previous_on_time_rate`` is the rate at the month end before, if the seller has one.

    Items are summed per order and day, and only those sums are repeated for the few
    windows that hold the day, so a large seller is summed where its rows lie.
    """
    sold = items.where(F.col("seller_id").isNotNull())
    scored = sold.join(reviews.select("order_id", "review_score"), "order_id", "left")
    per_day = scored.groupBy("order_id", "seller_id", "purchase_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(indicator("delivered_on_time")).alias("n_on_time"),
        F.sum("item_total").alias("revenue"),
        F.sum("review_score").alias("sum_score"),
        F.count("review_score").alias("n_score"),
    )
    sums = [F.sum(c).alias(c) for c in ("n_rows", "n_on_time", "revenue", "sum_score", "n_score")]
    # A month has 28 days or more, which bounds how many month ends a window can meet.
    month_ends = F.transform(
        F.sequence(F.lit(0), F.lit(days // 28 + 1)),
        lambda months: F.last_day(F.add_months(month_start("purchase_date"), months)),
    )
    in_window = F.filter(month_ends, lambda end: F.date_diff(end, F.col("purchase_date")) < days)
    last_end = sold.agg(F.last_day(F.max("purchase_date"))).scalar()
    windows = per_day.withColumn("month_end", F.explode(in_window)).where(F.col("month_end") <= last_end)
    per_seller = (
        windows.groupBy("order_id", "seller_id", "month_end").agg(*sums)
        .groupBy("seller_id", "month_end").agg(F.count(F.lit(1)).alias("order_count"), *sums)
        .withColumn("on_time_rate", ratio("n_on_time", "n_rows"))
    )
    by_month = Window.partitionBy("seller_id").orderBy("month_end")
    month_before = F.last_day(F.add_months(month_start("month_end"), -1))
    return per_seller.select(
        "seller_id",
        "month_end",
        "order_count",
        F.col("revenue").cast(MONEY).alias("revenue"),
        "on_time_rate",
        ratio("sum_score", "n_score").alias("avg_review_score"),
        F.when(F.lag("month_end").over(by_month) == month_before, F.lag("on_time_rate").over(by_month)).alias(
            "previous_on_time_rate"
        ),
    )
