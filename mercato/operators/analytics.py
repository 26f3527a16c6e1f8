"""Analytic reports over the star tables and raw exports.

Where a report groups item rows by a seller attribute, the items are first reduced per
(seller_id, order_id) and only then joined to the seller dimension, so a hot seller's
lines are summed where they are read instead of being shuffled to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import calendar_days, indicator, month_start, normalized_status, ntz_literal, ratio

MONEY = "decimal(38,2)"


def _count():
    return F.count(F.lit(1))


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """Distinct rows of ``df``, hash-partitioned by ``key``.

    The rows move once, by ``key``; deduplication and a following join or grouping on
    ``key`` then need no further exchange. Meant for keys that hold only a few rows
    each (order and customer ids), where splitting a hot key is never needed.
    """
    return df.repartition(key).dropDuplicates()


def item_measures_by(items: DataFrame, keys: list) -> DataFrame:
    """Item rows reduced per ``keys``: rows, on-time rows, revenue and delay sums."""
    return items.groupBy(*keys).agg(
        _count().alias("n_rows"),
        F.sum(indicator("delivered_on_time")).cast("long").alias("n_on_time"),
        F.sum("item_total").alias("revenue"),
        F.sum("delivery_delay_days").cast("long").alias("sum_delay"),
        F.count("delivery_delay_days").alias("n_delay"),
    )


def category_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, item rows, distinct orders and freight share per English category.

    ``products`` is ``dim_product``; null and unknown products drop out (inner join),
    a null category is its own group. The freight share is total freight over total
    item value, both over rows where the item total is known.
    """
    p = products.select("product_id", "category_english")
    x = items.join(p, "product_id", "inner")
    known = F.col("item_total").isNotNull()
    per_order = x.groupBy("category_english", "order_id").agg(
        F.sum("item_total").alias("rev"),
        _count().alias("rows"),
        F.sum(F.when(known, F.col("freight_value"))).alias("freight"),
    )
    g = per_order.groupBy("category_english").agg(
        F.sum("rev").alias("revenue"),
        F.sum("rows").cast("long").alias("item_rows"),
        F.count("order_id").alias("order_count"),
        F.sum("freight").alias("freight"),
    )
    return g.select(
        "category_english",
        F.col("revenue").cast(MONEY).alias("revenue"),
        "item_rows",
        "order_count",
        ratio(F.col("freight").cast("double"), F.col("revenue").cast("double")).alias("avg_freight_share"),
    )


def customer_state_of_orders(order_headers: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Distinct (order_id, customer_state) through the per-order customer key."""
    o = distinct_by_key(order_headers.select("order_id", "customer_id"), "customer_id")
    c = distinct_by_key(shoppers.select("customer_id", "customer_state"), "customer_id")
    return o.join(c, "customer_id", "inner").select("order_id", "customer_state")


def seller_customer_state_flows(
    items: DataFrame, merchants: DataFrame, order_headers: DataFrame, shoppers: DataFrame
) -> DataFrame:
    """Items, revenue and punctuality from each seller state to each customer state."""
    x = items.where(F.col("seller_id").isNotNull()).join(
        customer_state_of_orders(order_headers, shoppers), "order_id", "inner"
    )
    per_seller = item_measures_by(x, ["seller_id", "customer_state"])
    j = per_seller.join(merchants.select("seller_id", "seller_state"), "seller_id", "inner")
    g = j.groupBy("seller_state", "customer_state").agg(
        F.sum("n_rows").cast("long").alias("item_rows"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("n_on_time").alias("n_on_time"),
        F.sum("sum_delay").alias("sum_delay"),
        F.sum("n_delay").alias("n_delay"),
    )
    return g.select(
        "seller_state",
        "customer_state",
        "item_rows",
        "revenue",
        ratio("n_on_time", "item_rows").alias("on_time_rate"),
        ratio("sum_delay", "n_delay").alias("avg_delay_days"),
    )


def daily_order_calendar(calendar: DataFrame, order_headers: DataFrame, items: DataFrame) -> DataFrame:
    """Every calendar day with its distinct orders, item rows and revenue (zeros on
    days without orders). ``calendar`` is ``dim_date``."""
    orders = (
        order_headers.select(F.to_date("order_purchase_timestamp").alias("date_key"), "order_id")
        .groupBy("date_key")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    lines = items.groupBy(F.col("purchase_date").alias("date_key")).agg(
        _count().alias("item_rows"), F.sum("item_total").alias("revenue")
    )
    return (
        calendar.select("date_key", "day_of_week")
        .join(orders, "date_key", "left")
        .join(lines, "date_key", "left")
        .select(
            "date_key",
            "day_of_week",
            F.coalesce("orders", F.lit(0).cast("long")).alias("orders"),
            F.coalesce("item_rows", F.lit(0).cast("long")).alias("item_rows"),
            F.coalesce(F.col("revenue").cast(MONEY), F.lit(0).cast(MONEY)).alias("revenue"),
        )
    )


def seller_state_summary(items: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per seller state: active sellers, item rows, revenue, on-time rate and
    distinct orders (repeated seller rows repeat items)."""
    per = item_measures_by(items.where(F.col("seller_id").isNotNull()), ["seller_id", "order_id"])
    j = per.join(merchants.select("seller_id", "seller_state"), "seller_id", "inner")
    g = j.groupBy("seller_state").agg(
        F.count_distinct("seller_id").alias("active_sellers"),
        F.sum("n_rows").cast("long").alias("item_rows"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("n_on_time").alias("n_on_time"),
        F.count_distinct("order_id").alias("order_count"),
    )
    return g.select(
        "seller_state",
        "active_sellers",
        "item_rows",
        "revenue",
        ratio("n_on_time", "item_rows").alias("on_time_rate"),
        "order_count",
    )


def customer_repeat_purchases(order_headers: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per person (``customer_unique_id``): orders, first and last purchase, repeat flag."""
    o = distinct_by_key(order_headers.select("order_id", "customer_id", "order_purchase_timestamp"), "customer_id")
    c = distinct_by_key(shoppers.select("customer_id", "customer_unique_id"), "customer_id")
    j = o.join(c, "customer_id", "inner")
    per_order = j.groupBy("customer_unique_id", "order_id").agg(
        F.min("order_purchase_timestamp").alias("first"), F.max("order_purchase_timestamp").alias("last")
    )
    g = per_order.groupBy("customer_unique_id").agg(
        _count().alias("orders"), F.min("first").alias("first_purchase"), F.max("last").alias("last_purchase")
    )
    return g.withColumn("is_repeat", F.col("orders") >= 2)


def payment_mismatch_orders(order_lines: DataFrame, order_payments: DataFrame, tolerance: str = "1.00") -> DataFrame:
    """Orders whose distinct payments and distinct lines differ by more than
    ``tolerance``, or that have only one side. A null price or freight counts 0.

    Each side is deduplicated and summed per order after moving once by ``order_id``;
    the two per-order tables are then co-partitioned, so the full outer join between
    them adds no exchange.
    """
    zero = F.lit(0).cast("decimal(10,2)")
    lines = (
        distinct_by_key(order_lines, "order_id")
        .groupBy("order_id")
        .agg(F.sum(F.coalesce(F.col("price"), zero) + F.coalesce(F.col("freight_value"), zero)).alias("items_value"))
    )
    pays = distinct_by_key(order_payments, "order_id").groupBy("order_id").agg(F.sum("payment_value").alias("paid_value"))
    j = lines.join(pays, "order_id", "full")
    items_value = F.col("items_value").cast(MONEY)
    paid_value = F.col("paid_value").cast(MONEY)
    out = j.select(
        "order_id",
        items_value.alias("items_value"),
        paid_value.alias("paid_value"),
        (paid_value - items_value).cast(MONEY).alias("difference"),
    )
    tol = F.lit(tolerance).cast("decimal(10,2)")
    return out.where(
        F.col("items_value").isNull() | F.col("paid_value").isNull() | (F.abs(F.col("difference")) > tol)
    )


def on_time_trend_by_month(items: DataFrame) -> DataFrame:
    """Per purchase month: item rows, delivered rows, on-time rate and mean delay."""
    g = items.groupBy(month_start("purchase_date").alias("month")).agg(
        _count().alias("item_rows"),
        F.count("delivered_on_time").alias("delivered_rows"),
        F.sum(indicator("delivered_on_time")).alias("n_on_time"),
        F.avg("delivery_delay_days").alias("avg_delay_days"),
    )
    return g.select(
        "month", "item_rows", "delivered_rows", ratio("n_on_time", "item_rows").alias("on_time_rate"), "avg_delay_days"
    )


def delivery_delay_histogram(orders: DataFrame) -> DataFrame:
    """Orders per delivery delay in days over distinct (order, delay) pairs.
    ``orders`` is ``fact_orders``."""
    pairs = orders.select("order_id", F.col("delivery_delay_days").alias("delay_days")).where(
        F.col("delay_days").isNotNull()
    ).distinct()
    return pairs.groupBy("delay_days").agg(_count().alias("orders"))


def seller_review_distribution(order_lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller and review score: distinct reviewed orders. ``reviews`` is
    ``fact_reviews``; lines whose order has no header still count."""
    pairs = distinct_by_key(order_lines.where(F.col("seller_id").isNotNull()).select("seller_id", "order_id"), "order_id")
    j = pairs.join(reviews.select("order_id", "review_score"), "order_id", "inner")
    return j.groupBy("seller_id", "review_score").agg(F.count_distinct("order_id").alias("orders"))


def order_status_counts(order_headers: DataFrame) -> DataFrame:
    """Header rows and distinct orders per normalised status."""
    return order_headers.groupBy(normalized_status("order_status").alias("status")).agg(
        _count().alias("header_rows"), F.count_distinct("order_id").alias("orders")
    )


def review_tie_orders(order_reviews: DataFrame) -> DataFrame:
    """Orders whose reviews at the latest date disagree on the score.

    Those orders are found from dates and scores alone; only their reviews are then
    fetched whole, to count the distinct ones.
    """
    date, score = F.col("review_creation_date"), F.col("review_score")
    dated = order_reviews.where(date.isNotNull())
    ends = dated.groupBy(F.col("order_id").alias("_order")).agg(
        F.max(F.struct(date, score)).alias("_top"), F.max(F.struct(date, (-score).alias("low"))).alias("_bottom")
    )
    tied = ends.select(
        "_order",
        F.col("_top.review_creation_date").alias("latest_date"),
        (-F.col("_bottom.low")).alias("min_score"),
        F.col("_top.review_score").alias("max_score"),
    ).where("min_score < max_score")
    found = dated.join(tied, F.col("order_id").eqNullSafe(F.col("_order")) & (date == F.col("latest_date")))
    return (
        found.drop("_order").distinct()
        .groupBy("order_id", "latest_date", "min_score", "max_score")
        .agg(_count().alias("tied_reviews"))
    )


def conflicting_order_versions(order_headers: DataFrame) -> DataFrame:
    """Orders with more than one header row: rows, distinct versions and statuses."""
    versions = order_headers.groupBy(*order_headers.columns).agg(_count().alias("_rows"))
    g = versions.groupBy("order_id").agg(
        F.sum("_rows").cast("long").alias("header_rows"),
        _count().alias("versions"),
        F.array_sort(F.collect_set("order_status")).alias("statuses"),
    )
    return g.where(F.col("header_rows") > 1)


def overdue_open_orders(order_headers: DataFrame, as_of) -> DataFrame:
    """Orders never delivered, never cancelled or unavailable, whose latest promised
    date lies before ``as_of``; with the calendar days overdue."""
    as_of_dt = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    as_of_ts = ntz_literal(as_of_dt)
    status = normalized_status("order_status")
    g = order_headers.groupBy("order_id").agg(
        F.count("order_delivered_customer_date").alias("n_delivered"),
        F.sum(F.when(status.isin("canceled", "unavailable"), 1).otherwise(0)).alias("n_closed"),
        F.max("order_estimated_delivery_date").alias("estimated"),
    )
    q = g.where((F.col("n_delivered") == 0) & (F.col("n_closed") == 0) & (F.col("estimated") < as_of_ts))
    return q.select("order_id", "estimated", calendar_days(F.col("estimated"), as_of_ts).alias("days_overdue"))


def seller_rank_in_state(kpis: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` highest-revenue rollup rows of each seller state (equal revenues
    share a rank). The rank filter lets Spark keep only candidate rows per task
    before the shuffle by state."""
    w = Window.partitionBy("seller_state").orderBy(F.col("total_revenue").desc_nulls_last())
    return (
        kpis.select("seller_id", "seller_state", "seller_city", "total_revenue")
        .withColumn("state_rank", F.rank().over(w))
        .where(F.col("state_rank") <= top)
    )


def seller_shipping_sla(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Per seller: lines handed to the carrier and how many after the shipping limit."""
    lines = distinct_by_key(order_lines.where(F.col("seller_id").isNotNull()), "order_id")
    carrier = distinct_by_key(
        order_headers.select("order_id", "order_delivered_carrier_date").where(
            F.col("order_delivered_carrier_date").isNotNull()
        ),
        "order_id",
    )
    j = lines.join(carrier, "order_id", "inner")
    late = F.when(F.col("order_delivered_carrier_date") > F.col("shipping_limit_date"), 1).otherwise(0)
    g = j.groupBy("seller_id").agg(_count().alias("handed_lines"), F.sum(late).cast("long").alias("late_handovers"))
    return g.withColumn("late_share", ratio("late_handovers", "handed_lines"))


def seller_cohort_activity(items: DataFrame) -> DataFrame:
    """Active sellers per first-sale month and months since it."""
    active = (
        items.where(F.col("seller_id").isNotNull() & F.col("purchase_date").isNotNull())
        .select("seller_id", month_start("purchase_date").alias("month"))
        .distinct()
    )
    cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("seller_id")))
    since = (
        (F.year("month") - F.year("cohort_month")) * 12 + (F.month("month") - F.month("cohort_month"))
    ).cast("int")
    return cohort.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count_distinct("seller_id").alias("active_sellers")
    )


def seller_delivery_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per seller and English category: item rows, late rows (delivered after the
    promise or without one), on-time rate (undelivered counts as late) and mean delay.

    ``products`` is ``dim_product``; items with a null seller or an unknown product drop
    out, a null category is its own group. Items are reduced per (seller, product)
    before the product join, so a hot product meets the dimension as one row per seller.
    """
    late = F.when(F.col("delivered_on_time") == F.lit(False), 1).otherwise(0)
    per_product = items.where(F.col("seller_id").isNotNull()).groupBy("seller_id", "product_id").agg(
        _count().alias("n_rows"),
        F.sum(indicator("delivered_on_time")).cast("long").alias("n_on_time"),
        F.sum(late).cast("long").alias("n_late"),
        F.sum("delivery_delay_days").cast("long").alias("sum_delay"),
        F.count("delivery_delay_days").alias("n_delay"),
    )
    j = per_product.join(products.select("product_id", "category_english"), "product_id", "inner")
    g = j.groupBy("seller_id", "category_english").agg(
        F.sum("n_rows").cast("long").alias("item_rows"),
        F.sum("n_late").cast("long").alias("late_rows"),
        F.sum("n_on_time").alias("n_on_time"),
        F.sum("sum_delay").alias("sum_delay"),
        F.sum("n_delay").alias("n_delay"),
    )
    return g.select(
        "seller_id",
        "category_english",
        "item_rows",
        "late_rows",
        ratio("n_on_time", "item_rows").alias("on_time_rate"),
        ratio("sum_delay", "n_delay").alias("avg_delay_days"),
    )
