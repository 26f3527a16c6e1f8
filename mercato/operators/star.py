"""Star schema: four dimensions and four facts built from the raw exports.

Each builder is a plain function from DataFrames to a DataFrame; nothing runs until a
caller writes or collects. Repeated raw rows are kept wherever a table is a projection
of its source; only ``fact_reviews`` removes repeats (it keeps one review per order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import calendar_days, day_of_week_sunday0, on_time_flag


def dim_seller(merchants: DataFrame) -> DataFrame:
    """Seller dimension: the raw seller rows, uncleaned and not deduplicated."""
    return merchants.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def dim_customer(shoppers: DataFrame) -> DataFrame:
    """Customer dimension: one row per raw customer row (per-order customer key)."""
    return shoppers.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    )


def dim_product(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Product dimension with an English category name.

    Exact-text left join to the category lookup; an untranslated (or differently spelt)
    category keeps its raw text. The lookup has a fixed size of about 70 rows, so Spark
    broadcasts it by its size statistics; no hint is needed.
    """
    t = category_names.select(
        F.col("product_category_name").alias("_cat"),
        F.col("product_category_name_english").alias("_cat_en"),
    )
    return products.join(t, products["product_category_name"] == t["_cat"], "left").select(
        "product_id",
        "product_category_name",
        F.coalesce(F.col("_cat_en"), F.col("product_category_name")).alias("category_english"),
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def purchase_span(order_headers: DataFrame) -> DataFrame:
    """One row: first and last purchase date (nulls ignored)."""
    d = F.to_date("order_purchase_timestamp")
    return order_headers.agg(F.min(d).alias("lo"), F.max(d).alias("hi"))


def dim_date(order_headers: DataFrame) -> DataFrame:
    """Dense calendar from the first to the last purchase date, both included.

    A single global min/max aggregate (partial per task) feeds a ``sequence`` generator,
    so the calendar is produced without touching the orders twice. No purchases, no rows.
    """
    days = purchase_span(order_headers).where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_key")
    )
    return days.select(
        "date_key",
        F.year("date_key").alias("year"),
        F.month("date_key").alias("month"),
        F.dayofmonth("date_key").alias("day"),
        day_of_week_sunday0("date_key").alias("day_of_week"),
    )


def fact_orders(order_headers: DataFrame) -> DataFrame:
    """Order fact: one row per raw order row with the fulfillment measures.

    ``delivery_delay_days`` is the calendar-day difference of delivery and estimate
    (negative is early), ``delivered_on_time`` compares full timestamps and is false when
    there is no estimate, ``fulfillment_days`` is delivery date minus purchase date.
    A narrow projection: no shuffle.
    """
    return order_headers.select(
        "order_id",
        "customer_id",
        "order_status",
        F.to_date("order_purchase_timestamp").alias("purchase_date"),
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        calendar_days("order_estimated_delivery_date", "order_delivered_customer_date").alias(
            "delivery_delay_days"
        ),
        on_time_flag("order_delivered_customer_date", "order_estimated_delivery_date").alias(
            "delivered_on_time"
        ),
        calendar_days("order_purchase_timestamp", "order_delivered_customer_date").alias(
            "fulfillment_days"
        ),
    )


def fact_order_items(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Line-item fact: each line inner-joined to its order fact row(s) on ``order_id``.

    ``orders`` is ``fact_orders``. Lines of absent orders drop out; repeated rows on either
    side multiply. Both sides are large, so this is a shuffle join on ``order_id`` (no key
    holds more than a few dozen rows); the output stays hash-partitioned by ``order_id``,
    which later joins to per-order tables reuse.
    """
    o = orders.select("order_id", "purchase_date", "delivered_on_time", "delivery_delay_days")
    return order_lines.join(o, "order_id", "inner").select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        (F.col("price") + F.col("freight_value")).alias("item_total"),
        "purchase_date",
        "delivered_on_time",
        "delivery_delay_days",
    )


def latest_per_key(df: DataFrame, keys: list[str], order_by: list) -> DataFrame:
    """Keep the first row per ``keys`` under ``order_by`` (a list of sort columns).

    ``row_number() == 1`` lets Spark insert a per-partition group limit before the
    shuffle, so only one candidate per key and task is exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def fact_reviews(order_reviews: DataFrame) -> DataFrame:
    """Review fact: the latest review of each order.

    Latest ``review_creation_date`` wins and a null date loses to any date; a tie on date
    goes to the higher score. Exact repeats and reused review ids change nothing, and the
    job applied to its own output returns the same rows.
    """
    r = order_reviews.select("order_id", "review_score", "review_creation_date")
    return latest_per_key(
        r,
        ["order_id"],
        [F.col("review_creation_date").desc_nulls_last(), F.col("review_score").desc_nulls_last()],
    )


def fact_payments(order_payments: DataFrame) -> DataFrame:
    """Payment fact: exact total and row count per order (a null order id is one group).

    Exact repeat rows count each time, as the export holds them. Partial aggregation
    runs before the shuffle.
    """
    return order_payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.count(F.lit(1)).alias("payment_row_count"),
    )


def build_star(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All eight star tables from the raw exports, keyed by table name."""
    orders = fact_orders(raw["order_headers"])
    return {
        "dim_seller": dim_seller(raw["merchants"]),
        "dim_product": dim_product(raw["products"], raw["category_names"]),
        "dim_customer": dim_customer(raw["shoppers"]),
        "dim_date": dim_date(raw["order_headers"]),
        "fact_orders": orders,
        "fact_order_items": fact_order_items(raw["order_lines"], orders),
        "fact_reviews": fact_reviews(raw["order_reviews"]),
        "fact_payments": fact_payments(raw["order_payments"]),
    }
