"""Dated seller addresses, and the sales made from each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def address_periods(notices: DataFrame) -> DataFrame:
    """One row per period in which a seller had one address.

    ``notices`` has the columns of ``merchant_addresses``. A notice opens a period if its zip
    prefix or state differs from those of the seller's notice before it; another spelling of
    the city does not. A period ends where the seller's next one starts.
    """
    order = Window.partitionBy("seller_id").orderBy("valid_from", "seller_zip_code_prefix", "seller_state", "seller_city")
    place = F.struct("seller_zip_code_prefix", "seller_state")
    moved = notices.dropDuplicates().withColumn("opens", ~place.eqNullSafe(F.lag(place).over(order))).where("opens")
    return moved.select(
        "seller_id",
        "valid_from",
        F.lead("valid_from").over(Window.partitionBy("seller_id").orderBy("valid_from")).alias("valid_to"),
        F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
        F.col("seller_city").alias("city"),
        F.col("seller_state").alias("state"),
    )


def credit_sales(periods: DataFrame, order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """``periods`` with the items sold in each and their revenue.

    Every line counts once per row of its order, at that row's purchase time; sales before
    a seller's first period count nowhere. Sales of one seller and second are summed before
    they meet the periods.
    """
    zero = F.lit(0).cast(MONEY)
    times = order_headers.select("order_id", F.col("order_purchase_timestamp").alias("sold_at"))
    value = F.coalesce(F.col("price") + F.col("freight_value"), zero)
    sales = order_lines.where("seller_id IS NOT NULL").join(times, "order_id").groupBy(F.col("seller_id").alias("seller"), "sold_at")
    sales = sales.agg(F.count("*").alias("items"), F.sum(value).alias("value"))
    inside = (F.col("sold_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("sold_at") < F.col("valid_to")))
    held = periods.join(sales, (F.col("seller_id") == F.col("seller")) & inside, "left").groupBy(*periods.columns)
    return held.agg(
        F.coalesce(F.sum("items"), F.lit(0)).cast("long").alias("item_rows"), F.coalesce(F.sum("value"), zero).cast(MONEY).alias("revenue")
    )
