"""Price moves: sales whose price differs from the product's last earlier sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.analytics import distinct_by_key


def order_times(order_headers: DataFrame) -> DataFrame:
    """(order_id, sold_at): the earliest purchase time of each order."""
    return order_headers.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("sold_at"))


def product_price_changes(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Sales whose price differs from that of the product's previous sale, by any seller.

    A sale is a distinct line with a price whose order is known. The previous sale is the
    one at the latest time strictly before it, at the highest price if there are several.
    It is searched among the product's sales of the same day, and else taken from the
    product's last earlier day, so no task gets all sales of a popular product.
    """
    lines = distinct_by_key(order_lines.where("price IS NOT NULL"), "order_id")
    sales = lines.join(order_times(order_headers), "order_id").withColumn("day", F.to_date("sold_at"))
    # The greatest of these pairs is the latest sale and, among those, the dearest.
    sale = F.struct("sold_at", "price")
    by_day = sales.groupBy("product_id", "day").agg(F.max(sale).alias("last"))
    days = Window.partitionBy("product_id").orderBy("day")
    by_day = by_day.select("product_id", "day", F.lag("last").over(days).alias("day_before"))
    # The time before, as a range would end at the sale's own time otherwise.
    same_day = F.expr(
        "max(struct(sold_at, price)) OVER (PARTITION BY product_id, day ORDER BY sold_at"
        " RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)"
    )
    found = sales.withColumn("earlier", same_day).join(by_day, ["product_id", "day"])
    found = found.withColumn("previous", F.coalesce("earlier", "day_before")).where("previous.price != price")
    return found.select(
        "product_id", "order_id", "order_item_id", "seller_id", "sold_at", "price",
        F.col("previous.price").alias("previous_price"), F.col("previous.sold_at").alias("previous_sold_at"),
    )
