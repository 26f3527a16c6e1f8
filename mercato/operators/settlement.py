"""Revenue at every level of detail, and what each seller receives of the payments."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import month_start
from mercato.operators.analytics import distinct_by_key
from mercato.operators.price_moves import order_times

MONEY = "decimal(38,2)"
LEVELS = ["state", "category", "month"]


def revenue_cube(items: DataFrame, merchants: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, items and distinct orders for each subset of seller state, category and month.

    ``items`` is ``fact_order_items``, ``products`` is ``dim_product``. Each order first
    counts itself once in every group that it belongs to; then all measures add up, and
    only sums per group and task are exchanged.
    """
    states = merchants.groupBy("seller_id").agg(F.min("seller_state").alias("state"))
    categories = products.select("product_id", F.col("category_english").alias("category"))
    placed = items.join(states, "seller_id", "left").join(categories, "product_id", "left")
    placed = placed.select("order_id", "state", "category", month_start("purchase_date").alias("month"), "item_total")

    def group(chosen: tuple[bool, ...]):
        flags = [F.lit(c).alias(f"by_{n}") for n, c in zip(LEVELS, chosen, strict=True)]
        return F.struct(*flags, *[F.when(F.lit(c), F.col(n)).alias(n) for n, c in zip(LEVELS, chosen, strict=True)])

    subsets = F.array(*[group(chosen) for chosen in product((True, False), repeat=len(LEVELS))])
    per_order = placed.groupBy("order_id", *LEVELS).agg(F.sum("item_total").alias("revenue"), F.count("*").alias("item_rows"))
    levels = per_order.select("order_id", "revenue", "item_rows", F.explode(subsets).alias("g"))
    once = levels.groupBy("order_id", "g").agg(F.sum("revenue").alias("revenue"), F.sum("item_rows").alias("item_rows"))
    cube = once.groupBy("g").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("item_rows").alias("item_rows"), F.count("*").alias("order_count")
    )
    return cube.select(
        "g.by_state", "g.by_category", "g.by_month",
        F.col("g.state").alias("seller_state"), F.col("g.category").alias("category_english"), "g.month",
        "revenue", "item_rows", "order_count",
    )


def seller_monthly_statement(order_lines: DataFrame, order_headers: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Every seller's orders, sales and share of the customers' payments per month.

    An order's payments are split in proportion to its sellers' sales. Shares are rounded
    down to the cent; the cents left over go one each to the largest dropped fractions (ties:
    smaller seller id, null last). Repeated lines and payments count once.
    """
    def cents(total):
        return (F.coalesce(total, F.lit(0)) * 100).cast("decimal(19,0)")

    zero = F.lit(0).cast("decimal(10,2)")
    value = F.coalesce("price", zero) + F.coalesce("freight_value", zero)
    sales = distinct_by_key(order_lines, "order_id").groupBy("order_id", "seller_id").agg(F.sum(value).alias("sales"))
    paid = distinct_by_key(order_payments, "order_id").groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    orders = sales.join(order_times(order_headers), "order_id").join(paid, "order_id", "left")

    order = Window.partitionBy("order_id")
    shares = orders.withColumns({"part": cents(F.col("sales")), "paid": cents(F.col("paid"))})
    shares = shares.withColumn("whole", F.sum("part").over(order).cast("decimal(19,0)")).withColumn("splits", F.col("whole") > 0)
    # Exact: products of two whole numbers of 19 digits fit 38 digits.
    shares = shares.withColumn("down", F.expr("CASE WHEN splits THEN (paid * part) div whole ELSE 0 END"))
    shares = shares.withColumn("dropped", F.expr("CASE WHEN splits THEN (paid * part) % whole END"))
    left_over = F.when(F.col("splits"), F.col("paid") - F.sum("down").over(order)).otherwise(0)
    first = F.row_number().over(order.orderBy(F.desc("dropped"), F.asc_nulls_last("seller_id")))
    shares = shares.withColumn("received", F.col("down") + (first <= left_over).cast("int"))
    return shares.groupBy("seller_id", month_start(F.to_date("sold_at")).alias("month")).agg(
        F.count("*").alias("order_count"),
        F.sum("sales").cast(MONEY).alias("sales"),
        (F.sum("received").cast("decimal(36,0)") / 100).cast(MONEY).alias("received"),
    )
