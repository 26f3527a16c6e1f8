"""Weeks in which a seller's sales leave their usual range."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import ratio


def seller_sales_alarms(order_headers: DataFrame, order_lines: DataFrame, weeks: int = 8, deviations: int = 3) -> DataFrame:
    """Surges and drops of a seller's weekly orders against the ``weeks`` weeks before.

    Weeks start on Monday and count from the seller's first sale, those without an order
    included, up to the last week that is over at the latest purchase. A week is reported if its
    orders differ from the mean of the weeks before by more than ``deviations`` standard
    deviations. The deviation is that of those weeks, and at least what chance alone gives an
    average of that size (its root) or one order, so that small sellers raise no alarm for
    single orders. An order counts once per seller, in the week of its first purchase time.
    """
    bought = order_headers.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("bought"))
    week = F.to_date(F.date_trunc("week", "bought"))
    sold = order_lines.where("seller_id IS NOT NULL").select("order_id", "seller_id").distinct().join(bought, "order_id")
    counts = sold.groupBy("seller_id", week.alias("week")).agg(F.count(F.lit(1)).alias("orders"))

    last = order_headers.agg(F.date_sub(F.to_date(F.date_trunc("week", F.max("order_purchase_timestamp"))), 7)).scalar()
    firsts = counts.groupBy("seller_id").agg(F.min("week").alias("first")).withColumn("last", last).where("first <= last")
    every = firsts.select("seller_id", F.explode(F.expr("sequence(first, last, INTERVAL 7 DAY)")).alias("week"))
    dense = every.join(counts, ["seller_id", "week"], "left").fillna(0, ["orders"])

    before = Window.partitionBy("seller_id").orderBy("week").rowsBetween(-weeks, -1)
    sums = dense.select(
        "*",
        F.count("orders").over(before).alias("n"),
        F.sum("orders").over(before).alias("total"),
        F.sum(F.col("orders") * F.col("orders")).over(before).alias("squares"),
    ).where(F.col("n") == weeks)
    # In whole numbers: the variance times the square of the number of weeks.
    spread = F.greatest(F.expr("n * squares - total * total"), F.expr("n * total"), F.expr("n * n"))
    return sums.where(F.expr("(n * orders - total) * (n * orders - total)") > deviations**2 * spread).select(
        "seller_id",
        "week",
        F.when(F.expr("n * orders > total"), "surge").otherwise("drop").alias("kind"),
        "orders",
        ratio("total", "n").alias("usual_orders"),
    )
