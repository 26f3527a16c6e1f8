"""How many people buy, and how soon they buy again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import month_start
from mercato.operators.price_moves import order_times

# 2 ** 14 registers: at most 16 KB a day and a standard error of 0.8 percent.
SKETCH_SIZE = 14


def person_of_customers(shoppers: DataFrame) -> DataFrame:
    return shoppers.where("customer_unique_id IS NOT NULL").select("customer_id", F.col("customer_unique_id").alias("person")).dropDuplicates()


def second_purchase_curve(order_headers: DataFrame, shoppers: DataFrame) -> DataFrame:
    """The share of customers who have not bought again, by days since their first order.

    Customers with one order count as waiting up to the last purchase date of all orders and
    then leave the number at risk (the product-limit estimate). Days without a second
    purchase have no row.
    """
    buyers = order_headers.select("order_id", "customer_id").dropDuplicates().join(person_of_customers(shoppers), "customer_id")
    orders = buyers.select("order_id", "person").dropDuplicates().join(order_times(order_headers), "order_id")
    # Two rows per person at most leave each task.
    first_two = Window.partitionBy("person").orderBy("sold_at", "order_id")
    waits = orders.withColumn("place", F.row_number().over(first_two)).where("place <= 2").groupBy("person").agg(
        F.to_date(F.min("sold_at")).alias("first"), F.to_date(F.max("sold_at")).alias("second"), (F.count("*") == 2).alias("returned")
    )
    end = order_headers.agg(F.to_date(F.max("order_purchase_timestamp"))).scalar()
    days = F.datediff(F.when(F.col("returned"), F.col("second")).otherwise(end), "first").alias("days")
    counts = waits.groupBy(days).agg(F.count("*").alias("persons"), F.count_if("returned").alias("returned"))
    # One row per day of the span, so one task can go through them in order.
    later = Window.orderBy(F.desc("days"))
    at_risk = counts.withColumn("at_risk", F.sum("persons").over(later)).where("returned > 0")
    stayed = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "returned", stayed.alias("not_returned"))


def daily_buyers(order_headers: DataFrame, shoppers: DataFrame) -> DataFrame:
    """(day, buyers): a sketch of the people who bought on each purchase day.

    Sketches of a day can be merged in any number and order: a person counts once.
    """
    orders = order_headers.select("customer_id", F.to_date("order_purchase_timestamp").alias("day")).dropDuplicates()
    bought = orders.join(person_of_customers(shoppers), "customer_id", "left")
    return bought.where("day IS NOT NULL").groupBy("day").agg(F.hll_sketch_agg("person", F.lit(SKETCH_SIZE)).alias("buyers"))


def estimated_buyers(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` (first_day, last_day) with the estimated number of different buyers.

    Reads the summaries of :func:`daily_buyers` only. Whole months inside a range are taken
    from one merged sketch a month.
    """
    month = month_start("day").alias("month")
    months = summaries.groupBy(month).agg(F.hll_union_agg("buyers").alias("buyers"))
    days = summaries.groupBy("day").agg(F.hll_union_agg("buyers").alias("buyers"))
    span = F.explode(F.sequence(month_start("first_day"), month_start("last_day"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    parts = ranges.dropDuplicates().select("first_day", "last_day", span)
    whole = (F.col("month") >= F.col("first_day")) & (F.last_day("month") <= F.col("last_day"))
    from_months = parts.where(whole).join(months, "month").select("first_day", "last_day", "buyers")
    cut = parts.where(~whole).join(days.withColumn("month", month_start("day")), "month").where("day BETWEEN first_day AND last_day")
    merged = from_months.union(cut.select("first_day", "last_day", "buyers")).groupBy("first_day", "last_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("est_buyers")
    )
    found = ranges.join(merged, ["first_day", "last_day"], "left")
    return found.select("first_day", "last_day", F.coalesce("est_buyers", F.lit(0.0)).alias("est_buyers"))


def month_ranges(summaries: DataFrame) -> DataFrame:
    """All ranges of whole months between the first and the last day that has a summary."""
    span = summaries.agg(month_start(F.min("day")).alias("lo"), month_start(F.max("day")).alias("hi")).where("lo IS NOT NULL")
    step = F.expr("INTERVAL 1 MONTH")
    firsts = span.select("hi", F.explode(F.sequence("lo", "hi", step)).alias("first_day"))
    lasts = firsts.select("first_day", F.explode(F.sequence("first_day", "hi", step)).alias("last_month"))
    return lasts.select("first_day", F.last_day("last_month").alias("last_day"))
