"""Periods in which sellers are active, kept from the stream of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from mercato.functions.columns import wall_micros
from mercato.streaming.jobs import run_stream
from mercato.streaming.upsert import BATCH, create_keyed_table, read_keyed_table, upsert_batch

SALES = "seller_id string, order_id string, sold_at timestamp_ntz"


def stream_seller_sales(orders: DataFrame, sellers_of_orders: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Store which seller sold at which time, as orders arrive.

    ``orders`` is a stream of (order_id, order_purchase_timestamp); ``sellers_of_orders`` has
    the distinct (order_id, seller_id) of the order lines. Each batch adds its own sales to
    the keyed table ``out``; a repeated order or batch adds nothing new.
    """
    sales = orders.select("order_id", F.col("order_purchase_timestamp").alias("sold_at")).join(
        sellers_of_orders.where("seller_id IS NOT NULL"), "order_id"
    )
    create_keyed_table(sales.sparkSession, out, StructType.fromDDL(SALES))
    writer = sales.select("seller_id", "order_id", "sold_at").writeStream.option("checkpointLocation", checkpoint)
    return run_stream(writer.foreachBatch(lambda batch, batch_id: upsert_batch(batch.distinct(), out, batch_id)), once)


def active_periods(sales: DataFrame, quiet_days: int = 30) -> DataFrame:
    """The longest runs of a seller's sales with less than ``quiet_days`` between them.

    ``sales`` has seller_id, order_id and sold_at. Sales of one day always belong together,
    so periods are found among a seller's days: few rows, also for the largest seller.
    """
    sales = sales.withColumn("day", F.to_date("sold_at"))
    days = sales.groupBy("seller_id", "day").agg(F.min("sold_at").alias("first"), F.max("sold_at").alias("last"))
    in_order = Window.partitionBy("seller_id").orderBy("day")
    gap = wall_micros("first") - F.lag(wall_micros("last")).over(in_order)
    opens = F.coalesce(gap >= quiet_days * 86_400_000_000, F.lit(True))
    days = days.withColumn("opens", F.when(opens, F.col("first")))
    days = days.withColumn("first_sale", F.last("opens", ignorenulls=True).over(in_order))
    bounds = days.groupBy("seller_id", "first_sale").agg(F.max("last").alias("last_sale"))
    # An order counts once in a period, even if it is stored with two times.
    counted = sales.join(days.select("seller_id", "day", "first_sale"), ["seller_id", "day"]).select("seller_id", "first_sale", "order_id")
    orders = counted.distinct().groupBy("seller_id", "first_sale").agg(F.count("*").alias("order_count"))
    return bounds.join(orders, ["seller_id", "first_sale"]).select("seller_id", "first_sale", "last_sale", "order_count")


def read_active_periods(spark: SparkSession, out: str) -> DataFrame:
    """The periods as of the sales stored so far."""
    return active_periods(read_keyed_table(spark, out, StructType.fromDDL(SALES), lambda rows: rows.drop(BATCH).distinct()))
