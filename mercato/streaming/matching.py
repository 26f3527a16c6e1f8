"""Join the streams of order lines and orders, either of which may come first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from mercato.functions.columns import event_time
from mercato.operators.star import latest_per_key
from mercato.streaming.jobs import run_stream
from mercato.streaming.upsert import BATCH, create_keyed_table, read_keyed_table, upsert_batch

LINE = ["order_id", "order_item_id", "seller_id", "price", "freight_value"]
ORDER = ["order_purchase_timestamp", "order_arrived_at"]
MATCHES = (
    "order_id string, order_item_id int, seller_id string, price decimal(10,2), freight_value decimal(10,2), "
    "order_purchase_timestamp timestamp_ntz, order_arrived_at timestamp_ntz"
)


def match_lines_to_orders(
    lines: DataFrame, orders: DataFrame, out: str, checkpoint: str, wait: str = "7 days", lateness: str = "1 hour", once: bool = True
) -> StreamingQuery:
    """Match each line with its order when the later of the two arrives.

    ``lines`` are streamed order lines with their own ``arrived_at``; ``orders`` is a stream
    of (order_id, order_purchase_timestamp, arrived_at). The state store holds both for
    ``wait`` and then drops them. Matches go to the keyed table ``<out>/matched`` at once,
    lines that waited in vain to ``<out>/unmatched``. Rows may come up to ``lateness`` out of
    order. Started again with the same checkpoint, it goes on where it stopped.
    """
    left = lines.select(*LINE, event_time("arrived_at").alias("line_at")).withWatermark("line_at", lateness)
    right = orders.select(
        F.col("order_id").alias("of_order"),
        "order_purchase_timestamp",
        F.col("arrived_at").alias("order_arrived_at"),
        event_time("arrived_at").alias("order_at"),
    ).withWatermark("order_at", lateness)
    near = F.expr(f"order_at >= line_at - INTERVAL {wait} AND order_at <= line_at + INTERVAL {wait}")
    joined = left.join(right, (F.col("order_id") == F.col("of_order")) & near, "left").select(*LINE, *ORDER)
    for name in ("matched", "unmatched"):
        create_keyed_table(joined.sparkSession, f"{out}/{name}", StructType.fromDDL(MATCHES))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Two tables from one batch: kept, so that the join runs once.
        batch.persist()
        upsert_batch(batch.where("order_arrived_at IS NOT NULL"), f"{out}/matched", batch_id)
        upsert_batch(batch.where("order_arrived_at IS NULL"), f"{out}/unmatched", batch_id)
        batch.unpersist()

    return run_stream(joined.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), once)


def _read(spark: SparkSession, path: str) -> DataFrame:
    """One row per line: copies are equal, and an order's first arrival wins."""
    order = [F.col(c).asc_nulls_last() for c in ("order_arrived_at", "order_purchase_timestamp", BATCH)]
    rows = read_keyed_table(spark, path, StructType.fromDDL(MATCHES), lambda df: latest_per_key(df, ["order_id", "order_item_id"], order))
    return rows.drop(BATCH)


def read_matched_lines(spark: SparkSession, out: str) -> DataFrame:
    """Lines with their order's purchase time and first arrival."""
    return _read(spark, f"{out}/matched")


def read_unmatched_lines(spark: SparkSession, out: str) -> DataFrame:
    """Lines whose order did not come in time. A copy of a matched line may be among them."""
    return _read(spark, f"{out}/unmatched").select(*LINE)
