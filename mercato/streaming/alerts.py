"""Alerts for orders that are not delivered by their promised date.

A timer per order fires when the stream's clock passes the promised date, so an alert
needs no further message about that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from mercato.functions.columns import event_time, normalized_status, wall_micros
from mercato.streaming.jobs import run_stream
from mercato.streaming.upsert import BATCH, Pick, create_keyed_table, read_keyed_table, upsert_and_compact

# What is known of an order: ``passed`` is the latest promised date that the clock has passed.
KNOWN = (
    "order_id string, promised_at timestamp_ntz, delivered_at timestamp_ntz, cancelled boolean, "
    "passed timestamp_ntz, sent_at timestamp_ntz"
)
NO_ALERT_STATUSES = ("canceled", "unavailable")


def known_of_orders(rows: DataFrame) -> DataFrame:
    """One row per order from any number of them; repeats and their sequence change nothing."""
    return rows.groupBy("order_id").agg(
        F.max("promised_at").alias("promised_at"),
        F.min("delivered_at").alias("delivered_at"),
        F.bool_or("cancelled").alias("cancelled"),
        F.max("passed").alias("passed"),
        F.max("sent_at").alias("sent_at"),
        *[F.max(c).alias(c) for c in rows.columns if c == BATCH],
    )


def _overdue() -> Column:
    """Orders whose latest promised date has passed without a delivery."""
    late = F.col("delivered_at").isNull() | (F.col("delivered_at") > F.col("promised_at"))
    return (F.col("passed") >= F.col("promised_at")) & late & ~F.col("cancelled")


def remembered_orders(keep_days: int) -> Pick:
    """:func:`known_of_orders` without orders that were silent for ``keep_days`` and have no alert."""

    def pick(rows: DataFrame) -> DataFrame:
        since = F.col("latest") - F.make_dt_interval(F.lit(keep_days))
        recent = F.greatest("sent_at", "promised_at") >= since
        orders = known_of_orders(rows).crossJoin(F.broadcast(rows.agg(F.max("sent_at").alias("latest"))))
        return orders.where(F.coalesce(recent, F.lit(True)) | F.coalesce(_overdue(), F.lit(False))).drop("latest")

    return pick


def overdue_alerts(
    messages: DataFrame, out: str, checkpoint: str, lateness: str = "1 hour", keep_days: int = 1095, once: bool = True
) -> StreamingQuery:
    """Raise an alert for each order that is undelivered at its promised date, and close it
    on delivery.

    ``messages`` is a stream of (order_id, sent_at, order_status, promised_at, delivered_at);
    a message may leave anything but the id and ``sent_at`` null. An order's promise is its
    latest one, its delivery the earliest. Cancelled and unavailable orders raise no alert,
    and one raised before is withdrawn. Repeated messages change nothing. An order without
    an alert is forgotten ``keep_days`` after its last message. What is known of the orders
    is kept in the keyed table ``out``; the state store holds only promises yet to pass.
    """
    promised, nothing = F.col("promised_at"), F.lit(None).cast("timestamp_ntz")
    sent = messages.select(
        "order_id",
        "promised_at",
        "delivered_at",
        F.coalesce(normalized_status("order_status").isin(*NO_ALERT_STATUSES), F.lit(False)).alias("cancelled"),
        F.when(promised < F.col("sent_at"), promised).alias("passed"),
        "sent_at",
        event_time("sent_at").alias("at"),
    ).withWatermark("at", lateness)
    # The timer: a session from the message to just after the promised date. It ends, and
    # its row comes out, when the clock passes that date; a later promise prolongs it.
    seconds = ((wall_micros("promised_at") - wall_micros("sent_at") + 1) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    timers = sent.where(promised >= F.col("sent_at")).groupBy("order_id", F.session_window("at", F.make_interval(secs=seconds)))
    passed = timers.agg(F.max("promised_at").alias("passed")).select(
        "order_id", nothing.alias("promised_at"), nothing.alias("delivered_at"), F.lit(False).alias("cancelled"), "passed", nothing.alias("sent_at")
    )
    create_keyed_table(messages.sparkSession, out, StructType.fromDDL(KNOWN))
    pick = remembered_orders(keep_days)
    writer = sent.drop("at").unionByName(passed).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return run_stream(writer.foreachBatch(lambda batch, batch_id: upsert_and_compact(known_of_orders(batch), out, batch_id, pick)), once)


def read_overdue_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts that stand, closed ones with their delivery."""
    orders = read_keyed_table(spark, out, StructType.fromDDL(KNOWN), known_of_orders)
    return orders.where(_overdue()).select("order_id", "promised_at", F.col("delivered_at").alias("resolved_at"))
