"""Who made late orders late: the seller, the carrier or both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import calendar_days, month_start, ratio


def late_delivery_causes(order_headers: DataFrame, order_lines: DataFrame, merchants: DataFrame) -> DataFrame:
    """Late deliveries per purchase month, seller state and cause, with their mean days late.

    A delivery is one seller's part of an order; it is late if the order arrived after its
    promised time. The carrier caused that if the seller handed over by the shipping limit,
    the seller if the hand-over was as late as the arrival or later, and otherwise both.
    Without a hand-over or limit the cause is unknown. Of several rows of an order or a
    seller's lines the latest dates count. Null sellers have no delivery, unknown ones no state.
    """
    late = (
        order_headers.groupBy("order_id")
        .agg(
            F.min("order_purchase_timestamp").alias("bought"),
            F.max("order_delivered_carrier_date").alias("handed"),
            F.max("order_delivered_customer_date").alias("arrived"),
            F.max("order_estimated_delivery_date").alias("promised"),
        )
        .where("arrived > promised")
    )
    parts = order_lines.where("seller_id IS NOT NULL").groupBy("order_id", "seller_id")
    limits = parts.agg(F.max("shipping_limit_date").alias("due"))
    cause = (
        F.when(F.expr("handed IS NULL OR due IS NULL"), "unknown")
        .when(F.expr("handed <= due"), "carrier")
        .when(F.expr("handed - due >= arrived - promised"), "seller")
        .otherwise("both")
    )
    # Counted per seller before sellers meet their state, so a large seller is a few rows there.
    per_seller = (
        late.join(limits, "order_id")
        .groupBy("seller_id", month_start(F.to_date("bought")).alias("month"), cause.alias("cause"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(calendar_days("promised", "arrived")).alias("days"))
    )
    states = merchants.groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"))
    totals = per_seller.join(states, "seller_id", "left").groupBy("month", "seller_state", "cause")
    return totals.agg(F.sum("n").alias("late_deliveries"), ratio(F.sum("days"), F.sum("n")).alias("avg_days_late"))
