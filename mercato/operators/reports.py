"""Self-serve reports over the seller rollup and the item fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import indicator, ratio

TOP_SORT_COLUMNS = ("total_revenue", "order_count", "on_time_rate", "avg_review_score")
TOP_COLUMNS = [
    "seller_id",
    "seller_state",
    "seller_city",
    "order_count",
    "total_revenue",
    "on_time_rate",
    "avg_review_score",
]
MAX_TOP_LIMIT = 100


def ranked_sellers(kpis: DataFrame, limit: int = 10, sort_by: str = "total_revenue") -> DataFrame:
    """The ``limit`` best rollup rows by ``sort_by``, descending with nulls last, and their
    ``position`` from 1.

    Ties go to ``seller_id``, then ``seller_city``, then ``seller_state`` ascending, so the
    answer is deterministic. Sort plus limit plans as a per-task top-k followed by a
    single merge of at most ``limit`` rows per task; there is no global sort.
    """
    if sort_by not in TOP_SORT_COLUMNS:
        raise ValueError(f"sort_by must be one of {TOP_SORT_COLUMNS}, not {sort_by!r}")
    if isinstance(limit, bool) or not isinstance(limit, int) or not 0 <= limit <= MAX_TOP_LIMIT:
        raise ValueError(f"limit must be an integer from 0 to {MAX_TOP_LIMIT}, not {limit!r}")
    order = [
        F.col(sort_by).desc_nulls_last(),
        F.col("seller_id").asc_nulls_last(),
        F.col("seller_city").asc_nulls_last(),
        F.col("seller_state").asc_nulls_last(),
    ]
    return kpis.orderBy(*order).limit(limit).withColumn("position", F.row_number().over(Window.orderBy(*order)))


def top_sellers(kpis: DataFrame, limit: int = 10, sort_by: str = "total_revenue") -> DataFrame:
    """The main figures of :func:`ranked_sellers`, best first."""
    return ranked_sellers(kpis, limit, sort_by).select(*TOP_COLUMNS)


def seller_detail(kpis: DataFrame, seller_id: str) -> DataFrame:
    """Every rollup row of one seller id (exact match). Empty means not found."""
    return kpis.where(F.col("seller_id") == F.lit(seller_id))


def require_seller(kpis: DataFrame, seller_id: str) -> list:
    """Collect :func:`seller_detail`; raise ``KeyError`` when the seller is unknown."""
    rows = seller_detail(kpis, seller_id).collect()
    if not rows:
        raise KeyError(f"seller not found: {seller_id}")
    return rows


def fulfillment_summary(
    items: DataFrame, sellers: DataFrame | None = None, state: str | None = None, distinct_orders: bool = False
) -> DataFrame:
    """On-time rate, mean delay and a count, as one row.

    With no ``state`` (or an empty one) the scope is ``'all'`` and the count is of item
    rows over the whole item fact, or with ``distinct_orders`` of orders. With a state, items are inner-joined to the seller
    rows of that exact state (repeated seller rows repeat items) and the count is of
    distinct orders. A global aggregate always yields one row, so an unknown state gives
    ``(null, null, 0)``.
    """
    if not state:
        return items.agg(
            F.lit("all").alias("scope"),
            ratio(F.sum(indicator("delivered_on_time")), F.count(F.lit(1))).alias("on_time_rate"),
            F.avg("delivery_delay_days").alias("avg_delay_days"),
            (F.count_distinct("order_id") if distinct_orders else F.count(F.lit(1))).alias("order_count"),
        )
    if sellers is None:
        raise ValueError("a state filter needs the seller dimension")
    s = sellers.where(F.col("seller_state") == F.lit(state)).select("seller_id")
    x = items.join(s, "seller_id", "inner")
    return x.agg(
        F.lit(state).alias("scope"),
        ratio(F.sum(indicator("delivered_on_time")), F.count(F.lit(1))).alias("on_time_rate"),
        F.avg("delivery_delay_days").alias("avg_delay_days"),
        F.count_distinct("order_id").alias("order_count"),
    )


def fulfillment_by_scope(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Fulfillment of all items (``seller_state`` null) and of every seller state at once.

    Same rates as :func:`fulfillment_summary`, with item rows and distinct orders apart.
    Items are summed per seller and order before they meet the sellers. A state whose
    sellers sold nothing has counts of 0 and null rates.
    """
    measures = ["item_rows", "n_on_time", "sum_delay", "n_delay"]
    sums = [F.sum(c).alias(c) for c in measures]
    per_order = items.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum(indicator("delivered_on_time")).alias("n_on_time"),
        F.sum("delivery_delay_days").alias("sum_delay"),
        F.count("delivery_delay_days").alias("n_delay"),
    )
    in_state = sellers.where("seller_state <> ''").groupBy("seller_id", "seller_state").agg(F.count(F.lit(1)).alias("_times"))
    repeated = [(F.col(c) * F.col("_times")).alias(c) for c in measures]
    of_states = per_order.join(in_state, "seller_id").select("order_id", "seller_state", *repeated)
    orders = F.count(F.lit(1)).alias("distinct_orders")
    by_state = of_states.groupBy("order_id", "seller_state").agg(*sums).groupBy("seller_state").agg(orders, *sums)
    overall = per_order.groupBy("order_id").agg(*sums).agg(orders, *sums).withColumn("seller_state", F.lit(None).cast("string"))
    states = in_state.select("seller_state").distinct()
    return states.join(by_state, "seller_state", "left").unionByName(overall).select(
        "seller_state",
        ratio("n_on_time", "item_rows").alias("on_time_rate"),
        ratio("sum_delay", "n_delay").alias("avg_delay_days"),
        F.coalesce("item_rows", F.lit(0)).alias("item_rows"),
        F.coalesce("distinct_orders", F.lit(0)).alias("distinct_orders"),
    )


def most_common_value(df: DataFrame, column: str):
    """The most frequent non-null value of ``column`` (ties: the smallest), or None.

    Used to pick a default report parameter; the aggregate runs on the cluster and only
    one row reaches the driver.
    """
    row = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .orderBy(F.col("count").desc(), F.col(column).asc())
        .select(column)
        .first()
    )
    return row[0] if row else None
