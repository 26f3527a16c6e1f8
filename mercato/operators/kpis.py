"""Seller KPI rollup, headline figures and revenue-by-seller reports.

The rollup pre-aggregates item rows per (seller, order) and then per seller before it
meets the seller dimension, so the shuffle carries one row per seller and task instead
of every item row; a seller holding a third of all lines costs no single task more than
its share. Repeated seller-dimension rows are applied afterwards as a multiplicity.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import indicator, month_start, ratio, round_ratio_half_away

KPI_COLUMNS = [
    "seller_id",
    "seller_state",
    "seller_city",
    "order_count",
    "total_revenue",
    "avg_item_price",
    "on_time_rate",
    "avg_delay_days",
    "avg_review_score",
]

MONEY = "decimal(38,2)"

# Sums and counts kept per (seller, order) and per seller.
ORDER_MEASURES = [
    "n_rows",
    "n_on_time",
    "sum_total",
    "sum_price",
    "n_price",
    "sum_delay",
    "n_delay",
    "sum_score",
    "n_score",
]


def order_measure_aggs() -> list:
    """Aggregates of item rows (joined to their review score) behind every KPI."""
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(indicator("delivered_on_time")).cast("long").alias("n_on_time"),
        F.sum("item_total").alias("sum_total"),
        F.sum("price").alias("sum_price"),
        F.count("price").alias("n_price"),
        F.sum("delivery_delay_days").cast("long").alias("sum_delay"),
        F.count("delivery_delay_days").alias("n_delay"),
        F.sum("review_score").cast("long").alias("sum_score"),
        F.count("review_score").alias("n_score"),
    ]


def seller_order_measures(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per (seller_id, order_id): item rows with a known seller, summed.

    Items are left-joined to the order's review score first; both sides are keyed by
    ``order_id``, so the grouping by (seller_id, order_id) reuses the join's partitioning
    and adds no exchange.
    """
    r = reviews.select("order_id", "review_score")
    x = items.where(F.col("seller_id").isNotNull()).join(r, "order_id", "left")
    return x.groupBy("seller_id", "order_id").agg(*order_measure_aggs())


def seller_measures(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller_id: distinct orders and the sums and counts behind every KPI."""
    return measures_by_seller(seller_order_measures(items, reviews))


def seller_kpi_measures(items: DataFrame, sellers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per (seller_id, seller_state, seller_city) of the seller dimension with items:
    the KPI sums and counts."""
    return measures_for_seller_rows(seller_measures(items, reviews), sellers)


def measures_by_seller(per_order: DataFrame) -> DataFrame:
    """Per seller_id sums of :func:`seller_order_measures` rows; each row is one order."""
    return per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        *[F.sum(c).alias(c) for c in ORDER_MEASURES],
    )


def measures_for_seller_rows(per_seller: DataFrame, sellers: DataFrame) -> DataFrame:
    """Attach per-seller measures to the seller dimension's rows.

    A seller row repeated ``m`` times repeats its items ``m`` times, so sums and counts
    scale by ``m`` while means and distinct orders do not. The join meets one row per
    seller on each side, never the item rows.
    """
    m = sellers.groupBy("seller_id", "seller_state", "seller_city").agg(F.count(F.lit(1)).alias("_mult"))
    j = per_seller.join(m, "seller_id", "inner")
    mult = F.col("_mult")
    return j.select(
        "seller_id",
        "seller_state",
        "seller_city",
        F.col("order_count").cast("long").alias("order_count"),
        (F.col("sum_total") * mult).cast(MONEY).alias("sum_total"),
        (F.col("sum_price") * mult).cast(MONEY).alias("sum_price"),
        *[(F.col(c) * mult).alias(c) for c in ORDER_MEASURES if c not in ("sum_total", "sum_price")],
    )


def kpis_from_measures(measures: DataFrame) -> DataFrame:
    """Seller KPIs (doubles for the means) from :func:`seller_kpi_measures`."""
    return measures.select(
        "seller_id",
        "seller_state",
        "seller_city",
        "order_count",
        F.col("sum_total").alias("total_revenue"),
        ratio("sum_price", "n_price").alias("avg_item_price"),
        ratio("n_on_time", "n_rows").alias("on_time_rate"),
        ratio("sum_delay", "n_delay").alias("avg_delay_days"),
        ratio("sum_score", "n_score").alias("avg_review_score"),
    )


def seller_kpis(items: DataFrame, sellers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Flagship seller rollup.

    ``items`` is ``fact_order_items``, ``sellers`` is ``dim_seller`` and ``reviews`` is
    ``fact_reviews``. Items with a null or unknown seller drop out. One row per seller
    dimension row group (a seller with two city spellings has two rows):
    ``order_count`` distinct orders, ``total_revenue`` exact sum of item totals,
    ``avg_item_price`` mean non-null price, ``on_time_rate`` true rows over all rows
    (undelivered counts as late), ``avg_delay_days`` mean non-null delay and
    ``avg_review_score`` the item-weighted mean of the order's review score.
    """
    return kpis_from_measures(seller_kpi_measures(items, sellers, reviews))


def headline_kpis(kpis: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row: sellers with KPIs, on-time rate over all item rows (sellers known or not)
    and mean review score with one vote per reviewed order. ``kpis`` is the stored rollup."""
    punctual = items.agg(
        F.sum(indicator("delivered_on_time")).cast("long").alias("n_true"), F.count(F.lit(1)).alias("n_items")
    )
    return _headline(kpis.agg(F.count(F.lit(1)).alias("n_sellers")), punctual, _review_sums(reviews))


def headline_from_facts(items: DataFrame, sellers: DataFrame, reviews: DataFrame) -> DataFrame:
    """The row of :func:`headline_kpis` without a stored rollup, from one pass over the items.

    Items are summed per seller; each of those has as many rollup rows as the seller
    dimension has places for it.
    """
    per_seller = items.groupBy("seller_id").agg(
        F.sum(indicator("delivered_on_time")).cast("long").alias("n_true"), F.count(F.lit(1)).alias("n_items")
    )
    places = sellers.groupBy("seller_id").agg(
        F.count_distinct(F.struct("seller_state", "seller_city")).alias("n_sellers")
    )
    sums = per_seller.join(places, "seller_id", "left").agg(
        F.coalesce(F.sum("n_sellers"), F.lit(0)).alias("n_sellers"),
        F.sum("n_true").alias("n_true"),
        F.sum("n_items").alias("n_items"),
    )
    return _headline(sums, _review_sums(reviews))


def _review_sums(reviews: DataFrame) -> DataFrame:
    return reviews.agg(F.sum("review_score").cast("long").alias("s_score"), F.count("review_score").alias("n_score"))


def _headline(*parts: DataFrame) -> DataFrame:
    """Stack one-row aggregates and sum them, so no join is needed."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.agg(*[F.sum(c).alias(c) for c in stacked.columns]).select(
        F.col("n_sellers").cast("long").alias("sellers_with_kpis"),
        ratio("n_true", "n_items").alias("overall_on_time_rate"),
        ratio("s_score", "n_score").alias("overall_review_score"),
    )


def _date(v) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))


def revenue_by_seller(items: DataFrame, lo, hi) -> DataFrame:
    """Revenue and item rows per seller with ``lo <= purchase_date <= hi``.

    Both bounds are included (a January range ending on 1 February spans 32 days). The
    date predicate reaches the Parquet scan as a pushed filter, so a table stored in
    purchase-date order skips files and row groups outside the range. A null seller is
    one group and unknown sellers are kept.
    """
    lo_d, hi_d = _date(lo), _date(hi)
    return (
        items.where(F.col("purchase_date").between(F.lit(lo_d), F.lit(hi_d)))
        .groupBy("seller_id")
        .agg(F.sum("item_total").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("n"))
    )


def monthly_seller_revenue(items: DataFrame) -> DataFrame:
    """Revenue, item rows and distinct orders per seller and purchase month."""
    per_order = items.groupBy("seller_id", month_start("purchase_date").alias("month"), "order_id").agg(
        F.sum("item_total").alias("rev"), F.count(F.lit(1)).alias("rows")
    )
    return per_order.groupBy("seller_id", "month").agg(
        F.sum("rev").cast(MONEY).alias("revenue"),
        F.sum("rows").cast("long").alias("item_rows"),
        F.count(F.lit(1)).alias("order_count"),
    )


def typed_kpis_from_measures(measures: DataFrame) -> DataFrame:
    """Seller KPIs with every mean rounded half away from zero on its exact value:
    price to cents, on-time rate to 4 decimals, delay and review score to 2."""
    cents = (F.col("sum_price") * F.lit(100)).cast("long")
    return measures.select(
        "seller_id",
        "seller_state",
        "seller_city",
        "order_count",
        F.col("sum_total").alias("total_revenue"),
        (round_ratio_half_away(cents, "n_price", 0) / F.lit(100)).cast("decimal(38,2)").alias("avg_item_price"),
        round_ratio_half_away("n_on_time", "n_rows", 4).alias("on_time_rate"),
        round_ratio_half_away("sum_delay", "n_delay", 2).alias("avg_delay_days"),
        round_ratio_half_away("sum_score", "n_score", 2).alias("avg_review_score"),
    )
