"""Product categories that customers buy together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUPS = "categories array<string>, orders long"


def order_baskets(items: DataFrame, products: DataFrame) -> DataFrame:
    """(order_id, categories): the distinct known categories of each order."""
    known = products.where("category_english IS NOT NULL").select("product_id", "category_english")
    baskets = items.select("order_id", "product_id").join(known, "product_id").groupBy("order_id")
    return baskets.agg(F.array_sort(F.collect_set("category_english")).alias("categories"))


def categories_bought_together(baskets: DataFrame, min_orders: int = 5, min_share: float = 0.005) -> DataFrame:
    """Groups of two or more categories that many orders hold, with their lift.

    A group must be in ``min_orders`` baskets and in ``min_share`` of those with two or more
    categories. Lift compares its share of all baskets with what independent categories
    would give. The baskets are read several times; store them first.
    """
    mixed = baskets.where(F.size("categories") >= 2).select("categories")
    all_orders, n_mixed = baskets.agg(F.count("*"), F.count_if(F.size("categories") >= 2)).first()
    least = max(min_orders, min_share * n_mixed)
    if n_mixed < min_orders:
        return baskets.sparkSession.createDataFrame([], f"{GROUPS}, lift double")
    # Half an order below the bound, so that rounding cannot move it past a whole number.
    support = (-(-least // 1) - 0.5) / n_mixed
    found = FPGrowth(itemsCol="categories", minSupport=support).fit(mixed).freqItemsets
    groups = found.where(F.size("items") >= 2).select(F.array_sort("items").alias("categories"), F.col("freq").alias("orders"))
    shares = baskets.select(F.explode("categories").alias("category")).groupBy("category").agg((F.count("*") / all_orders).alias("share"))
    expected = groups.select("categories", "orders", F.explode("categories").alias("category")).join(shares, "category")
    lift = F.first("orders") / all_orders / F.product("share")
    return expected.groupBy("categories").agg(F.first("orders").alias("orders"), lift.alias("lift"))
