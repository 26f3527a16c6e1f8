"""Data-quality checks: row counts, duplicate keys and orphan foreign keys.

Checks return report frames rather than printing; failing the run is opt-in through
:func:`assert_checks`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_counts(tables: dict[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """One row per table: its name and row count (all rows, repeats included).

    Each count is a separate global aggregate; the small results are stacked.
    """
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(name_col), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, frames)


def duplicate_count(df: DataFrame, key: str) -> DataFrame:
    """One row: rows minus distinct non-null ``key`` values, so null keys and exact
    repeats both count as duplicates."""
    return df.agg((F.count(F.lit(1)) - F.count_distinct(key)).alias("duplicates"))


def orphan_count(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """One row: fact rows whose ``key`` is null or matches no ``dim`` row.

    A left anti join keeps fact rows without a partner (null keys never match). The
    dimension side is reduced to its distinct keys first.
    """
    keys = dim.select(key).where(F.col(key).isNotNull()).distinct()
    return fact.select(key).join(keys, key, "left_anti").agg(F.count(F.lit(1)).alias("orphans"))


def duplicate_keys(order_headers: DataFrame, merchants: DataFrame) -> DataFrame:
    """Surplus rows of the order and seller keys (key_name, duplicates)."""
    return duplicate_count(order_headers, "order_id").select(
        F.lit("order_id").alias("key_name"), "duplicates"
    ).unionByName(duplicate_count(merchants, "seller_id").select(F.lit("seller_id").alias("key_name"), "duplicates"))


def orphan_keys(items: DataFrame, sellers: DataFrame, products: DataFrame) -> DataFrame:
    """Item rows whose seller or product is null or unknown (key_name, orphans)."""
    return orphan_count(items, sellers, "seller_id").select(
        F.lit("seller_id").alias("key_name"), "orphans"
    ).unionByName(orphan_count(items, products, "product_id").select(F.lit("product_id").alias("key_name"), "orphans"))


def _checks_of(df: DataFrame, checks: list[tuple[str, object]]) -> DataFrame:
    """One aggregate over ``df`` computing every ``(check_name, expression)``, returned
    as one ``(check_name, value)`` row per check."""
    agg = df.agg(*[e.alias(f"_c{i}") for i, (_, e) in enumerate(checks)])
    pairs = [F.struct(F.lit(name).alias("check_name"), F.col(f"_c{i}").cast("long").alias("value")) for i, (name, _) in enumerate(checks)]
    return agg.select(F.explode(F.array(*pairs)).alias("c")).select("c.check_name", "c.value")


def item_key_checks(items: DataFrame, sellers: DataFrame, products: DataFrame) -> DataFrame:
    """Item rows, and item rows with a null or unknown seller or product, in one pass
    over the item fact (the dimension sides are reduced to their distinct keys)."""
    s = sellers.select("seller_id").where(F.col("seller_id").isNotNull()).distinct().withColumn("_seller_known", F.lit(1))
    p = products.select("product_id").where(F.col("product_id").isNotNull()).distinct().withColumn("_product_known", F.lit(1))
    x = items.select("seller_id", "product_id").join(s, "seller_id", "left").join(p, "product_id", "left")
    return _checks_of(
        x,
        [
            ("star_count:fact_order_items", F.count(F.lit(1))),
            ("orphan_seller_id", F.count(F.lit(1)) - F.count("_seller_known")),
            ("orphan_product_id", F.count(F.lit(1)) - F.count("_product_known")),
        ],
    )


def _implied_counts() -> dict[str, tuple[str, Column]]:
    """Star tables whose size follows from one export, which then needs no second scan."""
    day = F.to_date("order_purchase_timestamp")
    rows, orders = F.count(F.lit(1)), F.count_distinct(F.struct("order_id"))
    return {
        "dim_seller": ("merchants", rows),
        "dim_customer": ("shoppers", rows),
        "dim_date": ("order_headers", F.coalesce(F.date_diff(F.max(day), F.min(day)) + 1, F.lit(0))),
        "fact_orders": ("order_headers", rows),
        "fact_reviews": ("order_reviews", orders),
        "fact_payments": ("order_payments", orders),
    }


def quality_report(raw: dict[str, DataFrame], star: dict[str, DataFrame], raw_names, star_names) -> DataFrame:
    """Every build check as ``(check_name, value)``: raw counts, duplicate keys, star
    counts and orphan keys. Checks over the same table share one aggregate, so besides the
    joins of items and of products each table is scanned once."""
    unique_keys = {"order_headers": "order_id", "merchants": "seller_id"}
    implied = {n: c for n, c in _implied_counts().items() if n in star_names and c[0] in raw_names}
    parts = []
    for name in raw_names:
        checks = [(f"raw_count:{name}", F.count(F.lit(1)))]
        if name in unique_keys:
            key = unique_keys[name]
            checks.append((f"duplicate_{key}", F.count(F.lit(1)) - F.count_distinct(key)))
        checks += [(f"star_count:{n}", count) for n, (source, count) in implied.items() if source == name]
        parts.append(_checks_of(raw[name], checks))
    for name in star_names:
        if name in implied:
            continue
        if name == "fact_order_items":
            parts.append(item_key_checks(star[name], raw["merchants"], raw["products"]))
        else:
            parts.append(_checks_of(star[name], [(f"star_count:{name}", F.count(F.lit(1)))]))
    return reduce(DataFrame.unionByName, parts)


def assert_checks(report: DataFrame, must_be_zero=("duplicate_", "orphan_")) -> None:
    """Raise ``AssertionError`` when a check whose name starts with one of
    ``must_be_zero`` is non-zero. Collects only the (small) report."""
    bad = [
        (r["check_name"], r["value"])
        for r in report.collect()
        if r["check_name"].startswith(tuple(must_be_zero)) and r["value"]
    ]
    if bad:
        raise AssertionError(f"data-quality checks failed: {bad}")
