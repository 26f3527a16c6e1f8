"""Merge new and changed orders into the tables that a build staged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import star
from mercato.plans.pipeline import seller_kpi_rollup
from mercato.session import table_path
from mercato.sources.replacement import finish_replacement, replace_tables
from mercato.sources.staging import MONTH, by_month, read_table


def merge_orders(spark: SparkSession, staged: str, work: str, orders: DataFrame, lines: DataFrame) -> None:
    """Bring the star tables and the rollup under ``staged`` up to date with ``orders``.

    ``orders`` holds every raw row of each new or changed order; together they replace the
    order's staged rows. ``lines`` is the whole raw table of order lines, of which only
    those of the given orders are used. So a merge can be repeated, or started again after
    a stop, without adding a row twice. Seller, product and customer dimensions, reviews
    and payments don't depend on order rows and stay as they are. ``work`` is the folder in
    which new table versions are made ready.

    Of facts stored by purchase month, only months that hold a given order, before or
    after the merge, are written. Facts stored otherwise are written whole, by month.
    """
    finish_replacement(spark, work)
    changed = orders.select(F.col("order_id").alias("changed")).distinct()
    new_orders = star.fact_orders(orders)
    stored = {name: spark.read.parquet(table_path(staged, name)) for name in ("fact_orders", "fact_order_items")}
    same = F.col("order_id").eqNullSafe(F.col("changed"))

    # An item has its order's purchase date, so both facts change in the same months.
    touched: list[int] | None = None
    if all(MONTH in df.columns for df in stored.values()):
        before = stored["fact_orders"].join(changed, same, "left_semi").select(MONTH)
        touched = [r[0] for r in before.union(by_month(new_orders).select(MONTH)).distinct().collect()]

    def merged(name: str, new_rows: DataFrame) -> DataFrame:
        old = stored[name].where(F.col(MONTH).isin(touched)) if touched is not None else stored[name]
        return by_month(old.drop(MONTH).join(changed, same, "left_anti").unionByName(new_rows))

    tables = {
        "fact_orders": merged("fact_orders", new_orders),
        "fact_order_items": merged("fact_order_items", star.fact_order_items(lines, new_orders)),
    }
    months = {} if touched is None else {table_path(staged, name): touched for name in stored}
    replace_tables(spark, work, {table_path(staged, name): df for name, df in tables.items()}, months)
    replace_tables(spark, work, {table_path(staged, "dim_date"): star.dim_date(read_table(spark, staged, "fact_orders"))})
    seller_kpi_rollup(spark, staged)
