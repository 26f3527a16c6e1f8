"""Erase customers from the stored tables on request, keeping their orders and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.layout import key_hashes, split_by_keys
from mercato.operators.quality import row_counts
from mercato.session import table_path
from mercato.sources.replacement import finish_replacement, replace_tables
from mercato.sources.staging import by_month, read_table


# Parts of the erased keys, which are few next to the tables.
KEY_PARTS = 32


def _blank(df: DataFrame, key: str, keys: DataFrame, hashes: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with null ``columns`` in the rows whose ``key`` is among ``keys``."""
    others, candidates = split_by_keys(df, key, hashes)
    marked = candidates.join(keys.select(key, F.lit(True).alias("_blank")), key, "left")
    blanked = marked.select(*[F.when(F.col("_blank").isNull(), F.col(c)).alias(c) if c in columns else c for c in df.columns])
    return others.unionByName(blanked)


def erase_customers(spark: SparkSession, staged: str, snapshot: str, work: str, people: DataFrame) -> None:
    """Erase every customer key of ``people`` (a table of ``customer_unique_id``).

    Their rows leave the customer tables, their orders stay without a customer, and their
    reviews lose title and message, both among the staged tables and in the snapshot of a
    build. Nothing else changes, so orders, revenue and seller figures remain. The rewritten
    tables replace the old files. Erasing the same people again changes nothing, and an
    erasure that stopped can be started again. ``work`` is the folder in which new table
    versions are made ready; it holds none of the erased values.
    """
    finish_replacement(spark, work)
    customers = read_table(spark, snapshot, "raw_customers")
    erased = customers.join(people, "customer_unique_id", "left_semi").select("customer_id").distinct().coalesce(KEY_PARTS).persist()
    hashes = key_hashes(erased, "customer_id").persist()
    orders = read_table(spark, snapshot, "raw_orders")
    candidates = split_by_keys(orders, "customer_id", hashes)[1]
    their_orders = candidates.join(erased, "customer_id", "left_semi").select("order_id").distinct().coalesce(KEY_PARTS).persist()

    def without(root: str, name: str) -> DataFrame:
        df = read_table(spark, root, name)
        others, candidates = split_by_keys(df, "customer_id", hashes)
        return others.unionByName(candidates.join(erased, "customer_id", "left_anti").select(df.columns))

    def unlinked(root: str, name: str) -> DataFrame:
        return _blank(read_table(spark, root, name), "customer_id", erased, hashes, ["customer_id"])

    reviews = read_table(spark, snapshot, "raw_reviews")
    in_snapshot = {
        "raw_customers": without(snapshot, "raw_customers"),
        "dim_customer": without(snapshot, "dim_customer"),
        "raw_orders": unlinked(snapshot, "raw_orders"),
        "fact_orders": unlinked(snapshot, "fact_orders"),
        "raw_reviews": _blank(reviews, "order_id", their_orders, key_hashes(their_orders, "order_id"), ["review_comment_title", "review_comment_message"]),
    }
    manifest = read_table(spark, snapshot, "_manifest")
    left = row_counts({n: in_snapshot[n] for n in ("raw_customers", "dim_customer")}).withColumnRenamed("row_count", "left")
    in_snapshot["_manifest"] = manifest.join(left, "table_name", "left").select(
        "table_name", "schema_ddl", F.coalesce("left", "row_count").alias("row_count")
    )
    in_staged = {"dim_customer": without(staged, "dim_customer"), "fact_orders": by_month(unlinked(staged, "fact_orders"))}
    tables = {table_path(staged, n): df for n, df in in_staged.items()}
    replace_tables(spark, work, tables | {table_path(snapshot, n): df for n, df in in_snapshot.items()})
    for kept in (erased, hashes, their_orders):
        kept.unpersist()
