"""Clean raw exports: mark copies, orphan lines and outdated versions of a row.

An audited table has one row per distinct raw row and three columns more: ``_rows``, how
often the export holds it; ``_faults``, why it is an orphan; and ``_place``, its place among
the versions of its key, 1 for the one that counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Per export, the key that should be unique and what makes one version better than another.
VERSIONS = {
    "order_headers": ("order_id", ["order_delivered_customer_date"]),
    "order_reviews": ("order_id", ["review_creation_date", "review_score"]),
    "merchants": ("seller_id", []),
    "shoppers": ("customer_id", []),
}


def _fault(key: str, known: str, what: str) -> Column:
    return F.when(F.col(key).isNull(), f"no {what}").when(F.col(known).isNull(), f"unknown {what}")


def line_faults(lines: DataFrame, raw: dict[str, DataFrame]) -> DataFrame:
    """``lines`` with an array ``_faults``: which of order, seller and product is absent."""
    parents = [("order_headers", "order_id", "order"), ("merchants", "seller_id", "seller"), ("products", "product_id", "product")]
    marked, faults = lines, []
    for table, key, what in parents:
        ids = raw[table].select(key).distinct().withColumn(f"_{what}", F.lit(True))
        marked = marked.join(ids, key, "left")
        faults.append(_fault(key, f"_{what}", what))
    return marked.select(*lines.columns, F.filter(F.array(*faults), lambda f: f.isNotNull()).alias("_faults"))


def audit(name: str, raw: dict[str, DataFrame]) -> DataFrame:
    """The audited table of export ``name``. Equally good versions are told apart by their
    other columns, so that the same one is kept each time."""
    columns = raw[name].columns
    rows = raw[name].groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"))
    if name == "order_lines":
        rows = line_faults(rows, raw)
    else:
        rows = rows.withColumn("_faults", F.array().cast("array<string>"))
    if name not in VERSIONS:
        return rows.withColumn("_place", F.lit(1))
    key, best = VERSIONS[name]
    order = [F.col(c).desc_nulls_last() for c in best] + [F.col(c).asc_nulls_last() for c in columns if c not in best]
    return rows.withColumn("_place", F.row_number().over(Window.partitionBy(key).orderBy(*order)))


def kept_rows(audited: DataFrame) -> DataFrame:
    """The raw rows that count, once each."""
    return audited.where((F.size("_faults") == 0) & (F.col("_place") == 1)).drop("_rows", "_faults", "_place")


def cleaning_summary(audited: DataFrame, name: str) -> DataFrame:
    """One row: what became of the rows of export ``name``."""
    orphan = F.size("_faults") > 0
    return audited.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows_in"),
        F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).alias("copies"),
        F.count_if(orphan).alias("orphans"),
        F.count_if(~orphan & (F.col("_place") > 1)).alias("superseded"),
        F.count_if(~orphan & (F.col("_place") == 1)).alias("rows_kept"),
    )
