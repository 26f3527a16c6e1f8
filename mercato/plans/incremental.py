"""Incremental refresh: merge a batch of raw rows into the staged star tables and the
seller rollup instead of rebuilding them.

Layout under ``root``: a raw zone (``raw/<export>``) and the two append-only facts
(``fact_orders``, ``fact_order_items``) partitioned by batch; keyed tables
(``fact_reviews``, ``fact_payments``, the per-(seller, order) KPI sums and
``seller_kpis``) whose batches hold the keys that changed;
dimensions written once; the calendar; and a ledger of merged batch ids.

Every step of a merge either replaces its batch's own partition or recomputes the keys
it touches from the raw zone, and the ledger entry is written last. So merging a batch
twice, or merging again after a failure part way, leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import kpis as K
from mercato.operators import star
from mercato.streaming.jobs import latest_review
from mercato.streaming.upsert import (
    BATCH,
    create_keyed_table,
    ensure_table,
    latest_rows_of_key,
    latest_version_per_key,
    read_keyed_table,
    upsert_and_compact,
)
from mercato.streaming.upsert import write_batch as _write_partition

BATCHED_RAW = ["order_headers", "order_lines", "order_payments", "order_reviews"]
# How the kept rows of each keyed table are picked.
PICKS = {
    "fact_reviews": latest_review,
    "fact_payments": latest_version_per_key(["order_id"]),
    "seller_orders": latest_version_per_key(["seller_id", "order_id"]),
    "seller_kpis": latest_rows_of_key(["seller_id"]),
}


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


LEDGER_SCHEMA = "batch_id long"


def merged_batches(spark: SparkSession, root: str) -> set[int]:
    ledger = ensure_table(spark, _path(root, "ledger"), LEDGER_SCHEMA)
    return {r[0] for r in ledger.select("batch_id").collect()}


def _upsert(df: DataFrame, root: str, name: str, batch_id: int) -> DataFrame:
    """Add a batch to the keyed table ``name`` and return the table's kept rows."""
    path, spark = _path(root, name), df.sparkSession
    create_keyed_table(spark, path, df.schema)
    upsert_and_compact(df, path, batch_id, PICKS[name])
    return read_keyed_table(spark, path, df.schema, PICKS[name]).drop(BATCH)


def write_dimensions(root: str, merchants: DataFrame, products: DataFrame, category_names: DataFrame, shoppers: DataFrame) -> None:
    """Dimensions of the refresh (whole tables; they are small next to the facts)."""
    star.dim_seller(merchants).write.mode("overwrite").parquet(_path(root, "dim_seller"))
    star.dim_product(products, category_names).write.mode("overwrite").parquet(_path(root, "dim_product"))
    star.dim_customer(shoppers).write.mode("overwrite").parquet(_path(root, "dim_customer"))


def merge_batch(spark: SparkSession, root: str, batch: dict[str, DataFrame], batch_id: int) -> bool:
    """Merge one batch of the four order exports. Returns False when the batch was
    already merged (nothing is done)."""
    if batch_id in merged_batches(spark, root):
        return False
    raw_paths = {n: _path(root, f"raw/{n}") for n in BATCHED_RAW}
    for name in BATCHED_RAW:
        _write_partition(batch[name], raw_paths[name], batch_id)
    raw_new = {n: spark.read.parquet(raw_paths[n]).where(F.col(BATCH) == batch_id).drop(BATCH) for n in BATCHED_RAW}
    raw_old = {n: spark.read.parquet(raw_paths[n]).where(F.col(BATCH) != batch_id).drop(BATCH) for n in BATCHED_RAW}

    # Order fact: this batch's rows.
    _write_partition(star.fact_orders(raw_new["order_headers"]), _path(root, "fact_orders"), batch_id)
    orders_all = spark.read.parquet(_path(root, "fact_orders")).drop(BATCH)
    orders_new = spark.read.parquet(_path(root, "fact_orders")).where(F.col(BATCH) == batch_id).drop(BATCH)

    # Item fact delta: new lines with every order row, plus earlier lines with the new order rows.
    delta_items = star.fact_order_items(raw_new["order_lines"], orders_all).unionByName(
        star.fact_order_items(raw_old["order_lines"], orders_new)
    )
    _write_partition(delta_items, _path(root, "fact_order_items"), batch_id)
    items_all = spark.read.parquet(_path(root, "fact_order_items")).drop(BATCH)
    items_new = spark.read.parquet(_path(root, "fact_order_items")).where(F.col(BATCH) == batch_id).drop(BATCH)

    star.dim_date(spark.read.parquet(raw_paths["order_headers"])).write.mode("overwrite").parquet(_path(root, "dim_date"))

    # Review fact: the batch's reviews compete with the kept ones.
    new_reviews = raw_new["order_reviews"].select("order_id", "review_score", "review_creation_date")
    reviews_all = _upsert(new_reviews, root, "fact_reviews", batch_id)

    # Payment fact: touched orders re-summed over every batch of payments.
    paid = raw_new["order_payments"].select("order_id").distinct()
    all_payments = spark.read.parquet(raw_paths["order_payments"]).drop(BATCH)
    _upsert(star.fact_payments(all_payments.join(paid, "order_id", "left_semi")), root, "fact_payments", batch_id)

    # Per-(seller, order) sums of every order whose items or review changed.
    touched_orders = items_new.select("order_id").unionByName(new_reviews.select("order_id")).distinct()
    touched_items = items_all.join(touched_orders, "order_id", "left_semi")
    all_pairs = _upsert(K.seller_order_measures(touched_items, reviews_all), root, "seller_orders", batch_id)

    # Rollup rows of the affected sellers only. Pairs are summed where they are read,
    # before sellers meet, so a large seller is no single task's work.
    written = spark.read.parquet(_path(root, "seller_orders/batches"))
    affected = written.where(F.col(BATCH) == batch_id).select("seller_id").distinct()
    per_seller = K.measures_by_seller(all_pairs).join(affected, "seller_id", "left_semi")
    sellers = spark.read.parquet(_path(root, "dim_seller"))
    _upsert(K.kpis_from_measures(K.measures_for_seller_rows(per_seller, sellers)), root, "seller_kpis", batch_id)

    spark.createDataFrame([(batch_id,)], LEDGER_SCHEMA).write.mode("append").parquet(_path(root, "ledger"))
    return True


def read_seller_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The refreshed seller rollup."""
    path = _path(root, "seller_kpis")
    schema = spark.read.parquet(f"{path}/batches").drop(BATCH).schema
    return read_keyed_table(spark, path, schema, PICKS["seller_kpis"]).select(*K.KPI_COLUMNS)
