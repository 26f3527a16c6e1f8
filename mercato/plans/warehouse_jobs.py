"""Jobs that stage, load and lay out tables. Each writes under a fresh folder in the
shared checkpoint folder and, where a catalog is involved, a fresh database there."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import kpis as K
from mercato.operators import layout as L
from mercato.plans import pipeline as P
from mercato.plans import stored_reports
from mercato.plans.inputs import Marketplace
from mercato.plans.report_jobs import DATE_RANGE_REVENUE_SQL, RANGE_HI, RANGE_LO
from mercato.plans.star_jobs import STAR_ROW_COUNTS_SQL, with_star
from mercato.schemas import RECONCILED_TABLES, SNAPSHOT_RAW_NAMES, STAR_TABLES, WAREHOUSE
from mercato.session import run_folder
from mercato.sources import staging
from mercato.sources import warehouse as wh


# As many rows as the rollup has: seller rows with an item.
SELLERS_WITH_ITEMS = """
SELECT DISTINCT seller_id, seller_state, seller_city FROM dim_seller
WHERE seller_id IN (SELECT seller_id FROM fact_order_items)
"""


def _counts_sql(names, extra_cols: str = "") -> str:
    return with_star(
        "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, COUNT(*) AS row_count{extra_cols} FROM {t}" for t in names),
        seller_kpis=SELLERS_WITH_ITEMS,
    )


STAR_SCHEMA_BUILD_SQL = STAR_ROW_COUNTS_SQL
WAREHOUSE_LOAD_SQL = _counts_sql(RECONCILED_TABLES)
LOAD_RECONCILIATION_SQL = WAREHOUSE_LOAD_SQL
FULL_REBUILD_SQL = with_star(
    "SELECT table_name, row_count AS staged_count, row_count AS loaded_count, TRUE AS matches FROM ("
    + "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in RECONCILED_TABLES)
    + ")",
    seller_kpis=SELLERS_WITH_ITEMS,
)
PARQUET_ROUNDTRIP_SQL = _counts_sql(STAR_TABLES + ["seller_kpis"], ", 0 AS mismatched_rows")
SORTED_LAYOUT_SQL = DATE_RANGE_REVENUE_SQL
SHUFFLED_LAYOUT_SQL = DATE_RANGE_REVENUE_SQL


BUCKETED_JOIN_SQL = with_star("""
SELECT i.order_id, i.order_item_id, i.seller_id, s.seller_state, s.seller_city, i.item_total, i.purchase_date
FROM fact_order_items i JOIN dim_seller s ON i.seller_id = s.seller_id
""")


def _fresh_database(spark: SparkSession, job: str) -> tuple[str, str]:
    folder = run_folder(spark, job)
    db = f"{job}_{uuid.uuid4().hex[:10]}"
    staging.create_database(spark, db, f"{folder}/catalog")
    return db, folder


def star_schema_build(spark: SparkSession, root: str) -> DataFrame:
    """Build, check and stage the star schema; returns the written tables' row counts."""
    out = run_folder(spark, "star_schema_build")
    return P.star_schema_build(spark, root, f"{out}/staged", f"{out}/snapshot")


def seller_kpi_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Stage the star schema, then build, store and report the seller rollup."""
    out = run_folder(spark, "seller_kpi_rollup")
    P.star_schema_build(spark, root, f"{out}/staged")
    return P.seller_kpi_rollup(spark, f"{out}/staged")


def _staged(spark: SparkSession, root: str, job: str) -> str:
    out = run_folder(spark, job)
    P.star_schema_build(spark, root, f"{out}/staged")
    P.seller_kpi_rollup(spark, f"{out}/staged")
    return f"{out}/staged"


def warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Stage everything, create the typed tables and load them; returns loaded counts."""
    staged = _staged(spark, root, "warehouse_load")
    db, folder = _fresh_database(spark, "warehouse_load")
    return P.warehouse_load(spark, staged, db, f"{folder}/catalog")


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Labelled row counts of the loaded warehouse tables (all but the calendar)."""
    return warehouse_load(spark, root)


def full_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """The whole flow in one go; returns the staged-versus-loaded reconciliation."""
    db, folder = _fresh_database(spark, "full_rebuild")
    return P.run_pipeline(spark, root, f"{folder}/out", db, f"{folder}/catalog")


def parquet_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the star tables and the rollup as Parquet by name, read them back and
    count rows and mismatches per table."""
    m = Marketplace(spark, root)
    tables = {**m.star_tables(), "seller_kpis": m.seller_kpis}
    out = run_folder(spark, "parquet_roundtrip")
    pairs = {}
    for name, df in tables.items():
        staging.write_table(df, out, name)
        pairs[name] = (df, staging.read_table(spark, out, name))
    return staging.roundtrip_report(pairs)


def replace_table(spark: SparkSession, root: str) -> DataFrame:
    """Save the order fact as a named table twice; the second save replaces the first."""
    db, _ = _fresh_database(spark, "replace_table")
    orders = Marketplace(spark, root).fact_orders
    staging.replace_table(spark, orders, f"{db}.fact_orders")
    return staging.replace_table(spark, orders, f"{db}.fact_orders")


def warehouse_export(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot the raw and star tables with a manifest; returns the manifest."""
    m = Marketplace(spark, root)
    tables = {SNAPSHOT_RAW_NAMES[n]: m.raw(n) for n in SNAPSHOT_RAW_NAMES}
    tables.update(m.star_tables())
    return staging.export_snapshot(spark, tables, run_folder(spark, "warehouse_export"))


def typed_seller_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The seller rollup conformed to the warehouse types, each mean rounded half
    away from zero on its exact value; null ids, long text or overflow fail the job."""
    m = Marketplace(spark, root)
    measures = K.seller_kpi_measures(m.fact_order_items, m.dim_seller, m.fact_reviews)
    return wh.conform(K.typed_kpis_from_measures(measures), WAREHOUSE["seller_kpis"])


def load_clean_rows(spark: SparkSession, tables: dict[str, DataFrame], database: str, folder: str, buckets: int) -> DataFrame:
    """Load tables into their typed versions, setting aside every row that breaks a
    declared constraint; returns one row per broken constraint."""
    wh.create_tables(spark, database, names=tables, location=f"{folder}/catalog", buckets=buckets)
    quarantined = []
    for name, df in tables.items():
        spec = WAREHOUSE[name]
        staging.write_table(wh.quarantine_split(df, spec), f"{folder}/checked", name)
        checked = staging.read_table(spark, f"{folder}/checked", name)
        wh.clean_rows(checked, spec).write.insertInto(f"{database}.{name}", overwrite=True)
        quarantined.append(wh.quarantine_rows(checked, spec))
    staging.write_table(reduce(DataFrame.unionByName, quarantined), folder, "quarantine")
    return staging.read_table(spark, folder, "quarantine")


def bad_row_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Load the star tables and the rollup; returns the rows that were set aside."""
    m = Marketplace(spark, root)
    db, folder = _fresh_database(spark, "bad_row_quarantine")
    return load_clean_rows(spark, {**m.star_tables(), "seller_kpis": m.seller_kpis}, db, folder, _parts(m))


def broadcast_dim_join(spark: SparkSession, root: str) -> DataFrame:
    """Item fact left-joined to the seller and product dimensions, each replicated to
    every task if its size allows."""
    m = Marketplace(spark, root)
    sellers = m.dim_seller.select("seller_id", "seller_state")
    products = m.dim_product.select("product_id", "category_english")
    items = m.fact_order_items.select(
        "order_id", "order_item_id", "seller_id", "product_id", "item_total", "purchase_date"
    )
    j = L.join_dim(L.join_dim(items, sellers, "seller_id", "left"), products, "product_id", "left")
    return j.select(
        "order_id", "order_item_id", "seller_id", "product_id", "item_total", "purchase_date", "seller_state", "category_english"
    )


def bucketed_join(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """Store items and sellers bucketed by seller_id (items sorted by purchase date in
    each bucket) and join them bucket to bucket, with no exchange of either side. Several
    tasks write the bucket of a very large seller."""
    m = Marketplace(spark, root)
    buckets = buckets or _parts(m)
    db, _ = _fresh_database(spark, "bucketed_join")
    L.write_by_keys(m.fact_order_items, f"{db}.fact_order_items", "seller_id", "purchase_date", buckets)
    L.write_by_keys(m.dim_seller, f"{db}.dim_seller", "seller_id", "seller_id", buckets)
    items = spark.table(f"{db}.fact_order_items")
    sellers = spark.table(f"{db}.dim_seller")
    j = items.join(sellers.hint("merge"), "seller_id", "inner")
    return j.select("order_id", "order_item_id", "seller_id", "seller_state", "seller_city", "item_total", "purchase_date")


def declared_table_layout(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """Store the star tables and the rollup by their declared keys and measure the files:
    rows, keys split over buckets and unsorted files per table. Item rows are distributed
    by seller here, for joins with other tables of sellers."""
    m = Marketplace(spark, root)
    buckets = buckets or _parts(m)
    db, _ = _fresh_database(spark, "declared_table_layout")
    reports = []
    for name, df in {**m.star_tables(), "seller_kpis": m.seller_kpis}.items():
        distribution = "seller_id" if name == "fact_order_items" else WAREHOUSE[name].distribution
        L.write_by_keys(df, f"{db}.{name}", distribution, WAREHOUSE[name].sort_key, buckets)
        reports.append(L.stored_keys_report(spark.table(f"{db}.{name}"), name, distribution, WAREHOUSE[name].sort_key))
    return reduce(DataFrame.unionByName, reports)


def stored_report_pack(spark: SparkSession, root: str) -> DataFrame:
    """Stage the star tables and the rollup, then answer all reports from those alone."""
    return stored_reports.report_pack(spark, _staged(spark, root, "stored_report_pack"))


def _parts(m: Marketplace) -> int:
    """Files or buckets for the item fact, which has about as many rows as the order lines."""
    return L.parts_for(m.raw("order_lines").count())


def sorted_layout(spark: SparkSession, root: str, lo: dt.date = RANGE_LO, hi: dt.date = RANGE_HI) -> DataFrame:
    """Rewrite the item fact in purchase-date order, then run the date-range revenue
    query over the rewritten table; the date filter is pushed into the scan."""
    out = run_folder(spark, "sorted_layout")
    m = Marketplace(spark, root)
    staging.write_table(L.cluster_by(m.fact_order_items, "purchase_date", _parts(m), "order_id"), out, "fact_order_items")
    return K.revenue_by_seller(staging.read_table(spark, out, "fact_order_items"), lo, hi)


def shuffled_layout(
    spark: SparkSession, root: str, seed: int = 7, lo: dt.date = RANGE_LO, hi: dt.date = RANGE_HI
) -> DataFrame:
    """Rewrite the item fact in a seeded random order, then run the same query."""
    out = run_folder(spark, "shuffled_layout")
    m = Marketplace(spark, root)
    staging.write_table(L.shuffle_rows(m.fact_order_items, seed, _parts(m)), out, "fact_order_items")
    return K.revenue_by_seller(staging.read_table(spark, out, "fact_order_items"), lo, hi)


def layout_skip_report(
    spark: SparkSession, root: str, seed: int = 7, lo: dt.date = RANGE_LO, hi: dt.date = RANGE_HI
) -> DataFrame:
    """Files and rows a 32-day purchase-date scan must read in the sorted and the
    shuffled layout of the item fact (one row per layout)."""
    out = run_folder(spark, "layout_skip_report")
    m = Marketplace(spark, root)
    items, n = m.fact_order_items, _parts(m)
    staging.write_table(L.cluster_by(items, "purchase_date", n, "order_id"), out, "sorted")
    staging.write_table(L.shuffle_rows(items, seed, n), out, "shuffled")
    return L.skip_report(spark, f"{out}/sorted.parquet", "purchase_date", lo, hi, "sorted").unionByName(
        L.skip_report(spark, f"{out}/shuffled.parquet", "purchase_date", lo, hi, "shuffled")
    )
