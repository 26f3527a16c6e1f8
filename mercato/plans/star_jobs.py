"""Jobs over one folder of raw exports: the star tables and the build's checks.

Each job takes a session and the folder holding ``<name>.parquet`` raw exports and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in plain SQL
over tables named like the exports; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import quality
from mercato.plans.inputs import Marketplace
from mercato.schemas import COUNTED_RAW_TABLES, STAR_TABLES

# --- SQL statement of each result (CTE bodies are reused by later statements) ---

FACT_ORDERS_SQL = """
SELECT order_id, customer_id, order_status,
       CAST(order_purchase_timestamp AS DATE) AS purchase_date,
       order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
       order_delivered_customer_date, order_estimated_delivery_date,
       CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                      CAST(order_delivered_customer_date AS DATE)) AS INT) AS delivery_delay_days,
       CASE WHEN order_delivered_customer_date IS NULL THEN NULL
            WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN TRUE
            ELSE FALSE END AS delivered_on_time,
       CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                      CAST(order_delivered_customer_date AS DATE)) AS INT) AS fulfillment_days
FROM order_headers
"""

FACT_ORDER_ITEMS_SQL = """
SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, l.price, l.freight_value,
       l.price + l.freight_value AS item_total,
       o.purchase_date, o.delivered_on_time, o.delivery_delay_days
FROM order_lines l JOIN fact_orders o ON l.order_id = o.order_id
"""

FACT_REVIEWS_SQL = """
SELECT order_id, review_score, review_creation_date FROM order_reviews
QUALIFY row_number() OVER (PARTITION BY order_id
                           ORDER BY review_creation_date DESC NULLS LAST, review_score DESC) = 1
"""

FACT_PAYMENTS_SQL = """
SELECT order_id, SUM(payment_value) AS total_payment_value, COUNT(*) AS payment_row_count
FROM order_payments GROUP BY order_id
"""

DIM_SELLER_SQL = "SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM merchants"

DIM_CUSTOMER_SQL = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM shoppers
"""


DIM_DATE_SQL = """
WITH span AS (SELECT MIN(CAST(order_purchase_timestamp AS DATE)) AS lo,
                     MAX(CAST(order_purchase_timestamp AS DATE)) AS hi FROM order_headers),
days AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                             INTERVAL 1 DAY)) AS DATE) AS d
         FROM span WHERE lo IS NOT NULL)
SELECT d AS date_key, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month,
       CAST(day(d) AS INT) AS day, CAST(dayofweek(d) AS INT) AS day_of_week
FROM days
"""


def with_star(body: str, **ctes: str) -> str:
    """Prefix ``body`` with the star tables, then ``ctes`` (name -> SQL), as common
    table expressions."""
    parts = {
        "fact_orders": FACT_ORDERS_SQL,
        "fact_order_items": FACT_ORDER_ITEMS_SQL,
        "fact_reviews": FACT_REVIEWS_SQL,
        "fact_payments": FACT_PAYMENTS_SQL,
        "dim_seller": DIM_SELLER_SQL,
        "dim_customer": DIM_CUSTOMER_SQL,
        "dim_product": "SELECT product_id FROM products",
        "dim_date": DIM_DATE_SQL,
        **ctes,
    }
    return "WITH " + ",\n".join(f"{k} AS ({v})" for k, v in parts.items()) + "\n" + body


RAW_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in COUNTED_RAW_TABLES
)

STAR_ROW_COUNTS_SQL = with_star(
    "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in STAR_TABLES)
)

DUPLICATE_KEYS_SQL = """
SELECT 'order_id' AS key_name, COUNT(*) - COUNT(DISTINCT order_id) AS duplicates FROM order_headers
UNION ALL
SELECT 'seller_id', COUNT(*) - COUNT(DISTINCT seller_id) FROM merchants
"""

ORPHAN_KEYS_SQL = with_star("""
SELECT 'seller_id' AS key_name, COUNT(*) AS orphans FROM fact_order_items i
WHERE i.seller_id IS NULL OR NOT EXISTS (SELECT 1 FROM merchants m WHERE m.seller_id = i.seller_id)
UNION ALL
SELECT 'product_id', COUNT(*) FROM fact_order_items i
WHERE i.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
""")

DATA_QUALITY_REPORT_SQL = with_star(
    "\nUNION ALL\n".join(
        [f"SELECT 'raw_count:{t}' AS check_name, COUNT(*) AS value FROM {t}" for t in COUNTED_RAW_TABLES]
        + [
            "SELECT 'duplicate_order_id', COUNT(*) - COUNT(DISTINCT order_id) FROM order_headers",
            "SELECT 'duplicate_seller_id', COUNT(*) - COUNT(DISTINCT seller_id) FROM merchants",
        ]
        + [f"SELECT 'star_count:{t}', COUNT(*) FROM {t}" for t in STAR_TABLES]
        + [
            "SELECT 'orphan_seller_id', COUNT(*) FROM fact_order_items i WHERE i.seller_id IS NULL"
            " OR NOT EXISTS (SELECT 1 FROM merchants m WHERE m.seller_id = i.seller_id)",
            "SELECT 'orphan_product_id', COUNT(*) FROM fact_order_items i WHERE i.product_id IS NULL"
            " OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)",
        ]
    )
)

# --- jobs ---


def dim_seller_table(spark: SparkSession, root: str) -> DataFrame:
    return Marketplace(spark, root).dim_seller


def dim_customer_table(spark: SparkSession, root: str) -> DataFrame:
    return Marketplace(spark, root).dim_customer


def dim_product_table(spark: SparkSession, root: str) -> DataFrame:
    return Marketplace(spark, root).dim_product


def dim_date_table(spark: SparkSession, root: str) -> DataFrame:
    return Marketplace(spark, root).dim_date


def fact_orders_table(spark: SparkSession, root: str) -> DataFrame:
    return Marketplace(spark, root).fact_orders


def fact_order_items_table(spark: SparkSession, root: str) -> DataFrame:
    return Marketplace(spark, root).fact_order_items


def fact_reviews_table(spark: SparkSession, root: str) -> DataFrame:
    return Marketplace(spark, root).fact_reviews


def fact_payments_table(spark: SparkSession, root: str) -> DataFrame:
    return Marketplace(spark, root).fact_payments


def raw_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the seven raw exports the build reads (not the category lookup)."""
    m = Marketplace(spark, root)
    return quality.row_counts(m.raw_tables(COUNTED_RAW_TABLES))


def star_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the eight star tables."""
    return quality.row_counts(Marketplace(spark, root).star_tables())


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    m = Marketplace(spark, root)
    return quality.duplicate_keys(m.raw("order_headers"), m.raw("merchants"))


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    m = Marketplace(spark, root)
    return quality.orphan_keys(m.fact_order_items, m.raw("merchants"), m.raw("products"))


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All 19 build checks in one ``(check_name, value)`` table."""
    m = Marketplace(spark, root)
    return quality.quality_report(m.raw_tables(COUNTED_RAW_TABLES), m.star_tables(), COUNTED_RAW_TABLES, STAR_TABLES)
