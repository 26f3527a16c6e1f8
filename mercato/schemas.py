"""Table schemas: the raw marketplace exports and the typed warehouse tables.

Raw schemas are the column types the jobs bind by name when they read an export.
Warehouse specs carry the declared types, text lengths, the required (first) column
and the layout keys each warehouse table is stored with.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Raw export name -> Spark DDL of the columns the jobs read.
RAW_DDL: dict[str, str] = {
    "order_headers": (
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz"
    ),
    "order_lines": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price decimal(10,2), freight_value decimal(10,2)"
    ),
    "order_payments": (
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value decimal(10,2)"
    ),
    "order_reviews": (
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz, "
        "review_answer_timestamp timestamp_ntz"
    ),
    "shoppers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string"
    ),
    "merchants": (
        "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string"
    ),
    "products": (
        "product_id string, product_category_name string, product_name_lenght int, "
        "product_description_lenght int, product_photos_qty int, product_weight_g int, "
        "product_length_cm int, product_height_cm int, product_width_cm int"
    ),
    "category_names": "product_category_name string, product_category_name_english string",
}

# Feeds that come besides the exports: orders as messages, and notices of sellers' addresses.
FEED_DDL: dict[str, str] = {
    "order_arrivals": "order_id string, order_purchase_timestamp timestamp_ntz, arrived_at timestamp_ntz",
    "merchant_addresses": (
        "seller_id string, valid_from timestamp_ntz, seller_zip_code_prefix string, seller_city string, seller_state string"
    ),
}

# The seven exports whose row counts the build reports (the category lookup is left out).
COUNTED_RAW_TABLES = [
    "order_headers",
    "order_lines",
    "order_payments",
    "order_reviews",
    "shoppers",
    "merchants",
    "products",
]

# Names under which a warehouse snapshot stores each raw export.
SNAPSHOT_RAW_NAMES: dict[str, str] = {
    "order_headers": "raw_orders",
    "order_lines": "raw_order_items",
    "order_payments": "raw_payments",
    "order_reviews": "raw_reviews",
    "shoppers": "raw_customers",
    "merchants": "raw_sellers",
    "products": "raw_products",
    "category_names": "raw_category_translation",
}

STAR_TABLES = [
    "dim_seller",
    "dim_product",
    "dim_customer",
    "dim_date",
    "fact_orders",
    "fact_order_items",
    "fact_reviews",
    "fact_payments",
]

# Tables compared after a warehouse load (every loaded table but the calendar).
RECONCILED_TABLES = [
    "dim_seller",
    "dim_product",
    "dim_customer",
    "fact_orders",
    "fact_order_items",
    "fact_reviews",
    "fact_payments",
    "seller_kpis",
]


_PARSED: dict[str, T.StructType] = {}


def raw_schema(name: str) -> T.StructType:
    """Declared schema of raw export or feed ``name`` (parsed once per process)."""
    if name not in _PARSED:
        _PARSED[name] = T.StructType.fromDDL((RAW_DDL | FEED_DDL)[name])
    return _PARSED[name]


@dataclass(frozen=True)
class WarehouseTable:
    """Declared warehouse table: ordered (column, SQL type) pairs and layout keys.

    The first column is NOT NULL. ``distribution`` is ``"all"`` for replicated tables or
    the hash key; ``sort_key`` is the column the table is stored in order of.
    """

    name: str
    columns: list[tuple[str, str]]
    distribution: str
    sort_key: str
    lengths: dict[str, int] = field(default_factory=dict)

    def __post_init__(self):
        lengths = {}
        for col, typ in self.columns:
            t = typ.lower()
            if t.startswith("varchar("):
                lengths[col] = int(t[len("varchar(") : -1])
        object.__setattr__(self, "lengths", lengths)

    @property
    def key(self) -> str:
        return self.columns[0][0]

    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)


def _tbl(name, cols, distribution, sort_key):
    return WarehouseTable(name, [tuple(c.split(" ", 1)) for c in cols], distribution, sort_key)


# Declared warehouse tables: column names and types in order, then distribution and sort key.
WAREHOUSE: dict[str, WarehouseTable] = {
    t.name: t
    for t in [
        _tbl(
            "dim_seller",
            [
                "seller_id varchar(64)",
                "seller_zip_code_prefix varchar(16)",
                "seller_city varchar(128)",
                "seller_state varchar(4)",
            ],
            "all",
            "seller_id",
        ),
        _tbl(
            "dim_product",
            [
                "product_id varchar(64)",
                "product_category_name varchar(128)",
                "category_english varchar(128)",
                "product_weight_g int",
                "product_length_cm int",
                "product_height_cm int",
                "product_width_cm int",
            ],
            "all",
            "product_id",
        ),
        _tbl(
            "dim_customer",
            [
                "customer_id varchar(64)",
                "customer_unique_id varchar(64)",
                "customer_zip_code_prefix varchar(16)",
                "customer_city varchar(128)",
                "customer_state varchar(4)",
            ],
            "all",
            "customer_id",
        ),
        _tbl(
            "dim_date",
            ["date_key date", "year int", "month int", "day int", "day_of_week int"],
            "all",
            "date_key",
        ),
        _tbl(
            "fact_orders",
            [
                "order_id varchar(64)",
                "customer_id varchar(64)",
                "order_status varchar(32)",
                "purchase_date date",
                "order_purchase_timestamp timestamp_ntz",
                "order_approved_at timestamp_ntz",
                "order_delivered_carrier_date timestamp_ntz",
                "order_delivered_customer_date timestamp_ntz",
                "order_estimated_delivery_date timestamp_ntz",
                "delivery_delay_days int",
                "delivered_on_time boolean",
                "fulfillment_days int",
            ],
            "order_id",
            "purchase_date",
        ),
        _tbl(
            "fact_order_items",
            [
                "order_id varchar(64)",
                "order_item_id int",
                "product_id varchar(64)",
                "seller_id varchar(64)",
                "price decimal(10,2)",
                "freight_value decimal(10,2)",
                "item_total decimal(10,2)",
                "purchase_date date",
                "delivered_on_time boolean",
                "delivery_delay_days int",
            ],
            # Bucketed by order like the other facts: fact-to-fact joins stay
            # co-located and one seller holding many lines cannot fill one bucket.
            "order_id",
            "purchase_date",
        ),
        _tbl(
            "fact_reviews",
            ["order_id varchar(64)", "review_score int", "review_creation_date timestamp_ntz"],
            "order_id",
            "review_creation_date",
        ),
        _tbl(
            "fact_payments",
            ["order_id varchar(64)", "total_payment_value decimal(12,2)", "payment_row_count int"],
            "order_id",
            "order_id",
        ),
        _tbl(
            "seller_kpis",
            [
                "seller_id varchar(64)",
                "seller_state varchar(4)",
                "seller_city varchar(128)",
                "order_count int",
                "total_revenue decimal(14,2)",
                "avg_item_price decimal(10,2)",
                "on_time_rate decimal(6,4)",
                "avg_delay_days decimal(8,2)",
                "avg_review_score decimal(4,2)",
            ],
            "all",
            "total_revenue",
        ),
    ]
}

WAREHOUSE_TABLES = list(WAREHOUSE)
