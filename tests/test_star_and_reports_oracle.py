"""Star tables, checks and reports against their SQL statements, on the regular
tables and on the small copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from mercato.plans import report_jobs as RJ
from mercato.plans import star_jobs as SJ
from tests.oracle import assert_same_rows, duck_connection

CASES = {
    "dim_seller": (SJ.dim_seller_table, SJ.DIM_SELLER_SQL),
    "dim_customer": (SJ.dim_customer_table, SJ.DIM_CUSTOMER_SQL),
    "dim_date": (SJ.dim_date_table, SJ.DIM_DATE_SQL),
    "fact_orders": (SJ.fact_orders_table, SJ.FACT_ORDERS_SQL),
    "fact_order_items": (SJ.fact_order_items_table, SJ.with_star("SELECT * FROM fact_order_items")),
    "fact_reviews": (SJ.fact_reviews_table, SJ.FACT_REVIEWS_SQL),
    "fact_payments": (SJ.fact_payments_table, SJ.FACT_PAYMENTS_SQL),
    "raw_row_counts": (SJ.raw_row_counts, SJ.RAW_ROW_COUNTS_SQL),
    "star_row_counts": (SJ.star_row_counts, SJ.STAR_ROW_COUNTS_SQL),
    "duplicate_keys": (SJ.duplicate_keys, SJ.DUPLICATE_KEYS_SQL),
    "orphan_keys": (SJ.orphan_keys, SJ.ORPHAN_KEYS_SQL),
    "data_quality_report": (SJ.data_quality_report, SJ.DATA_QUALITY_REPORT_SQL),
    "date_range_revenue": (RJ.date_range_revenue, RJ.DATE_RANGE_REVENUE_SQL),
    "monthly_seller_revenue": (RJ.monthly_seller_revenue, RJ.MONTHLY_SELLER_REVENUE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, root), duck_connection(root), sql)
