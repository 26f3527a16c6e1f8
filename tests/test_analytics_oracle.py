"""Analytic reports against their SQL statements on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from mercato.plans import analytics_jobs as AJ
from tests.oracle import assert_same_rows, duck_connection

CASES = {
    "seller_customer_state_flows": (AJ.seller_customer_state_flows, AJ.SELLER_CUSTOMER_STATE_FLOWS_SQL),
    "daily_order_calendar": (AJ.daily_order_calendar, AJ.DAILY_ORDER_CALENDAR_SQL),
    "seller_state_summary": (AJ.seller_state_summary, AJ.SELLER_STATE_SUMMARY_SQL),
    "customer_repeat_purchases": (AJ.customer_repeat_purchases, AJ.CUSTOMER_REPEAT_PURCHASES_SQL),
    "payment_mismatch_orders": (AJ.payment_mismatch_orders, AJ.PAYMENT_MISMATCH_ORDERS_SQL),
    "on_time_trend_by_month": (AJ.on_time_trend_by_month, AJ.ON_TIME_TREND_BY_MONTH_SQL),
    "delivery_delay_histogram": (AJ.delivery_delay_histogram, AJ.DELIVERY_DELAY_HISTOGRAM_SQL),
    "seller_review_distribution": (AJ.seller_review_distribution, AJ.SELLER_REVIEW_DISTRIBUTION_SQL),
    "order_status_counts": (AJ.order_status_counts, AJ.ORDER_STATUS_COUNTS_SQL),
    "review_tie_orders": (AJ.review_tie_orders, AJ.REVIEW_TIE_ORDERS_SQL),
    "conflicting_order_versions": (AJ.conflicting_order_versions, AJ.CONFLICTING_ORDER_VERSIONS_SQL),
    "overdue_open_orders": (AJ.overdue_open_orders, AJ.OVERDUE_OPEN_ORDERS_SQL),
    "seller_shipping_sla": (AJ.seller_shipping_sla, AJ.SELLER_SHIPPING_SLA_SQL),
    "late_delivery_causes": (AJ.late_delivery_causes, AJ.LATE_DELIVERY_CAUSES_SQL),
    "seller_sales_alarms": (AJ.seller_sales_alarms, AJ.SELLER_SALES_ALARMS_SQL),
    "seller_cohort_activity": (AJ.seller_cohort_activity, AJ.SELLER_COHORT_ACTIVITY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, root), duck_connection(root), sql)
