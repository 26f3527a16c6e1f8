"""Analytic report jobs over one folder of raw exports, with their SQL statements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import alarms, delays
from mercato.operators import analytics as A
from mercato.plans.inputs import Marketplace
from mercato.plans.star_jobs import with_star

# Reference day of the overdue-orders report.
OVERDUE_AS_OF = dt.datetime(2023, 7, 1)


SELLER_CUSTOMER_STATE_FLOWS_SQL = with_star("""
SELECT m.seller_state, c.customer_state,
       COUNT(*) AS item_rows,
       CAST(SUM(i.item_total) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(CASE WHEN i.delivered_on_time THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS on_time_rate,
       AVG(i.delivery_delay_days) AS avg_delay_days
FROM fact_order_items i
JOIN merchants m ON i.seller_id = m.seller_id
JOIN (SELECT DISTINCT order_id, customer_id FROM order_headers) o ON i.order_id = o.order_id
JOIN (SELECT DISTINCT customer_id, customer_state FROM shoppers) c ON o.customer_id = c.customer_id
GROUP BY m.seller_state, c.customer_state
""")

DAILY_ORDER_CALENDAR_SQL = with_star("""
SELECT d.date_key, d.day_of_week,
       COALESCE(o.orders, 0) AS orders,
       COALESCE(i.item_rows, 0) AS item_rows,
       COALESCE(i.revenue, CAST(0 AS DECIMAL(38,2))) AS revenue
FROM dim_date d
LEFT JOIN (SELECT CAST(order_purchase_timestamp AS DATE) AS day, COUNT(DISTINCT order_id) AS orders
           FROM order_headers GROUP BY 1) o ON o.day = d.date_key
LEFT JOIN (SELECT purchase_date AS day, COUNT(*) AS item_rows,
                  CAST(SUM(item_total) AS DECIMAL(38,2)) AS revenue
           FROM fact_order_items GROUP BY 1) i ON i.day = d.date_key
""")

SELLER_STATE_SUMMARY_SQL = with_star("""
SELECT m.seller_state,
       COUNT(DISTINCT i.seller_id) AS active_sellers,
       COUNT(*) AS item_rows,
       CAST(SUM(i.item_total) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(CASE WHEN i.delivered_on_time THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS on_time_rate,
       COUNT(DISTINCT i.order_id) AS order_count
FROM fact_order_items i JOIN merchants m ON i.seller_id = m.seller_id
GROUP BY m.seller_state
""")

CUSTOMER_REPEAT_PURCHASES_SQL = """
SELECT c.customer_unique_id,
       COUNT(DISTINCT o.order_id) AS orders,
       MIN(o.order_purchase_timestamp) AS first_purchase,
       MAX(o.order_purchase_timestamp) AS last_purchase,
       COUNT(DISTINCT o.order_id) >= 2 AS is_repeat
FROM (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp FROM order_headers) o
JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM shoppers) c ON o.customer_id = c.customer_id
GROUP BY c.customer_unique_id
"""

PAYMENT_MISMATCH_ORDERS_SQL = """
WITH l AS (SELECT order_id, SUM(COALESCE(price, 0) + COALESCE(freight_value, 0)) AS items_value
           FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id),
p AS (SELECT order_id, SUM(payment_value) AS paid_value
      FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id),
j AS (SELECT COALESCE(l.order_id, p.order_id) AS order_id,
             CAST(l.items_value AS DECIMAL(38,2)) AS items_value,
             CAST(p.paid_value AS DECIMAL(38,2)) AS paid_value
      FROM l FULL OUTER JOIN p ON l.order_id = p.order_id)
SELECT order_id, items_value, paid_value, CAST(paid_value - items_value AS DECIMAL(38,2)) AS difference
FROM j
WHERE items_value IS NULL OR paid_value IS NULL OR abs(paid_value - items_value) > 1.00
"""

ON_TIME_TREND_BY_MONTH_SQL = with_star("""
SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month,
       COUNT(*) AS item_rows,
       COUNT(delivered_on_time) AS delivered_rows,
       CAST(SUM(CASE WHEN delivered_on_time THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS on_time_rate,
       AVG(delivery_delay_days) AS avg_delay_days
FROM fact_order_items GROUP BY 1
""")

DELIVERY_DELAY_HISTOGRAM_SQL = with_star("""
SELECT delivery_delay_days AS delay_days, COUNT(*) AS orders
FROM (SELECT DISTINCT order_id, delivery_delay_days FROM fact_orders WHERE delivery_delay_days IS NOT NULL)
GROUP BY 1
""")

SELLER_REVIEW_DISTRIBUTION_SQL = with_star("""
SELECT l.seller_id, r.review_score, COUNT(DISTINCT l.order_id) AS orders
FROM (SELECT DISTINCT seller_id, order_id FROM order_lines WHERE seller_id IS NOT NULL) l
JOIN fact_reviews r ON l.order_id = r.order_id
GROUP BY l.seller_id, r.review_score
""")

ORDER_STATUS_COUNTS_SQL = """
SELECT lower(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g')) AS status,
       COUNT(*) AS header_rows, COUNT(DISTINCT order_id) AS orders
FROM order_headers GROUP BY 1
"""

REVIEW_TIE_ORDERS_SQL = """
WITH latest AS (SELECT order_id, MAX(review_creation_date) AS latest_date FROM order_reviews
                WHERE review_creation_date IS NOT NULL GROUP BY order_id),
tied AS (SELECT DISTINCT r.* FROM order_reviews r JOIN latest l
         ON r.order_id = l.order_id AND r.review_creation_date = l.latest_date)
SELECT order_id, MAX(review_creation_date) AS latest_date, MIN(review_score) AS min_score,
       MAX(review_score) AS max_score, COUNT(*) AS tied_reviews
FROM tied GROUP BY order_id HAVING MIN(review_score) < MAX(review_score)
"""

CONFLICTING_ORDER_VERSIONS_SQL = """
SELECT order_id, COUNT(*) AS header_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_headers h2 WHERE h2.order_id = h.order_id)) AS versions,
       list_sort(list_distinct(list(order_status))) AS statuses
FROM order_headers h GROUP BY order_id HAVING COUNT(*) > 1
"""

OVERDUE_OPEN_ORDERS_SQL = f"""
SELECT order_id, MAX(order_estimated_delivery_date) AS estimated,
       CAST(date_diff('day', CAST(MAX(order_estimated_delivery_date) AS DATE),
                      DATE '{OVERDUE_AS_OF.date()}') AS INT) AS days_overdue
FROM order_headers
GROUP BY order_id
HAVING COUNT(order_delivered_customer_date) = 0
   AND SUM(CASE WHEN lower(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g')) IN ('canceled', 'unavailable')
           THEN 1 ELSE 0 END) = 0
   AND MAX(order_estimated_delivery_date) < TIMESTAMP '{OVERDUE_AS_OF}'
"""


LATE_DELIVERY_CAUSES_SQL = """
WITH late AS (SELECT order_id, MIN(order_purchase_timestamp) AS bought, MAX(order_delivered_carrier_date) AS handed,
                     MAX(order_delivered_customer_date) AS arrived, MAX(order_estimated_delivery_date) AS promised
              FROM order_headers GROUP BY order_id HAVING arrived > promised),
limits AS (SELECT order_id, seller_id, MAX(shipping_limit_date) AS due FROM order_lines WHERE seller_id IS NOT NULL GROUP BY ALL),
states AS (SELECT seller_id, MIN(seller_state) AS seller_state FROM merchants GROUP BY seller_id)
SELECT CAST(date_trunc('month', bought) AS DATE) AS month, seller_state,
       CASE WHEN handed IS NULL OR due IS NULL THEN 'unknown' WHEN handed <= due THEN 'carrier'
            WHEN epoch(handed) - epoch(due) >= epoch(arrived) - epoch(promised) THEN 'seller' ELSE 'both' END AS cause,
       COUNT(*) AS late_deliveries, AVG(date_diff('day', CAST(promised AS DATE), CAST(arrived AS DATE))) AS avg_days_late
FROM late JOIN limits USING (order_id) LEFT JOIN states USING (seller_id)
GROUP BY ALL
"""

SELLER_SALES_ALARMS_SQL = """
WITH bought AS (SELECT order_id, MIN(order_purchase_timestamp) AS bought FROM order_headers GROUP BY order_id),
counts AS (SELECT seller_id, CAST(date_trunc('week', bought) AS DATE) AS week, COUNT(DISTINCT order_id) AS orders
           FROM order_lines JOIN bought USING (order_id) WHERE seller_id IS NOT NULL GROUP BY ALL),
span AS (SELECT CAST(date_trunc('week', MAX(bought)) AS DATE) - 7 AS last FROM bought),
every AS (SELECT seller_id, CAST(unnest(generate_series(MIN(week), (SELECT last FROM span), INTERVAL 7 DAY)) AS DATE) AS week
          FROM counts GROUP BY seller_id),
dense AS (SELECT seller_id, week, COALESCE(orders, 0) AS orders FROM every LEFT JOIN counts USING (seller_id, week)),
sums AS (SELECT *, COUNT(*) OVER w AS n, AVG(orders) OVER w AS usual, SUM(orders) OVER w AS total, SUM(orders * orders) OVER w AS squares
         FROM dense WINDOW w AS (PARTITION BY seller_id ORDER BY week ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING))
SELECT seller_id, week, CASE WHEN orders > usual THEN 'surge' ELSE 'drop' END AS kind, orders, usual AS usual_orders
FROM sums WHERE n = 8 AND power(8 * orders - total, 2) > 9 * greatest(8 * squares - total * total, 8 * total, 64)
"""

SELLER_SHIPPING_SLA_SQL = """
SELECT l.seller_id, COUNT(*) AS handed_lines,
       SUM(CASE WHEN h.order_delivered_carrier_date > l.shipping_limit_date THEN 1 ELSE 0 END) AS late_handovers,
       CAST(SUM(CASE WHEN h.order_delivered_carrier_date > l.shipping_limit_date THEN 1 ELSE 0 END) AS DOUBLE)
         / COUNT(*) AS late_share
FROM (SELECT DISTINCT * FROM order_lines WHERE seller_id IS NOT NULL) l
JOIN (SELECT DISTINCT order_id, order_delivered_carrier_date FROM order_headers
      WHERE order_delivered_carrier_date IS NOT NULL) h ON l.order_id = h.order_id
GROUP BY l.seller_id
"""

SELLER_COHORT_ACTIVITY_SQL = with_star(
    """
SELECT cohort_month,
       CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS INT) AS months_since,
       COUNT(DISTINCT seller_id) AS active_sellers
FROM cohorts GROUP BY 1, 2
""",
    active="""SELECT DISTINCT seller_id, CAST(date_trunc('month', purchase_date) AS DATE) AS month
              FROM fact_order_items WHERE seller_id IS NOT NULL AND purchase_date IS NOT NULL""",
    cohorts="SELECT seller_id, month, MIN(month) OVER (PARTITION BY seller_id) AS cohort_month FROM active",
)


def seller_delivery_by_category(spark: SparkSession, root: str) -> DataFrame:
    """On-time performance of each seller per English product category."""
    m = Marketplace(spark, root)
    return A.seller_delivery_by_category(m.fact_order_items, m.dim_product)


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    m = Marketplace(spark, root)
    return A.category_revenue(m.fact_order_items, m.dim_product)


def seller_customer_state_flows(spark: SparkSession, root: str) -> DataFrame:
    m = Marketplace(spark, root)
    return A.seller_customer_state_flows(m.fact_order_items, m.raw("merchants"), m.raw("order_headers"), m.raw("shoppers"))


def daily_order_calendar(spark: SparkSession, root: str) -> DataFrame:
    m = Marketplace(spark, root)
    return A.daily_order_calendar(m.dim_date, m.raw("order_headers"), m.fact_order_items)


def seller_state_summary(spark: SparkSession, root: str) -> DataFrame:
    m = Marketplace(spark, root)
    return A.seller_state_summary(m.fact_order_items, m.raw("merchants"))


def customer_repeat_purchases(spark: SparkSession, root: str) -> DataFrame:
    m = Marketplace(spark, root)
    return A.customer_repeat_purchases(m.raw("order_headers"), m.raw("shoppers"))


def payment_mismatch_orders(spark: SparkSession, root: str) -> DataFrame:
    m = Marketplace(spark, root)
    return A.payment_mismatch_orders(m.raw("order_lines"), m.raw("order_payments"))


def on_time_trend_by_month(spark: SparkSession, root: str) -> DataFrame:
    return A.on_time_trend_by_month(Marketplace(spark, root).fact_order_items)


def delivery_delay_histogram(spark: SparkSession, root: str) -> DataFrame:
    return A.delivery_delay_histogram(Marketplace(spark, root).fact_orders)


def seller_review_distribution(spark: SparkSession, root: str) -> DataFrame:
    m = Marketplace(spark, root)
    return A.seller_review_distribution(m.raw("order_lines"), m.fact_reviews)


def order_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.order_status_counts(Marketplace(spark, root).raw("order_headers"))


def review_tie_orders(spark: SparkSession, root: str) -> DataFrame:
    return A.review_tie_orders(Marketplace(spark, root).raw("order_reviews"))


def conflicting_order_versions(spark: SparkSession, root: str) -> DataFrame:
    return A.conflicting_order_versions(Marketplace(spark, root).raw("order_headers"))


def overdue_open_orders(spark: SparkSession, root: str, as_of=OVERDUE_AS_OF) -> DataFrame:
    return A.overdue_open_orders(Marketplace(spark, root).raw("order_headers"), as_of)


def seller_rank_in_state(spark: SparkSession, root: str) -> DataFrame:
    return A.seller_rank_in_state(Marketplace(spark, root).seller_kpis)


def seller_shipping_sla(spark: SparkSession, root: str) -> DataFrame:
    m = Marketplace(spark, root)
    return A.seller_shipping_sla(m.raw("order_lines"), m.raw("order_headers"))


def late_delivery_causes(spark: SparkSession, root: str) -> DataFrame:
    m = Marketplace(spark, root)
    return delays.late_delivery_causes(m.raw("order_headers"), m.raw("order_lines"), m.raw("merchants"))


def seller_sales_alarms(spark: SparkSession, root: str) -> DataFrame:
    m = Marketplace(spark, root)
    return alarms.seller_sales_alarms(m.raw("order_headers"), m.raw("order_lines"))


def seller_cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    return A.seller_cohort_activity(Marketplace(spark, root).fact_order_items)
