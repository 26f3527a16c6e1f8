"""Reports on prices, settlement, buyers, cities and baskets over one folder of raw
exports, with the SQL statements that say the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import month_start
from mercato.operators import baskets as B
from mercato.operators import buyers, cities, price_moves, settlement
from mercato.plans.inputs import Marketplace
from mercato.plans.star_jobs import with_star
from mercato.session import run_folder
from mercato.sources.staging import read_table, write_table

_ORDER_TIMES = "SELECT order_id, MIN(order_purchase_timestamp) AS sold_at FROM order_headers GROUP BY order_id"

PRODUCT_PRICE_CHANGES_SQL = f"""
WITH sales AS (SELECT DISTINCT l.*, o.sold_at FROM order_lines l JOIN ({_ORDER_TIMES}) o USING (order_id)
               WHERE l.price IS NOT NULL),
times AS (SELECT product_id, sold_at, MAX(price) AS price FROM sales GROUP BY ALL),
previous AS (SELECT product_id, sold_at,
                    LAG(price) OVER (PARTITION BY product_id ORDER BY sold_at) AS previous_price,
                    LAG(sold_at) OVER (PARTITION BY product_id ORDER BY sold_at) AS previous_sold_at
             FROM times)
SELECT s.product_id, s.order_id, s.order_item_id, s.seller_id, s.sold_at, s.price, p.previous_price, p.previous_sold_at
FROM sales s JOIN previous p ON s.product_id = p.product_id AND s.sold_at = p.sold_at
WHERE p.previous_price <> s.price
"""

REVENUE_CUBE_SQL = with_star("""
SELECT grouping(state) = 0 AS by_state, grouping(category) = 0 AS by_category, grouping(month) = 0 AS by_month,
       state AS seller_state, category AS category_english, month,
       CAST(SUM(item_total) AS DECIMAL(38,2)) AS revenue, COUNT(*) AS item_rows, COUNT(DISTINCT order_id) AS order_count
FROM (SELECT i.order_id, i.item_total, s.state, COALESCE(c.product_category_name_english, p.product_category_name) AS category,
             CAST(date_trunc('month', i.purchase_date) AS DATE) AS month
      FROM fact_order_items i
      LEFT JOIN (SELECT seller_id, MIN(seller_state) AS state FROM merchants GROUP BY seller_id) s USING (seller_id)
      LEFT JOIN products p USING (product_id)
      LEFT JOIN category_names c USING (product_category_name))
GROUP BY CUBE (state, category, month)
""")

SELLER_MONTHLY_STATEMENT_SQL = f"""
WITH sales AS (SELECT order_id, seller_id, SUM(COALESCE(price, 0) + COALESCE(freight_value, 0)) AS sales
               FROM (SELECT DISTINCT * FROM order_lines) GROUP BY ALL),
paid AS (SELECT order_id, SUM(payment_value) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id),
cents AS (SELECT s.order_id, s.seller_id, o.sold_at, s.sales, CAST(s.sales * 100 AS HUGEINT) AS part,
                 CAST(COALESCE(p.paid, 0) * 100 AS HUGEINT) AS paid,
                 SUM(CAST(s.sales * 100 AS HUGEINT)) OVER (PARTITION BY s.order_id) AS whole
          FROM sales s JOIN ({_ORDER_TIMES}) o USING (order_id) LEFT JOIN paid p USING (order_id)),
shares AS (SELECT *, CASE WHEN whole > 0 THEN paid * part // whole ELSE 0 END AS down,
                  CASE WHEN whole > 0 THEN paid * part % whole END AS dropped FROM cents),
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY dropped DESC, seller_id NULLS LAST) AS place,
                  CASE WHEN whole > 0 THEN paid - SUM(down) OVER (PARTITION BY order_id) ELSE 0 END AS left_over FROM shares)
SELECT seller_id, CAST(date_trunc('month', sold_at) AS DATE) AS month, COUNT(*) AS order_count,
       CAST(SUM(sales) AS DECIMAL(38,2)) AS sales,
       CAST(CAST(SUM(down + CASE WHEN place <= left_over THEN 1 ELSE 0 END) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) AS received
FROM ranked GROUP BY 1, 2
"""

SECOND_PURCHASE_CURVE_SQL = f"""
WITH bought AS (SELECT DISTINCT c.customer_unique_id AS person, h.order_id, o.sold_at
                FROM order_headers h JOIN shoppers c USING (customer_id) JOIN ({_ORDER_TIMES}) o USING (order_id)
                WHERE c.customer_unique_id IS NOT NULL),
placed AS (SELECT *, row_number() OVER (PARTITION BY person ORDER BY sold_at, order_id) AS place FROM bought),
waits AS (SELECT CAST(MIN(sold_at) AS DATE) AS first, CAST(MAX(sold_at) AS DATE) AS second, COUNT(*) = 2 AS returned
          FROM placed WHERE place <= 2 GROUP BY person),
days AS (SELECT date_diff('day', first, CASE WHEN returned THEN second ELSE
                (SELECT CAST(MAX(order_purchase_timestamp) AS DATE) FROM order_headers) END) AS days, returned FROM waits),
counts AS (SELECT days, COUNT(*) AS persons, COUNT(*) FILTER (returned) AS returned FROM days GROUP BY days),
risk AS (SELECT days, CAST(SUM(persons) OVER (ORDER BY days DESC) AS BIGINT) AS at_risk, returned FROM counts)
SELECT CAST(days AS INT) AS days, at_risk, returned,
       product(1 - returned / at_risk) OVER (ORDER BY days) AS not_returned
FROM risk WHERE returned > 0
"""

CITY_NAME_MAP_SQL = r"""
WITH spellings AS (
  SELECT state, city, COUNT(*) AS row_count, lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS name
  FROM (SELECT customer_state AS state, customer_city AS city FROM shoppers
        UNION ALL SELECT seller_state, seller_city FROM merchants)
  WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY state, city),
names AS (SELECT state, name, SUM(row_count) AS weight FROM spellings GROUP BY state, name),
near AS (
  SELECT a.state, a.name, b.name AS other, b.weight FROM names a JOIN names b ON a.state = b.state
  WHERE a.name = b.name
     OR (length(a.name) = length(b.name) AND len(list_filter(range(1, length(a.name) + 1), lambda i: a.name[i] <> b.name[i])) = 1)
     OR (length(a.name) = length(b.name) + 1
         AND len(list_filter(range(1, length(a.name) + 1), lambda i: a.name[:i - 1] || a.name[i + 1:] = b.name)) > 0)
     OR (length(b.name) = length(a.name) + 1
         AND len(list_filter(range(1, length(b.name) + 1), lambda i: b.name[:i - 1] || b.name[i + 1:] = a.name)) > 0)),
best AS (SELECT state, name, other AS usual_name FROM near
         QUALIFY row_number() OVER (PARTITION BY state, name ORDER BY weight DESC, other) = 1)
SELECT state, city, row_count, usual_name FROM spellings JOIN best USING (state, name)
"""


def product_price_changes(spark: SparkSession, root: str) -> DataFrame:
    m = Marketplace(spark, root)
    return price_moves.product_price_changes(m.raw("order_lines"), m.raw("order_headers"))


def revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    m = Marketplace(spark, root)
    return settlement.revenue_cube(m.fact_order_items, m.raw("merchants"), m.dim_product)


def seller_monthly_statement(spark: SparkSession, root: str) -> DataFrame:
    m = Marketplace(spark, root)
    return settlement.seller_monthly_statement(m.raw("order_lines"), m.raw("order_headers"), m.raw("order_payments"))


def second_purchase_curve(spark: SparkSession, root: str) -> DataFrame:
    m = Marketplace(spark, root)
    return buyers.second_purchase_curve(m.raw("order_headers"), m.raw("shoppers"))


def store_daily_buyers(order_headers: DataFrame, shoppers: DataFrame, folder: str) -> None:
    """Add the buyer summaries of some orders to those stored in ``folder``.

    Earlier files stay untouched. Orders that were added before, as after a stop, change no
    estimate.
    """
    write_table(buyers.daily_buyers(order_headers, shoppers), folder, "daily_buyers", mode="append")


def buyers_by_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Estimated buyers for every range of calendar months, from stored daily summaries."""
    m, folder = Marketplace(spark, root), run_folder(spark, "buyers_by_date_range")
    store_daily_buyers(m.raw("order_headers"), m.raw("shoppers"), folder)
    summaries = read_table(spark, folder, "daily_buyers")
    found = buyers.estimated_buyers(summaries, buyers.month_ranges(summaries))
    return found.select(F.col("first_day").alias("first_month"), month_start("last_day").alias("last_month"), "est_buyers")


def city_name_map(spark: SparkSession, root: str) -> DataFrame:
    m = Marketplace(spark, root)
    places = [
        m.raw(table).select(F.col(f"{who}_state").alias("state"), F.col(f"{who}_city").alias("city"))
        for table, who in (("shoppers", "customer"), ("merchants", "seller"))
    ]
    return cities.city_name_map(*places)


def categories_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Frequent groups of categories among the baskets of all orders, stored once."""
    m, folder = Marketplace(spark, root), run_folder(spark, "categories_bought_together")
    write_table(B.order_baskets(m.fact_order_items, m.dim_product), folder, "baskets")
    return B.categories_bought_together(read_table(spark, folder, "baskets"))
