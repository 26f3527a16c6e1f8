"""Price, settlement, buyer, city and basket reports against SQL and direct counts."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from itertools import combinations

import pytest

from mercato.operators import baskets, buyers, cities
from mercato.plans import insight_jobs as IJ
from tests.oracle import assert_same_rows, duck_connection

CASES = {
    "product_price_changes": (IJ.product_price_changes, IJ.PRODUCT_PRICE_CHANGES_SQL),
    "revenue_cube": (IJ.revenue_cube, IJ.REVENUE_CUBE_SQL),
    "seller_monthly_statement": (IJ.seller_monthly_statement, IJ.SELLER_MONTHLY_STATEMENT_SQL),
    "second_purchase_curve": (IJ.second_purchase_curve, IJ.SECOND_PURCHASE_CURVE_SQL),
    "city_name_map": (IJ.city_name_map, IJ.CITY_NAME_MAP_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, root), duck_connection(root), sql)


def test_city_names_one_edit_apart_share_the_commonest(spark):
    rows = ["Bonn"] * 3 + [" bonn "] + ["Bon", "Bonm", "Bonmm", "onn", "nobn", "Köln", "Koln", "Koln", "", "a"]
    places = spark.createDataFrame([("X", c) for c in rows] + [("Y", "Bonm"), (None, "Bonn"), ("X", None)], "state string, city string")
    found = {(r.state, r.city): (r.row_count, r.usual_name) for r in cities.city_name_map(places).collect()}
    near = {c: (1, "bonn") for c in (" bonn ", "Bon", "Bonm", "onn")}
    # One step only: the usual name is not looked up again.
    other = {"Bonmm": (1, "bonm"), "nobn": (1, "nobn"), "Köln": (1, "koln"), "Koln": (2, "koln"), "": (1, ""), "a": (1, "")}
    assert found == {("X", c): v for c, v in ({"Bonn": (3, "bonn")} | near | other).items()} | {("Y", "Bonm"): (1, "bonm")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_buyer_estimates_are_close_for_every_range(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    exact = """
    WITH b AS (SELECT DISTINCT date_trunc('month', order_purchase_timestamp) AS month, customer_unique_id AS person
               FROM order_headers JOIN shoppers USING (customer_id)),
    m AS (SELECT CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month
          FROM (SELECT date_trunc('month', order_purchase_timestamp) AS month FROM order_headers))
    SELECT f.month, l.month, COUNT(DISTINCT person) FROM m f JOIN m l ON f.month <= l.month
    LEFT JOIN b ON b.month BETWEEN f.month AND l.month GROUP BY 1, 2
    """
    expected = {(f, last): n for f, last, n in duck_connection(root).execute(exact).fetchall()}
    found = {(r.first_month, r.last_month): r.est_buyers for r in IJ.buyers_by_date_range(spark, root).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[r] - n) <= 0.05 * n for r, n in expected.items())


def test_new_days_are_added_to_stored_summaries(spark, tmp_path):
    start = dt.datetime(2022, 1, 30, 12)
    orders = [(f"c{i}", start + dt.timedelta(days=i // 10)) for i in range(40)]
    headers = spark.createDataFrame(orders, "customer_id string, order_purchase_timestamp timestamp_ntz")
    people = spark.createDataFrame([(f"c{i}", f"p{i % 15}" if i < 30 else None) for i in range(40)], "customer_id string, customer_unique_id string")
    for part in (headers.limit(20), headers, headers.where("customer_id = 'c5'")):
        IJ.store_daily_buyers(part, people, str(tmp_path))
    days = [dt.date(2022, 1, 30) + dt.timedelta(days=i) for i in range(5)]
    ranges = spark.createDataFrame([(a, b) for a in days for b in days if a <= b], "first_day date, last_day date")
    found = buyers.estimated_buyers(spark.read.parquet(f"{tmp_path}/daily_buyers.parquet"), ranges).collect()
    for r in found:
        bought = {i % 15 for i in range(30) if r.first_day <= orders[i][1].date() <= r.last_day}
        assert r.est_buyers == len(bought)
    assert len(found) == 15


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_categories_equal_direct_counts(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    m = IJ.Marketplace(spark, root)
    held = [tuple(r.categories) for r in baskets.order_baskets(m.fact_order_items, m.dim_product).collect()]
    least = max(5, 0.005 * sum(len(b) >= 2 for b in held))
    counts = Counter(g for b in held for k in range(1, len(b) + 1) for g in combinations(b, k))
    expected = {g: n for g, n in counts.items() if len(g) >= 2 and n >= least}
    found = IJ.categories_bought_together(spark, root).collect()
    assert {tuple(r.categories): r.orders for r in found} == expected and len(expected) > 3
    for r in found:
        lift = r.orders / len(held)
        for category in r.categories:
            lift /= counts[category,] / len(held)
        assert r.lift == pytest.approx(lift)
