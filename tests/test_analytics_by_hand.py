"""Analytic reports on the hand-made marketplace, against results worked out by hand.

Changed and added rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercato.operators import analytics as A
from mercato.operators import star
from mercato.operators.alarms import seller_sales_alarms
from mercato.operators.delays import late_delivery_causes
from tests import golden

D = Decimal
JAN, FEB = dt.date(2018, 1, 1), dt.date(2018, 2, 1)


@pytest.fixture(scope="module")
def raw(spark):
    return golden.raw_tables(spark)


@pytest.fixture(scope="module")
def built(raw):
    return star.build_star(raw)


def found(df):
    return {tuple(r) for r in df.collect()}


def at(text):
    return F.lit(text).cast("timestamp_ntz")


def test_flows_between_states(raw, built):
    flows = A.seller_customer_state_flows(built["fact_order_items"], raw["merchants"], raw["order_headers"], raw["shoppers"])
    assert found(flows) == {
        ("SP", "SP", 3, D(253), 2 / 3, -5.0),
        ("SP", "RJ", 1, D(44), 0.0, 0.0),
        ("RJ", "SP", 1, D(55), 1.0, -5.0),
        ("RJ", "RJ", 1, D(22), 1.0, 0.0),
    }


def test_calendar_has_every_day(raw, built):
    days = A.daily_order_calendar(built["dim_date"], raw["order_headers"], built["fact_order_items"]).drop("day_of_week")
    sold = {(1, 1): (1, 3, D(275)), (1, 7): (1, 1, D(44)), (1, 20): (1, 1, D(11)), (2, 1): (1, 1, D(33)), (2, 2): (1, 1, D(22))}
    every = [JAN + dt.timedelta(days=n) for n in range(33)]
    assert found(days) == {(day, *sold.get((day.month, day.day), (0, 0, D(0)))) for day in every}


def test_states_months_and_delays(raw, built):
    items = built["fact_order_items"]
    assert found(A.seller_state_summary(items, raw["merchants"])) == {("SP", 2, 4, D(297), 0.5, 3), ("RJ", 1, 2, D(77), 1.0, 2)}
    assert found(A.on_time_trend_by_month(items)) == {(JAN, 5, 5, 0.6, -3.75), (FEB, 2, 1, 0.5, 0.0)}
    assert found(A.delivery_delay_histogram(built["fact_orders"])) == {(-5, 1), (0, 2)}
    assert found(A.seller_cohort_activity(items)) == {(JAN, 0, 3), (JAN, 1, 1), (FEB, 0, 1)}


def test_repeat_buyers(raw):
    people = raw["shoppers"].withColumn("customer_unique_id", F.when(F.col("customer_id") == "c1", "u1").otherwise("u2"))
    once = raw["order_headers"].where("order_id <> 'o4'")
    assert found(A.customer_repeat_purchases(once, people.union(people))) == {
        ("u1", 3, dt.datetime(2018, 1, 1, 23), dt.datetime(2018, 2, 1, 9), True),
        ("u2", 1, dt.datetime(2018, 1, 7, 10), dt.datetime(2018, 1, 7, 10), False),
    }


def test_payments_beside_items(spark, raw):
    more = [("o2", 2, "1.00"), ("o4", 1, "20.99"), ("o7", 1, "5.00"), ("o7", 1, "5.00")]
    rows = [(o, n, "voucher", 1, D(v)) for o, n, v in more]
    payments = raw["order_payments"].union(spark.createDataFrame(rows, raw["order_payments"].schema))
    assert found(A.payment_mismatch_orders(raw["order_lines"], payments)) == {
        ("o3", D(33), None, None),
        ("o4", D(22), D("20.99"), D("-1.01")),
        ("o5", D(11), None, None),
        ("o7", None, D(5), None),
        ("o9", D(1008), None, None),
    }


def test_reviews(raw, built):
    scores = A.seller_review_distribution(raw["order_lines"], built["fact_reviews"])
    assert found(scores) == {("s1", 5, 1), ("s1", 2, 1), ("s2", 5, 1), ("s2", 4, 1), ("s9", 3, 1)}
    assert found(A.review_tie_orders(raw["order_reviews"])) == {("o4", dt.datetime(2018, 2, 11), 3, 4, 2)}


def test_order_versions_and_open_orders(raw):
    headers = raw["order_headers"]
    copy = headers.where("order_id = 'o1'")
    shipped = headers.where("order_id = 'o2'").withColumn("order_status", F.lit("Shipped "))
    twice = headers.union(copy).union(shipped)
    assert found(A.order_status_counts(twice)) == {("delivered", 5, 4), ("canceled", 1, 1), ("shipped", 1, 1)}
    versions = {(r.order_id, r.header_rows, r.versions, tuple(r.statuses)) for r in A.conflicting_order_versions(twice).collect()}
    assert versions == {("o1", 2, 1, ("delivered",)), ("o2", 2, 2, ("Shipped ", "delivered"))}

    assert found(A.overdue_open_orders(headers, "2018-03-01")) == set()
    resumed = headers.withColumn("order_status", F.lit("shipped"))
    assert found(A.overdue_open_orders(resumed, "2018-03-01")) == {("o3", dt.datetime(2018, 2, 20), 9)}
    assert found(A.overdue_open_orders(resumed, "2018-02-20")) == set()


def test_late_handovers(raw):
    limit = F.when(F.col("order_item_id") == 1, at("2018-01-02 00:00:00")).otherwise(at("2018-01-03 00:00:00"))
    lines = raw["order_lines"].withColumn("shipping_limit_date", limit)
    handed = F.when(F.col("order_id") != "o5", at("2018-01-03 00:00:00"))
    headers = raw["order_headers"].withColumn("order_delivered_carrier_date", handed)
    assert found(A.seller_shipping_sla(lines, headers)) == {("s1", 3, 2, 2 / 3), ("s2", 2, 1, 0.5), ("s3", 1, 1, 1.0)}


def test_causes_of_late_deliveries(spark, raw):
    promised = dt.datetime(2018, 1, 10)

    def day(n):
        return None if n is None else promised + dt.timedelta(days=n)

    # Order, hand-over and arrival, in days from the promised date; each part is due two days before it.
    orders = [("a", -3, 2), ("b", -2, 2), ("c", -1, 2), ("d", 0, 2), ("e", 1, 2), ("f", None, 2), ("g", 1, 0), ("h", 0, None)]
    cols = ["order_id", "order_purchase_timestamp", "order_delivered_carrier_date", "order_delivered_customer_date"]
    headers = spark.createDataFrame(
        [(o, day(-9), day(handed), day(arrived)) for o, handed, arrived in orders],
        f"{cols[0]} string, " + ", ".join(f"{c} timestamp_ntz" for c in cols[1:]),
    ).withColumn("order_estimated_delivery_date", F.lit(promised).cast("timestamp_ntz"))
    lines = [(o, "s1", day(due)) for o, *_ in orders for due in (-4, -2)] + [("a", "s9", day(-4)), ("b", None, day(-2)), ("c", "s2", None)]
    lines = spark.createDataFrame(lines, "order_id string, seller_id string, shipping_limit_date timestamp_ntz")
    assert found(late_delivery_causes(headers, lines, raw["merchants"])) == {
        (JAN, "SP", "carrier", 2, 2.0),
        (JAN, "SP", "both", 1, 2.0),
        (JAN, "SP", "seller", 2, 2.0),
        (JAN, "SP", "unknown", 1, 2.0),
        (JAN, None, "both", 1, 2.0),
        (JAN, "RJ", "unknown", 1, 2.0),
    }


def test_weeks_out_of_a_sellers_usual_range(spark):
    monday = dt.datetime(2018, 1, 1)
    # Orders per week. The second seller starts late and has too few weeks; the third sells little.
    weekly = {"s1": [20] * 8 + [20, 34, 0, 20, 5], "s2": [0] * 6 + [9] * 6 + [90], "s3": [0, 1, 0, 0, 0, 0, 0, 0, 0, 3, 4, 0, 0]}
    sales = [(f"{s}-{w}-{i}", s, monday + dt.timedelta(weeks=w, hours=i)) for s, n in weekly.items() for w, k in enumerate(n) for i in range(k)]
    headers = spark.createDataFrame([(o, t) for o, _, t in sales] * 2, "order_id string, order_purchase_timestamp timestamp_ntz")
    lines = spark.createDataFrame([(o, s) for o, s, _ in sales] * 2 + [("s1-0-0", None)], "order_id string, seller_id string")

    def week(n):
        return (monday + dt.timedelta(weeks=n)).date()

    # The last week isn't over. After the surge of week 9, 20 orders less are still a drop.
    assert found(seller_sales_alarms(headers, lines)) == {
        ("s1", week(9), "surge", 34, 20.0),
        ("s1", week(10), "drop", 0, 21.75),
        ("s3", week(10), "surge", 4, 3 / 8),
    }
    assert seller_sales_alarms(headers.limit(0), lines).count() == 0
