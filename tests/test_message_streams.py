"""Streams of messages about orders, stopped and started again between their parts.

All messages are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from mercato.streaming import activity, alerts, matching

START = dt.datetime(2022, 3, 1)
LINES = "order_id string, order_item_id int, seller_id string, price decimal(10,2), freight_value decimal(10,2), arrived_at timestamp_ntz"
ORDERS = "order_id string, order_purchase_timestamp timestamp_ntz, arrived_at timestamp_ntz"
MESSAGES = "order_id string, sent_at timestamp_ntz, order_status string, promised_at timestamp_ntz, delivered_at timestamp_ntz"


def at(day: float) -> dt.datetime:
    return START + dt.timedelta(days=day)


def add(spark, folder: str, rows: list[tuple], schema: str):
    """Add a file to a folder and return the folder as a stream."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(schema).parquet(folder)


def test_lines_and_orders_wait_for_each_other(spark, tmp_path):
    def line(order, number, day, price="5.00"):
        return (order, number, "s", price and Decimal(price), Decimal("1.00"), at(day))

    parts = [
        # a: the line comes first; b: the order does; c has no order; d: twelve days apart.
        ([line("a", 1, 0), line("c", 1, 0.5), line("d", 1, 1)], [("b", at(-1), at(0)), ("b", at(-1), at(2))]),
        ([line("b", 1, 5), line("b", 1, 5), line("b", 2, 6, None)], [("a", at(4), at(6)), ("a", at(3), at(5))]),
        ([line("end of lines", 1, 60)], [("d", at(12), at(13)), ("end of orders", at(60), at(60))]),
    ]
    for lines, orders in parts:
        left, right = add(spark, f"{tmp_path}/lines", lines, LINES), add(spark, f"{tmp_path}/orders", orders, ORDERS)
        matching.match_lines_to_orders(left, right, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    found = {(r.order_id, r.order_item_id): r for r in matching.read_matched_lines(spark, f"{tmp_path}/out").collect()}
    assert {k: (r.order_purchase_timestamp, r.order_arrived_at) for k, r in found.items()} == {
        ("a", 1): (at(3), at(5)), ("b", 1): (at(-1), at(0)), ("b", 2): (at(-1), at(0)),
    }
    assert found["b", 2].price is None and found["a", 1].price == Decimal("5.00")
    assert {r.order_id for r in matching.read_unmatched_lines(spark, f"{tmp_path}/out").collect()} == {"c", "d"}


def test_alerts_are_raised_by_time_alone_and_closed_on_delivery(spark, tmp_path):
    def placed(order, day, promised, status="shipped"):
        return (order, at(day), status, promised and at(promised), None)

    def delivered(order, day):
        return (order, at(day), None, None, at(day))

    def clock(day):
        return [("clock", at(day) + dt.timedelta(hours=1), None, None, None)]

    parts = [
        ([placed("late", 0, 5), placed("late", 0, 5), placed("never", 1, 6), placed("good", 1, 9), placed("none", 1, None)], 2, {}),
        # No message but the clock's: the dates of two orders pass.
        ([placed("off", 3, 7, " Canceled "), placed("moved", 3, 6)], 8, {"late": (5, None), "never": (6, None), "moved": (6, None)}),
        ([delivered("good", 8.5), delivered("late", 9), placed("moved", 9, 30)], 12, {"late": (5, 9), "never": (6, None)}),
        ([delivered("none", 13), placed("never", 13, 6)], 20, {"late": (5, 9), "never": (6, None)}),
    ]
    for messages, day, expected in parts:
        stream = add(spark, f"{tmp_path}/messages", messages + clock(day), MESSAGES)
        alerts.overdue_alerts(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        found = {r.order_id: (r.promised_at, r.resolved_at) for r in alerts.read_overdue_alerts(spark, f"{tmp_path}/out").collect()}
        assert found == {o: (at(p), r and at(r)) for o, (p, r) in expected.items()}


def test_alert_timers_leave_the_state_store_once_their_date_has_passed(spark, tmp_path):
    clock = ("clock", at(10), None, None, None)
    messages = [(f"o{i}", at(0), "shipped", at(2 + i), None) for i in range(20)]
    stream = add(spark, f"{tmp_path}/messages", [*messages, clock], MESSAGES)
    query = alerts.overdue_alerts(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    # Dates up to the tenth day, less an hour, have passed: eight of twenty.
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 12
    assert alerts.read_overdue_alerts(spark, f"{tmp_path}/out").count() == 8


def test_silent_orders_are_forgotten_unless_they_have_an_alert(spark):
    def known(order, promised, delivered, passed, sent):
        return (order, at(promised), delivered and at(delivered), False, passed and at(passed), at(sent))

    rows = [known("new", 95, 94, None, 100), known("old", 5, 4, 5, 4), known("alert", 5, None, 5, 0), known("far", 200, None, None, 0)]
    kept = alerts.remembered_orders(30)(spark.createDataFrame(rows, alerts.KNOWN))
    assert {r.order_id for r in kept.collect()} == {"new", "alert", "far"}


@pytest.mark.parametrize("turned", [False, True])
def test_active_periods_do_not_depend_on_the_order_of_arrival(spark, tmp_path, turned):
    times = {"a": 0, "b": 29.9, "c": 59.9, "d": 80, "e": 109, "f": 95}
    rows = [(order, at(day), at(200 + i)) for i, (order, day) in enumerate(times.items())]
    rows = [*rows, rows[0]]
    sellers = spark.createDataFrame([(o, "s") for o in times] + [("a", "t"), ("b", None)], "order_id string, seller_id string")
    for part in (rows[3:], rows[:3]) if turned else (rows[:5], rows[5:]):
        stream = add(spark, f"{tmp_path}/orders", part, ORDERS)
        activity.stream_seller_sales(stream, sellers, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    found = sorted(tuple(r) for r in activity.read_active_periods(spark, f"{tmp_path}/out").collect())
    # Exactly thirty days end a period.
    assert found == [("s", at(0), at(29.9), 2), ("s", at(59.9), at(109), 4), ("t", at(0), at(0), 1)]
