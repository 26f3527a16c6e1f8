"""CSV exports with awkward formatting, and jobs over empty inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mercato.operators import kpis as K
from mercato.operators import star
from mercato.sources.raw import missing_columns, read_csv_table
from tests import golden

# Made-up seller rows: a byte-order mark before the header, an extra column, columns in
# another order, a quoted city with a line break and doubled quotes, padding, a zip
# prefix with a leading zero and an empty (null) state.
SELLERS_CSV = (
    "﻿seller_city,seller_id,note,seller_state,seller_zip_code_prefix\n"
    '"sao ""velha""\npaulo",s1,x,SP,01037\n'
    '"  campinas ",s2,y,,13023\n'
)

# Made-up order rows with zoneless timestamps and empty (null) dates.
ORDERS_CSV = (
    "order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,"
    "order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date\n"
    "o1,c1,delivered,2018-01-01 23:00:00,,,2018-01-05 01:00:00,2018-01-10 00:00:00\n"
)


def test_awkward_csv_reads_back_exactly(spark, tmp_path):
    path = tmp_path / "sellers.csv"
    path.write_text(SELLERS_CSV, encoding="utf-8")
    rows = {r["seller_id"]: r for r in read_csv_table(spark, str(path), "merchants").collect()}
    assert rows["s1"]["seller_city"] == 'sao "velha"\npaulo'
    assert rows["s1"]["seller_zip_code_prefix"] == "01037"
    assert rows["s2"]["seller_city"] == "  campinas "
    assert rows["s2"]["seller_state"] is None
    assert missing_columns(spark, str(path), "merchants") == []


def test_csv_timestamps_and_missing_columns(spark, tmp_path):
    path = tmp_path / "orders.csv"
    path.write_text(ORDERS_CSV, encoding="utf-8")
    r = read_csv_table(spark, str(path), "order_headers").first()
    assert r["order_purchase_timestamp"] == dt.datetime(2018, 1, 1, 23, 0)
    assert r["order_approved_at"] is None
    bad = tmp_path / "bad.csv"
    bad.write_text("order_id,customer_id\no1,c1\n", encoding="utf-8")
    assert "order_status" in missing_columns(spark, str(bad), "order_headers")


def test_empty_inputs(spark):
    raw = {n: df.limit(0) for n, df in golden.raw_tables(spark).items()}
    built = star.build_star(raw)
    assert all(df.count() == 0 for df in built.values())
    kpis = K.seller_kpis(built["fact_order_items"], built["dim_seller"], built["fact_reviews"])
    assert kpis.count() == 0
    h = K.headline_kpis(kpis, built["fact_order_items"], built["fact_reviews"]).collect()
    assert [tuple(x) for x in h] == [(0, None, None)]
    assert K.revenue_by_seller(built["fact_order_items"], "2018-01-01", "2018-02-01").count() == 0


def test_payment_totals_are_exact(spark):
    built = star.build_star(golden.raw_tables(spark))
    total = built["fact_payments"].agg({"total_payment_value": "sum"}).first()[0]
    assert total == Decimal("319.00")
