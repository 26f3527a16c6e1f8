"""Operators on the hand-made marketplace against hand-computed answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from mercato.operators import analytics as A
from mercato.operators import kpis as K
from mercato.operators import quality as Q
from mercato.operators import reports as R
from mercato.operators import star
from tests import golden


@pytest.fixture(scope="module")
def raw(spark):
    return golden.raw_tables(spark)


@pytest.fixture(scope="module")
def built(raw):
    return star.build_star(raw)


def test_fact_orders(built):
    rows = {
        r["order_id"]: (r["delivery_delay_days"], r["delivered_on_time"], r["fulfillment_days"])
        for r in built["fact_orders"].collect()
    }
    assert rows == {
        "o1": (-5, True, 4),
        "o2": (0, False, 8),
        "o3": (None, None, None),
        "o4": (0, True, 8),
        "o5": (None, False, 5),
    }


def test_items_reviews_payments_products(built):
    assert built["fact_order_items"].count() == 7
    assert {r["order_id"]: r["review_score"] for r in built["fact_reviews"].collect()} == {
        "o1": 5,
        "o2": 2,
        "o4": 4,
        "o5": 3,
    }
    assert {r["order_id"]: (r["total_payment_value"], r["payment_row_count"]) for r in built["fact_payments"].collect()} == {
        "o1": (Decimal("275.00"), 2),
        "o2": (Decimal("44.00"), 1),
    }
    assert {r["product_id"]: r["category_english"] for r in built["dim_product"].collect()} == {
        "p1": "beauty",
        "p2": "jogos",
        "p3": None,
    }


def test_fact_reviews_is_idempotent(built):
    again = star.fact_reviews(built["fact_reviews"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, built["fact_reviews"].collect()))


def test_dim_date(built):
    rows = built["dim_date"].orderBy("date_key").collect()
    assert len(rows) == 33
    assert rows[0]["date_key"] == dt.date(2018, 1, 1) and rows[-1]["date_key"] == dt.date(2018, 2, 2)
    assert {r["date_key"]: r["day_of_week"] for r in rows}[dt.date(2018, 1, 7)] == 0


def _kpis(built):
    return K.seller_kpis(built["fact_order_items"], built["dim_seller"], built["fact_reviews"])


def test_seller_kpis(built):
    got = {r["seller_id"]: r for r in _kpis(built).collect()}
    assert set(got) == {"s1", "s2", "s3"}
    s1, s2, s3 = got["s1"], got["s2"], got["s3"]
    assert (s1["order_count"], s1["total_revenue"]) == (2, Decimal("264.00"))
    assert s1["avg_item_price"] == pytest.approx(80) and s1["on_time_rate"] == pytest.approx(2 / 3)
    assert s1["avg_delay_days"] == pytest.approx(-10 / 3) and s1["avg_review_score"] == pytest.approx(4.0)
    assert (s2["order_count"], s2["total_revenue"]) == (2, Decimal("77.00"))
    assert (s2["avg_item_price"], s2["on_time_rate"], s2["avg_delay_days"], s2["avg_review_score"]) == (35, 1, -2.5, 4.5)
    assert (s3["order_count"], s3["total_revenue"], s3["avg_item_price"], s3["on_time_rate"]) == (1, Decimal("33.00"), 30, 0)
    assert s3["avg_delay_days"] is None and s3["avg_review_score"] is None


def test_repeated_seller_row_repeats_items(built, spark):
    sellers = built["dim_seller"].unionByName(built["dim_seller"].where("seller_id = 's1'"))
    s1 = K.seller_kpis(built["fact_order_items"], sellers, built["fact_reviews"]).where("seller_id = 's1'").collect()
    assert len(s1) == 1
    assert s1[0]["total_revenue"] == Decimal("528.00") and s1[0]["order_count"] == 2
    assert s1[0]["avg_item_price"] == pytest.approx(80)


def test_headline_and_fulfillment(built):
    h = K.headline_kpis(_kpis(built), built["fact_order_items"], built["fact_reviews"]).first()
    assert h["sellers_with_kpis"] == 3
    assert h["overall_on_time_rate"] == pytest.approx(4 / 7) and h["overall_review_score"] == pytest.approx(3.5)
    items, sellers = built["fact_order_items"], built["dim_seller"]
    for state in (None, ""):
        a = R.fulfillment_summary(items, sellers, state).first()
        assert (a["scope"], a["order_count"]) == ("all", 7)
        assert a["on_time_rate"] == pytest.approx(4 / 7) and a["avg_delay_days"] == pytest.approx(-3)
    sp = R.fulfillment_summary(items, sellers, "SP").first()
    assert sp["on_time_rate"] == pytest.approx(0.5) and sp["avg_delay_days"] == pytest.approx(-10 / 3)
    assert sp["order_count"] == 3
    for state in ("MG", "sp"):
        r = R.fulfillment_summary(items, sellers, state).first()
        assert (r["scope"], r["on_time_rate"], r["avg_delay_days"], r["order_count"]) == (state, None, None, 0)


def test_date_range_revenue(built):
    got = {r["seller_id"]: (r["revenue"], r["n"]) for r in K.revenue_by_seller(built["fact_order_items"], "2018-01-01", "2018-02-01").collect()}
    assert got == {
        "s1": (Decimal("264.00"), 3),
        "s2": (Decimal("55.00"), 1),
        "s3": (Decimal("33.00"), 1),
        "s9": (Decimal("11.00"), 1),
    }


def test_top_sellers_and_errors(built):
    kpis = _kpis(built)
    assert [r["seller_id"] for r in R.top_sellers(kpis, 10, "avg_review_score").collect()] == ["s2", "s1", "s3"]
    assert [r["seller_id"] for r in R.top_sellers(kpis, 10, "order_count").collect()] == ["s1", "s2", "s3"]
    assert R.top_sellers(kpis, 0).count() == 0
    with pytest.raises(ValueError):
        R.top_sellers(kpis, 101)
    with pytest.raises(ValueError):
        R.top_sellers(kpis, -1)
    with pytest.raises(ValueError):
        R.top_sellers(kpis, 10, "avg_item_price")
    with pytest.raises(KeyError):
        R.require_seller(kpis, "s9")
    assert len(R.require_seller(kpis, "s1")) == 1


def test_quality_checks(raw, built, spark):
    orphans = {r["key_name"]: r["orphans"] for r in Q.orphan_keys(built["fact_order_items"], raw["merchants"], raw["products"]).collect()}
    assert orphans == {"seller_id": 1, "product_id": 1}
    dups = {r["key_name"]: r["duplicates"] for r in Q.duplicate_keys(raw["order_headers"], raw["merchants"]).collect()}
    assert dups == {"order_id": 0, "seller_id": 0}
    extra = spark.createDataFrame([("s1", None, None, None), (None, None, None, None)], raw["merchants"].schema)
    dups = {r["key_name"]: r["duplicates"] for r in Q.duplicate_keys(raw["order_headers"], raw["merchants"].unionByName(extra)).collect()}
    assert dups["seller_id"] == 2
    with pytest.raises(AssertionError):
        Q.assert_checks(Q.orphan_keys(built["fact_order_items"], raw["merchants"], raw["products"]).selectExpr(
            "concat('orphan_', key_name) AS check_name", "orphans AS value"))


def test_empty_orders_give_empty_calendar(raw):
    assert star.dim_date(raw["order_headers"].limit(0)).count() == 0


def test_categories(built):
    rows = A.category_revenue(built["fact_order_items"], built["dim_product"]).collect()
    found = {r["category_english"]: (r["revenue"], r["item_rows"], r["order_count"]) for r in rows}
    assert found == {"beauty": (Decimal("231.00"), 3, 2), "jogos": (Decimal("99.00"), 2, 2), None: (Decimal("33.00"), 1, 1)}
    shares = {r["category_english"]: r["avg_freight_share"] for r in rows}
    assert shares == pytest.approx({"beauty": 21 / 231, "jogos": 9 / 99, None: 3 / 33})


def test_delivery_by_seller_and_category(built):
    rows = A.seller_delivery_by_category(built["fact_order_items"], built["dim_product"]).collect()
    assert {(r["seller_id"], r["category_english"]): tuple(r)[2:] for r in rows} == {
        ("s1", "beauty"): (2, 0, 1.0, -5.0),
        ("s1", "jogos"): (1, 1, 0.0, 0.0),
        ("s2", "jogos"): (1, 0, 1.0, -5.0),
        ("s3", None): (1, 0, 0.0, None),
        ("s9", "beauty"): (1, 1, 0.0, None),
    }
