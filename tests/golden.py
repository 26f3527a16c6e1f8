"""A tiny hand-made marketplace whose expected results were worked out by hand.

All ids, places and amounts are made up for the tests. Odd rows on purpose: a line
whose order is absent (o9), an unknown seller (s9) and product (p9), an idle seller
(s4), a delivery one minute past midnight-to-midnight boundaries, a missing estimate
(o5), a cancelled undelivered order (o3), two reviews tied on date (o4) and a review
with no date (o5).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mercato.schemas import RAW_DDL, raw_schema


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def money(s):
    return Decimal(s) if s is not None else None


HEADERS = [
    # order, customer, status, purchased, delivered, estimated
    ("o1", "c1", "delivered", "2018-01-01 23:00:00", "2018-01-05 01:00:00", "2018-01-10 00:00:00"),
    ("o2", "c2", "delivered", "2018-01-07 10:00:00", "2018-01-15 14:00:00", "2018-01-15 00:00:00"),
    ("o3", "c1", "canceled", "2018-02-01 09:00:00", None, "2018-02-20 00:00:00"),
    ("o4", "c2", "delivered", "2018-02-02 08:00:00", "2018-02-10 00:00:00", "2018-02-10 00:00:00"),
    ("o5", "c1", "delivered", "2018-01-20 12:00:00", "2018-01-25 12:00:00", None),
]
LINES = [
    ("o1", 1, "p1", "s1", "100.00", "10.00"),
    ("o1", 2, "p1", "s1", "100.00", "10.00"),
    ("o1", 3, "p2", "s2", "50.00", "5.00"),
    ("o2", 1, "p2", "s1", "40.00", "4.00"),
    ("o3", 1, "p3", "s3", "30.00", "3.00"),
    ("o4", 1, "p9", "s2", "20.00", "2.00"),
    ("o5", 1, "p1", "s9", "10.00", "1.00"),
    ("o9", 1, "p1", "s1", "999.00", "9.00"),
]
PAYMENTS = [("o1", 1, "200.00"), ("o1", 2, "75.00"), ("o2", 1, "44.00")]
REVIEWS = [
    ("r1", "o1", 2, "2018-01-06 00:00:00"),
    ("r2", "o1", 5, "2018-01-08 00:00:00"),
    ("r3", "o2", 2, "2018-01-16 00:00:00"),
    ("r4", "o4", 3, "2018-02-11 00:00:00"),
    ("r5", "o4", 4, "2018-02-11 00:00:00"),
    ("r6", "o5", 5, None),
    ("r7", "o5", 3, "2018-01-26 00:00:00"),
]
SHOPPERS = [("c1", "u1", "01310", "sao paulo", "SP"), ("c2", "u1", "22041", "rio de janeiro", "RJ")]
MERCHANTS = [
    ("s1", "01037", "sao paulo", "SP"),
    ("s2", "20010", "rio de janeiro", "RJ"),
    ("s3", "13023", "campinas", "SP"),
    ("s4", "30110", "belo horizonte", "MG"),
]
PRODUCTS = [("p1", "beleza", 200, 10, 5, 8), ("p2", "jogos", 900, 30, 10, 20), ("p3", None, None, None, None, None)]
CATEGORIES = [("beleza", "beauty")]


def _frame(spark, name, rows):
    schema = raw_schema(name)
    names = [f.name for f in schema.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


def raw_tables(spark) -> dict:
    """The golden exports as DataFrames with the raw schemas."""
    t = {
        "order_headers": [
            dict(
                order_id=o,
                customer_id=c,
                order_status=s,
                order_purchase_timestamp=ts(p),
                order_delivered_customer_date=ts(d),
                order_estimated_delivery_date=ts(e),
            )
            for o, c, s, p, d, e in HEADERS
        ],
        "order_lines": [
            dict(order_id=o, order_item_id=i, product_id=p, seller_id=s, price=money(pr), freight_value=money(f))
            for o, i, p, s, pr, f in LINES
        ],
        "order_payments": [
            dict(order_id=o, payment_sequential=q, payment_type="credit_card", payment_installments=1, payment_value=money(v))
            for o, q, v in PAYMENTS
        ],
        "order_reviews": [
            dict(review_id=r, order_id=o, review_score=s, review_creation_date=ts(d)) for r, o, s, d in REVIEWS
        ],
        "shoppers": [
            dict(customer_id=a, customer_unique_id=b, customer_zip_code_prefix=z, customer_city=c, customer_state=s)
            for a, b, z, c, s in SHOPPERS
        ],
        "merchants": [
            dict(seller_id=a, seller_zip_code_prefix=z, seller_city=c, seller_state=s) for a, z, c, s in MERCHANTS
        ],
        "products": [
            dict(
                product_id=p,
                product_category_name=c,
                product_weight_g=w,
                product_length_cm=ln,
                product_height_cm=h,
                product_width_cm=wd,
            )
            for p, c, w, ln, h, wd in PRODUCTS
        ],
        "category_names": [dict(product_category_name=a, product_category_name_english=b) for a, b in CATEGORIES],
    }
    return {name: _frame(spark, name, t[name]) for name in RAW_DDL}
