"""Typed loads refuse bad rows; the quarantine path sets them aside instead."""

from __future__ import annotations

import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercato.functions.columns import round_ratio_half_away
from mercato.operators import star
from mercato.plans.warehouse_jobs import load_clean_rows
from tests import golden


def _sellers(spark, rows):
    """Seller rows made up for the tests."""
    return spark.createDataFrame(rows, "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string")


def test_round_half_away_from_zero_is_exact(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (2469, 20000), (1, 3), (-5, 2), (7, 0)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio_half_away("n", "d", 2)).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.12"), Decimal("0.33"), Decimal("-2.50"), None]
    got4 = [r[0] for r in df.select(round_ratio_half_away("n", "d", 4)).collect()]
    assert got4[2] == Decimal("0.1235")


def test_bad_rows_of_several_tables_are_set_aside_and_the_rest_is_loaded(spark, tmp_path):
    """The faulty rows are made up for the test."""
    built = star.build_star(golden.raw_tables(spark))
    sellers = built["dim_seller"]
    long_state = sellers.limit(1).withColumns({"seller_id": F.lit("bad"), "seller_state": F.lit("much too long")})
    tables = {
        "dim_seller": sellers.union(long_state).union(sellers.limit(1).withColumn("seller_id", F.lit(None).cast("string"))),
        "fact_payments": built["fact_payments"].union(spark.sql("SELECT 'dear', CAST(1e12 AS decimal(20,2)), 1L")),
        "fact_reviews": built["fact_reviews"],
    }
    db = f"quarantine_{uuid.uuid4().hex[:8]}"
    found = load_clean_rows(spark, tables, db, str(tmp_path), 2)
    assert {tuple(r) for r in found.collect()} == {
        ("dim_seller", "too_long", "bad", "seller_state"),
        ("dim_seller", "null_key", None, "seller_id"),
        ("fact_payments", "overflow", "dear", "total_payment_value"),
    }
    assert {n: spark.table(f"{db}.{n}").count() for n in tables} == {n: built[n].count() for n in tables}
