"""Jobs that clean, refresh, erase from and lay out stored tables, on the hand-made
marketplace with a few made-up rows more."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from mercato.operators import star
from mercato.operators.trends import seller_kpi_trends
from mercato.plans import pipeline as P
from mercato.plans import warehouse_jobs as WJ
from mercato.plans.clean_build import build_clean_star
from mercato.plans.erasure import erase_customers
from mercato.plans.staged_refresh import merge_orders
from mercato.schemas import STAR_TABLES
from mercato.sources import replacement
from mercato.sources.staging import MONTH, by_month, read_table, row_mismatches, write_table
from tests import golden


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def raw(spark):
    return golden.raw_tables(spark)


def test_trends_follow_a_moving_window(raw):
    built = star.build_star(raw)
    jan, feb = dt.date(2018, 1, 31), dt.date(2018, 2, 28)
    trends = seller_kpi_trends(built["fact_order_items"], built["fact_reviews"])
    assert rows(trends) == [
        ("s1", jan, 2, Decimal("264.00"), 2 / 3, 4.0, None),
        ("s1", feb, 2, Decimal("264.00"), 2 / 3, 4.0, 2 / 3),
        ("s2", jan, 1, Decimal("55.00"), 1.0, 5.0, None),
        ("s2", feb, 2, Decimal("77.00"), 1.0, 4.5, 1.0),
        ("s3", feb, 1, Decimal("33.00"), 0.0, None, None),
        ("s9", jan, 1, Decimal("11.00"), 0.0, 3.0, None),
        ("s9", feb, 1, Decimal("11.00"), 0.0, 3.0, 0.0),
    ]
    short = seller_kpi_trends(built["fact_order_items"], built["fact_reviews"], days=30)
    assert [r[:3] + r[6:] for r in rows(short)] == [
        ("s1", jan, 1, None),
        ("s2", feb, 1, None),
        ("s3", feb, 1, None),
        ("s9", jan, 1, None),
    ]


def test_clean_build_counts_each_order_and_line_once(spark, raw, tmp_path):
    first = raw["order_headers"].where("order_id = 'o1'")
    outdated = first.withColumn("order_delivered_customer_date", F.lit(None).cast("timestamp_ntz"))
    dirty = raw | {
        "order_headers": raw["order_headers"].union(outdated).union(outdated),
        "order_lines": raw["order_lines"].union(raw["order_lines"].where("order_id = 'o2'")),
    }
    out = str(tmp_path)
    found = {r[0]: tuple(r[1:]) for r in build_clean_star(spark, dirty, out).collect()}
    # Rows in, copies, orphans, superseded, kept.
    assert found == {
        "order_headers": (7, 1, 0, 1, 5),
        "order_lines": (9, 1, 3, 0, 5),
        "order_payments": (3, 0, 0, 0, 3),
        "order_reviews": (7, 0, 0, 3, 4),
        "shoppers": (2, 0, 0, 0, 2),
        "merchants": (4, 0, 0, 0, 4),
        "products": (3, 0, 0, 0, 3),
    }
    faults = {r["order_id"]: r["faults"] for r in read_table(spark, out, "orphan_lines").collect()}
    assert faults == {"o9": ["unknown order"], "o4": ["unknown product"], "o5": ["unknown seller"]}
    orders = read_table(spark, f"{out}/staged", "fact_orders")
    assert orders.where("order_id = 'o1'").first()["delivered_on_time"] is True
    assert read_table(spark, f"{out}/staged", "fact_order_items").count() == 5


def test_merged_orders_equal_a_full_build_also_after_a_stop(spark, raw, tmp_path, monkeypatch):
    staged, full, work = (str(tmp_path / n) for n in ("staged", "full", "work"))
    headers = raw["order_headers"]
    undelivered = F.lit(None).cast("timestamp_ntz")
    known = headers.where("order_id IN ('o1', 'o2')").union(
        headers.where("order_id = 'o4'").withColumn("order_delivered_customer_date", undelivered)
    )
    for folder, orders in ((staged, known), (full, headers)):
        for name, df in star.build_star(raw | {"order_headers": orders}).items():
            write_table(df, folder, name)
        P.seller_kpi_rollup(spark, folder)
    batch = headers.where("order_id IN ('o3', 'o4', 'o5')")

    # Stop once the new versions are ready, and lose a table as a stop while copying would.
    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(replacement, "finish_replacement", stop)
        with pytest.raises(RuntimeError):
            merge_orders(spark, staged, work, batch, raw["order_lines"])
    read_table(spark, full, "fact_orders").limit(0).write.mode("overwrite").parquet(f"{staged}/fact_orders.parquet")

    for _ in range(2):
        merge_orders(spark, staged, work, batch, raw["order_lines"])
        for name in [*STAR_TABLES, "seller_kpis"]:
            assert rows(read_table(spark, staged, name)) == rows(read_table(spark, full, name)), name


def test_a_merge_writes_only_the_months_it_touches(spark, raw, tmp_path, monkeypatch):
    staged, full, work = (str(tmp_path / n) for n in ("staged", "full", "work"))
    headers, facts = raw["order_headers"], ("fact_orders", "fact_order_items")
    # In the staged build, o5 was bought in a month of its own, which the merge must empty.
    bought = F.when(F.col("order_id") == "o5", F.lit("2017-11-05 10:00:00").cast("timestamp_ntz")).otherwise(F.col("order_purchase_timestamp"))
    for folder, orders in ((staged, headers.withColumn("order_purchase_timestamp", bought)), (full, headers)):
        for name, df in star.build_star(raw | {"order_headers": orders}).items():
            write_table(by_month(df) if name in facts else df, folder, name)
        P.seller_kpi_rollup(spark, folder)

    def files(name):
        return {f.parent.name: {g.name for g in f.parent.glob("*.parquet")} for f in (tmp_path / "staged" / f"{name}.parquet").glob("*/*.parquet")}

    before = {name: files(name) for name in facts}
    batch = headers.where("order_id = 'o5'")
    now = batch.select(F.date_format("order_purchase_timestamp", "yyyyMM")).first()[0]
    touched = {f"{MONTH}=201711", f"{MONTH}={now}"}

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(replacement, "_copy", stop)  # Once the facts are copied, but not the calendar.
        with pytest.raises(RuntimeError):
            merge_orders(spark, staged, work, batch, raw["order_lines"])
    for orders in (batch, batch, batch.limit(0)):
        merge_orders(spark, staged, work, orders, raw["order_lines"])
        for name in [*STAR_TABLES, "seller_kpis"]:
            assert rows(read_table(spark, staged, name)) == rows(read_table(spark, full, name)), name
    for name in facts:
        after = files(name)
        assert len(before[name].keys() - touched) > 0
        assert {m: f for m, f in after.items() if m not in touched} == {m: f for m, f in before[name].items() if m not in touched}


def test_erased_customers_leave_every_table(spark, raw, tmp_path):
    exports, staged, snapshot, work = (str(tmp_path / n) for n in ("raw", "staged", "snapshot", "work"))
    person = F.when(F.col("customer_id") == "c2", "u2").otherwise("u1")
    texts = {"review_comment_title": F.lit("made-up title"), "review_comment_message": F.lit("made-up text")}
    changed = {
        "shoppers": raw["shoppers"].withColumn("customer_unique_id", person),
        "order_reviews": raw["order_reviews"].withColumns(texts),
    }
    for name, df in (raw | changed).items():
        write_table(df, exports, name)
    P.star_schema_build(spark, exports, staged, snapshot)
    before = {r["order_id"]: r for r in read_table(spark, staged, "fact_orders").collect()}
    people = spark.createDataFrame([("u1",)], "customer_unique_id string")
    for _ in range(2):
        erase_customers(spark, staged, snapshot, work, people)
        for root, name in ((staged, "dim_customer"), (snapshot, "dim_customer"), (snapshot, "raw_customers")):
            assert [r["customer_id"] for r in read_table(spark, root, name).collect()] == ["c2"]
        for root, name in ((staged, "fact_orders"), (snapshot, "fact_orders"), (snapshot, "raw_orders")):
            left = {r["order_id"]: r["customer_id"] for r in read_table(spark, root, name).collect()}
            assert left == {"o1": None, "o2": "c2", "o3": None, "o4": "c2", "o5": None}
        kept = read_table(spark, snapshot, "raw_reviews").where("review_comment_message IS NOT NULL")
        assert {r["order_id"] for r in kept.collect()} == {"o2", "o4"}
        manifest = {r["table_name"]: r["row_count"] for r in read_table(spark, snapshot, "_manifest").collect()}
        assert (manifest["raw_customers"], manifest["dim_customer"], manifest["raw_orders"]) == (1, 1, 5)
    for r in read_table(spark, staged, "fact_orders").drop("customer_id").collect():
        assert {k: before[r["order_id"]][k] for k in r.asDict()} == r.asDict()


def test_stored_tables_shrink_hexadecimal_ids(spark, tmp_path):
    ids = spark.range(20000).selectExpr("md5(CAST(id AS STRING)) AS order_id", "DATE'2022-01-01' AS purchase_date")
    write_table(by_month(ids), str(tmp_path), "ids")
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet") if f.is_file()) < 20000 * 32 * 0.7


def test_roundtrip_report_counts_rows_with_their_repeats(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], "n int, t string")
    b = spark.createDataFrame([(1, None), (2, "x"), (2, "x"), (4, "y")], "n int, t string")
    assert [row_mismatches(x, y).first()[0] for x, y in ((a, b), (a, a), (a.limit(0), a.limit(0)))] == [4, 0, 0]
    # Rows of both sides are shuffled once, not once for each direction.
    plan = row_mismatches(a, b)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LocalRelation") + plan.count("LogicalRDD") == 2


def test_stored_files_follow_their_declared_keys(spark, sf0001):
    report = WJ.declared_table_layout(spark, sf0001, buckets=4).collect()
    assert len(report) == 9 and all(r["row_count"] > 0 for r in report)
    assert all(r["split_keys"] == r["unsorted_files"] == 0 for r in report)
