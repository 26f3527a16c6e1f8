"""Physical plans: filters reach the scan, bucketed joins do not shuffle, top-k does
not sort globally, and no query runs Python row by row."""

from __future__ import annotations

import contextlib
import io
import os
from mercato.plans import report_jobs as RJ
from mercato.plans import warehouse_jobs as WJ
from mercato.plans.inputs import Marketplace


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_sorted_layout_skips_files(spark, sf001):
    rows = {r["layout"]: r for r in WJ.layout_skip_report(spark, sf001).collect()}
    assert rows["sorted"]["files_read"] < rows["shuffled"]["files_read"]
    assert rows["sorted"]["rows_matching"] == rows["shuffled"]["rows_matching"]


def test_bucketed_join_has_no_exchange(spark, sf001):
    plan = plan_text(WJ.bucketed_join(spark, sf001))
    assert "Exchange" not in plan
    assert "SortMergeJoin" in plan


def test_top_k_is_not_a_global_sort(spark, sf001):
    plan = plan_text(RJ.top_sellers_by_revenue(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_no_python_evaluation_in_reports(spark, sf001):
    for job in (RJ.seller_kpis_table, RJ.fulfillment_by_state, RJ.monthly_seller_revenue, RJ.headline_kpis):
        plan = plan_text(job(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_answers_do_not_depend_on_partitioning(spark, sf001):
    base = sorted(map(tuple, RJ.seller_kpis_table(spark, sf001).collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert sorted(map(tuple, RJ.seller_kpis_table(spark, sf001).collect())) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert os.path.isdir(sf001)


def test_rollup_shuffles_items_once_when_nothing_is_broadcast(spark, sf001):
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plan = plan_text(RJ.seller_kpis_table(spark, sf001))
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    exchanges = [line for line in plan.splitlines() if "Arguments: hashpartitioning(" in line]
    keys = [line.split("hashpartitioning(")[1].split("#")[0] for line in exchanges]
    # Lines, orders and reviews each move once by order id; the per-(seller, order)
    # sums reuse that partitioning; only per-seller partial sums move by seller id.
    assert keys.count("order_id") == 3
    assert not any("order_id" in line and "seller_id" in line for line in exchanges)
    assert "seller_id" in keys


def test_loaded_facts_join_without_exchange(spark, sf0001):
    import uuid

    from mercato.plans import pipeline as P
    from mercato.session import run_folder

    out = run_folder(spark, "loaded-facts-plan")
    P.star_schema_build(spark, sf0001, f"{out}/staged")
    P.seller_kpi_rollup(spark, f"{out}/staged")
    db = f"plan_test_{uuid.uuid4().hex[:8]}"
    P.warehouse_load(spark, f"{out}/staged", db, f"{out}/catalog")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        items, orders = spark.table(f"{db}.fact_order_items"), spark.table(f"{db}.fact_orders")
        plan = plan_text(items.join(orders.select("order_id", "order_status"), "order_id"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
