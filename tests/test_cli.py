"""The command line runs a report over a folder of exports."""

from __future__ import annotations

from mercato.__main__ import main, report_functions


def test_cli_lists_reports():
    names = report_functions()
    assert {"seller_kpis_table", "top_sellers_by_revenue", "category_revenue", "late_delivery_model"} <= set(names)


def test_cli_writes_a_report(spark, sf0001, tmp_path):
    out = str(tmp_path / "top.parquet")
    main(["report", "top_sellers_by_revenue", "--raw", sf0001, "--out", out])
    assert spark.read.parquet(out).count() == 10
