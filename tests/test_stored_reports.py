"""Reports over staged tables equal those over raw exports and read only what they need."""

from __future__ import annotations

import pytest

from mercato.__main__ import main
from mercato.plans import pipeline, report_jobs
from mercato.plans import stored_reports as S
from mercato.sources.staging import read_table
from tests.test_plans import plan_text


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def staged(spark, sf0001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("staged"))
    pipeline.star_schema_build(spark, sf0001, out)
    pipeline.seller_kpi_rollup(spark, out)
    return out


def test_stored_reports_equal_those_from_raw_exports(spark, sf0001, staged, tmp_path):
    assert _rows(S.headline(spark, staged)) == _rows(report_jobs.headline_kpis(spark, sf0001))
    assert _rows(S.fulfillment(spark, staged)) == _rows(report_jobs.fulfillment_all(spark, sf0001))
    assert _rows(S.revenue(spark, staged, "2022-01-01", "2022-02-01")) == _rows(report_jobs.date_range_revenue(spark, sf0001))
    seller = S.top_sellers(spark, staged, 1).first()["seller_id"]
    assert _rows(S.seller_detail(spark, staged, seller)) == _rows(report_jobs.seller_detail(spark, sf0001, seller))
    out = str(tmp_path / "top.parquet")
    main(["stored", "top_sellers", "--staged", staged, "--out", out, "--limit", "5", "--sort_by", "order_count"])
    assert _rows(spark.read.parquet(out)) == _rows(report_jobs.top_sellers_by_order_count(spark, sf0001, 5))


def test_report_pack_holds_every_report(spark, staged):
    pack = S.report_pack(spark, staged).cache()
    for by in ("total_revenue", "order_count", "on_time_rate", "avg_review_score"):
        top = pack.where(f"report = 'top_{by}'").orderBy("position")
        assert [r["position"] for r in top.collect()] == list(range(1, top.count() + 1))
        expected = S.top_sellers(spark, staged, 10, by)
        assert top.select(expected.columns).collect() == expected.collect()
    best = S.top_sellers(spark, staged, 1).first()["seller_id"]
    detail = S.seller_detail(spark, staged, best)
    assert _rows(pack.where("report = 'seller_detail'").select(detail.columns)) == _rows(detail)
    figures = ["on_time_rate", "avg_delay_days", "order_count"]
    assert _rows(pack.where("report = 'fulfillment_all'").select(figures)) == _rows(S.fulfillment(spark, staged).select(figures))
    states = pack.where("report = 'fulfillment_state'").collect()
    assert len(states) == read_table(spark, staged, "dim_seller").where("seller_state <> ''").select("seller_state").distinct().count()
    for r in states[:3]:
        assert _rows(S.fulfillment(spark, staged, r["seller_state"]).select(figures)) == [tuple(r[c] for c in figures)]


def test_top_sellers_read_the_rollup_only(spark, staged):
    plan = plan_text(S.top_sellers(spark, staged))
    locations = [line for line in plan.splitlines() if line.startswith("Location")]
    assert len(locations) == 1 and "seller_kpis.parquet" in locations[0]


def test_headline_reads_the_order_lines_once(spark, sf0001):
    plan = plan_text(report_jobs.headline_kpis(spark, sf0001))
    assert sum(line.startswith("Location") and "order_lines" in line for line in plan.splitlines()) == 1
