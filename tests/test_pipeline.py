"""The warehouse flow reruns and resumes to the same tables."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from mercato.plans import pipeline as P
from mercato.session import run_folder
from mercato.sources.raw import exports_mark, write_csv_table
from tests import golden


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_resume_after_stop_gives_the_same_result(spark, sf0001):
    whole = run_folder(spark, "pipeline-test")
    db = f"pipeline_test_{uuid.uuid4().hex[:8]}"
    expected = _rows(P.run_pipeline(spark, sf0001, f"{whole}/a", db, f"{whole}/a-catalog"))
    assert all(r[3] for r in expected)

    # A run stopped after staging the star tables, then started again.
    stopped = f"{whole}/b"
    P.star_schema_build(spark, sf0001, f"{stopped}/staged", f"{stopped}/snapshot")
    P._record(spark, f"{stopped}/_progress", "star", exports_mark(spark, sf0001))
    db2 = f"pipeline_test_{uuid.uuid4().hex[:8]}"
    assert _rows(P.run_pipeline(spark, sf0001, stopped, db2, f"{whole}/b-catalog")) == expected

    # Running again over finished output changes nothing and appends nothing.
    assert _rows(P.run_pipeline(spark, sf0001, stopped, db2, f"{whole}/b-catalog")) == expected
    assert _rows(P.run_pipeline(spark, sf0001, stopped, db2, f"{whole}/b-catalog", resume=False)) == expected


def test_rollup_rerun_replaces(spark, sf0001):
    out = run_folder(spark, "rollup-test")
    P.star_schema_build(spark, sf0001, out)
    first = _rows(P.seller_kpi_rollup(spark, out))
    assert _rows(P.seller_kpi_rollup(spark, out)) == first


def test_strict_build_fails_on_orphans(spark, tmp_path):
    import pytest

    from tests import golden

    raw_root = str(tmp_path / "raw")
    for name, df in golden.raw_tables(spark).items():
        df.write.parquet(f"{raw_root}/{name}.parquet")
    report = P.BuildReport()
    P.star_schema_build(spark, raw_root, str(tmp_path / "lenient"), report=report)
    assert {c["check_name"]: c["value"] for c in report.checks}["orphan_seller_id"] == 1
    with pytest.raises(AssertionError):
        P.star_schema_build(spark, raw_root, str(tmp_path / "strict"), strict=True)


def test_next_run_reads_new_exports_and_a_refused_load_keeps_the_tables(spark, tmp_path):
    raw, out, db = tmp_path / "raw", str(tmp_path / "out"), f"rerun_{uuid.uuid4().hex[:8]}"

    def export(change=lambda name, df: df):
        for name, df in golden.raw_tables(spark).items():
            change(name, df).write.mode("overwrite").parquet(str(raw / f"{name}.parquet"))

    def loaded():
        return {r["table_name"]: r["loaded_count"] for r in P.run_pipeline(spark, str(raw), out, db, str(tmp_path / "db"), buckets=2).collect()}

    export()
    assert loaded()["fact_orders"] == 5
    export(lambda name, df: df.where("order_id <> 'o5'") if name == "order_headers" else df)
    assert loaded()["fact_orders"] == 4
    export(lambda name, df: df.withColumn("seller_state", F.lit("much too long")) if name == "merchants" else df)
    with pytest.raises(Exception, match="(?i)seller_state|length|exceed"):
        loaded()
    assert spark.table(f"{db}.fact_orders").count() == 4 and spark.table(f"{db}.dim_seller").count() == 4
    # The mended exports load, although the refused run had finished its earlier steps.
    export(lambda name, df: df.where("order_id IN ('o1', 'o2')") if name == "order_headers" else df)
    assert loaded()["fact_orders"] == 2
    assert not [t for t in spark.catalog.listTables(db) if "__" in t.name]


def test_csv_and_parquet_exports_load_the_same_tables(spark, tmp_path):
    for name, df in golden.raw_tables(spark).items():
        df.write.parquet(str(tmp_path / "raw" / f"{name}.parquet"))
        write_csv_table(df, str(tmp_path / "raw" / f"{name}.csv"))
    loaded = {}
    for fmt in ("parquet", "csv"):
        db = f"{fmt}_{uuid.uuid4().hex[:8]}"
        P.run_pipeline(spark, str(tmp_path / "raw"), str(tmp_path / fmt), db, str(tmp_path / f"{fmt}-db"), raw_format=fmt)
        loaded[fmt] = [_rows(spark.table(f"{db}.{t}")) for t in ("seller_kpis", "dim_product", "dim_customer", "fact_payments")]
    assert loaded["csv"] == loaded["parquet"] and all(loaded["csv"])
