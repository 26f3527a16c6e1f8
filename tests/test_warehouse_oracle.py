"""Staging, loading and layout jobs against their SQL statements."""

from __future__ import annotations

import os

import pytest

from mercato.plans import star_jobs as SJ
from mercato.plans import warehouse_jobs as WJ
from tests.oracle import assert_same_rows, duck_connection

CASES = {
    "star_schema_build": (WJ.star_schema_build, WJ.STAR_SCHEMA_BUILD_SQL),
    "warehouse_load": (WJ.warehouse_load, WJ.WAREHOUSE_LOAD_SQL),
    "full_rebuild": (WJ.full_rebuild, WJ.FULL_REBUILD_SQL),
    "parquet_roundtrip": (WJ.parquet_roundtrip, WJ.PARQUET_ROUNDTRIP_SQL),
    "replace_table": (WJ.replace_table, SJ.FACT_ORDERS_SQL),
    "bucketed_join": (WJ.bucketed_join, WJ.BUCKETED_JOIN_SQL),
    "sorted_layout": (WJ.sorted_layout, WJ.SORTED_LAYOUT_SQL),
    "shuffled_layout": (WJ.shuffled_layout, WJ.SHUFFLED_LAYOUT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, root), duck_connection(root), sql)
