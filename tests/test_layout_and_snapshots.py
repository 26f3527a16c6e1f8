"""Replicated joins, snapshots, ranks and closed hours on hand-made rows.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mercato.operators import star
from mercato.operators.analytics import seller_rank_in_state
from mercato.schemas import SNAPSHOT_RAW_NAMES
from mercato.sources.staging import export_snapshot, read_table, row_mismatches, schema_ddl
from mercato.streaming.jobs import stream_hourly_orders
from tests import golden


def test_a_snapshot_holds_every_table_as_its_manifest_says(spark, tmp_path):
    raw = golden.raw_tables(spark)
    tables = {SNAPSHOT_RAW_NAMES[n]: raw[n] for n in SNAPSHOT_RAW_NAMES} | star.build_star(raw)
    manifest = {r.table_name: (r.schema_ddl, r.row_count) for r in export_snapshot(spark, tables, str(tmp_path)).collect()}
    assert len(manifest) == 16 and manifest.keys() == tables.keys()
    for name, df in tables.items():
        stored = read_table(spark, str(tmp_path), name)
        assert manifest[name] == (schema_ddl(stored), stored.count())
        assert row_mismatches(df, stored).first()[0] == 0


def test_late_orders_do_not_reopen_a_closed_hour(spark, tmp_path):
    schema, start = "order_id string, order_purchase_timestamp timestamp_ntz", dt.datetime(2022, 5, 1)
    parts = [[("a", 0.2), ("a", 0.2), ("b", 0.9), ("c", 1.5)], [("d", 0.5), ("e", 6.0)], [("late", 0.4), ("f", 6.5), ("g", 12.0)], [("h", 12.1)]]
    for part in parts:
        rows = [(order, start + dt.timedelta(hours=hour)) for order, hour in part]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream_hourly_orders(spark.readStream.schema(schema).parquet(f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    found = {(r.hour_start - start).total_seconds() / 3600: r.orders for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    # The hour from 12 is still open.
    assert found == {0: 3, 1: 1, 6: 2}


def test_equal_revenues_share_a_rank_within_a_state(spark):
    revenue = {"a": 9, "b": 7, "c": 7, "d": 5, "e": None}
    rows = [(s, state, "city", value and Decimal(value)) for state in ("X", None) for s, value in revenue.items()] + [("f", "Y", "city", None)]
    kpis = spark.createDataFrame(rows, "seller_id string, seller_state string, seller_city string, total_revenue decimal(38,2)")
    found = {(r.seller_id, r.seller_state, r.state_rank) for r in seller_rank_in_state(kpis).collect()}
    assert found == {(s, state, rank) for state in ("X", None) for s, rank in (("a", 1), ("b", 2), ("c", 2))} | {("f", "Y", 1)}
