"""The warehouse flow: raw exports -> checks -> star tables -> rollup -> typed load.

Every step reads what the previous step wrote, so lineage is cut at each staged table
and a failed step can be rerun alone. Writes replace earlier output, and a rerun of
:func:`run_pipeline` with ``resume=True`` skips the steps its progress table records as
finished, so a run stopped part way and started again ends with the same tables.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import kpis as K
from mercato.operators import quality, star
from mercato.operators.layout import parts_for
from mercato.operators.reports import top_sellers
from mercato.schemas import COUNTED_RAW_TABLES, RECONCILED_TABLES, SNAPSHOT_RAW_NAMES, STAR_TABLES, WAREHOUSE
from mercato.sources import staging
from mercato.sources import warehouse as wh
from mercato.sources.raw import exports_mark, read_raw
from mercato.streaming.upsert import ensure_table

log = logging.getLogger("mercato.pipeline")

# The staged sums and counts from which the rollup's means follow.
KPI_SUMS = "seller_kpi_sums"


@dataclass
class BuildReport:
    """What a build step reports besides the tables it writes."""

    checks: list = field(default_factory=list)
    headline: list = field(default_factory=list)
    top5: list = field(default_factory=list)


def _log_rows(title: str, rows) -> list:
    rows = [r.asDict() for r in rows]
    for r in rows:
        log.info("%s: %s", title, r)
    return rows


def build_star_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight star tables over the raw exports (lazy)."""
    return star.build_star(raw)


def star_schema_build(
    spark: SparkSession,
    raw_root: str,
    out_root: str,
    snapshot_root: str | None = None,
    report: BuildReport | None = None,
    strict: bool = False,
    raw_format: str = "parquet",
) -> DataFrame:
    """Build and stage the star schema.

    Reads the raw exports with their declared types, reports raw row counts and
    duplicate keys, writes the four dimensions and four facts under ``out_root``
    (replacing earlier output), reports orphan keys over the written item fact, and,
    when ``snapshot_root`` is given, snapshots raw and star tables with a manifest.
    With ``strict``, duplicate or orphan keys fail the build (after the checks are
    reported). Returns ``(table_name, row_count)`` of the written tables.
    """
    report = report if report is not None else BuildReport()
    raw = read_raw(spark, raw_root, fmt=raw_format)
    pre = quality.row_counts({n: raw[n] for n in COUNTED_RAW_TABLES}).select(
        F.concat(F.lit("raw_count:"), "table_name").alias("check_name"), F.col("row_count").alias("value")
    ).unionByName(
        quality.duplicate_keys(raw["order_headers"], raw["merchants"]).select(
            F.concat(F.lit("duplicate_"), "key_name").alias("check_name"), F.col("duplicates").alias("value")
        )
    )
    report.checks += _log_rows("check", pre.collect())

    tables = build_star_tables(raw)
    # The order facts are stored by month, so that a merge rewrites only the months it touches.
    tables = tables | {name: staging.by_month(tables[name]) for name in ("fact_orders", "fact_order_items")}
    counts = {name: staging.write_table_counted(tables[name], out_root, name) for name in STAR_TABLES}
    written = {n: staging.read_table(spark, out_root, n) for n in STAR_TABLES}

    post = quality.orphan_keys(written["fact_order_items"], raw["merchants"], raw["products"]).select(
        F.concat(F.lit("orphan_"), "key_name").alias("check_name"), F.col("orphans").alias("value")
    )
    report.checks += _log_rows("check", post.collect())
    if strict:
        bad = [c for c in report.checks if c["check_name"].startswith(("duplicate_", "orphan_")) and c["value"]]
        if bad:
            raise AssertionError(f"data-quality checks failed: {bad}")

    if snapshot_root:
        snap = {SNAPSHOT_RAW_NAMES[n]: raw[n] for n in SNAPSHOT_RAW_NAMES}
        snap.update(written)
        staging.export_snapshot(spark, snap, snapshot_root)
    return staging.counts_frame(spark, counts)


def seller_kpi_rollup(
    spark: SparkSession, staged_root: str, report: BuildReport | None = None
) -> DataFrame:
    """Build the seller rollup from the staged item fact, seller dimension and review
    fact, store it as ``seller_kpis`` beside them (replacing earlier output), report
    the headline figures and the top five sellers, and return the stored rollup. The sums
    behind its means are stored too, for a typed load to round exactly."""
    report = report if report is not None else BuildReport()
    items = staging.read_table(spark, staged_root, "fact_order_items")
    sellers = staging.read_table(spark, staged_root, "dim_seller")
    reviews = staging.read_table(spark, staged_root, "fact_reviews")
    staging.write_table(K.seller_kpi_measures(items, sellers, reviews), staged_root, KPI_SUMS)
    sums = staging.read_table(spark, staged_root, KPI_SUMS)
    staging.write_table(K.kpis_from_measures(sums), staged_root, "seller_kpis")
    stored = staging.read_table(spark, staged_root, "seller_kpis")
    report.headline += _log_rows("headline", K.headline_kpis(stored, items, reviews).collect())
    report.top5 += _log_rows("top5", top_sellers(stored, 5).drop("seller_city").collect())
    return stored


def warehouse_load(
    spark: SparkSession,
    staged_root: str,
    database: str,
    location: str | None = None,
    buckets: int | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Create the namespace and nine typed tables, load the staged tables into them
    (refusing null keys, over-long text and overflow) and return
    ``(table_name, row_count)`` of every loaded table except the calendar.

    Overwriting loads new tables first and puts them in place once all nine are filled,
    so a refused load leaves the earlier tables as they were. Without ``buckets``, their
    number follows from the size of the item fact."""
    buckets = buckets or parts_for(staging.read_table(spark, staged_root, "fact_order_items").count())
    suffix = "__loading" if mode == "overwrite" else ""
    if suffix:
        wh.create_tables(spark, database, location=location, buckets=buckets, suffix=suffix)
    for name in WAREHOUSE:
        if name == "seller_kpis":
            rows = K.typed_kpis_from_measures(staging.read_table(spark, staged_root, KPI_SUMS))
        else:
            rows = staging.read_table(spark, staged_root, name)
        wh.load_table(rows, database, name, mode, suffix)
    if suffix:
        wh.swap_in(spark, database, WAREHOUSE, suffix)
    return wh.loaded_counts(spark, database, RECONCILED_TABLES)


def staged_counts(spark: SparkSession, staged_root: str, names) -> DataFrame:
    return quality.row_counts({n: staging.read_table(spark, staged_root, n) for n in names})


# Steps of a run that finished, and the exports they read; a resumed run skips them.
PROGRESS_SCHEMA = "step string, exports string"


def _record(spark: SparkSession, progress_path: str, step: str, exports: str) -> None:
    spark.createDataFrame([(step, exports)], PROGRESS_SCHEMA).write.mode("append").parquet(progress_path)


def run_pipeline(
    spark: SparkSession,
    raw_root: str,
    out_root: str,
    database: str,
    location: str | None = None,
    resume: bool = True,
    report: BuildReport | None = None,
    strict: bool = False,
    buckets: int | None = None,
    raw_format: str = "parquet",
) -> DataFrame:
    """The whole flow in one call; returns the load reconciliation
    ``(table_name, staged_count, loaded_count, matches)``. The raw exports are Parquet
    tables or, with ``raw_format="csv"``, CSV files with a header.

    With ``resume``, a step recorded as finished in ``<out_root>/_progress`` by an
    earlier, stopped run is not repeated, unless an export has changed since; every step
    overwrites its tables, so the end state equals one uninterrupted run.
    """
    staged_root = f"{out_root.rstrip('/')}/staged"
    snapshot_root = f"{out_root.rstrip('/')}/snapshot"
    progress_path = f"{out_root.rstrip('/')}/_progress"
    report = report if report is not None else BuildReport()
    progress = ensure_table(spark, progress_path, PROGRESS_SCHEMA)
    exports = exports_mark(spark, raw_root, raw_format)
    done = {r["step"] for r in progress.collect() if r["exports"] == exports} if resume else set()
    if "star" not in done:
        star_schema_build(spark, raw_root, staged_root, snapshot_root, report, strict, raw_format)
        _record(spark, progress_path, "star", exports)
        done.discard("rollup")
    if "rollup" not in done:
        seller_kpi_rollup(spark, staged_root, report)
        _record(spark, progress_path, "rollup", exports)
    loaded = warehouse_load(spark, staged_root, database, location, buckets)
    # The run is complete: the next one starts anew and reads the raw exports again.
    spark.createDataFrame([], PROGRESS_SCHEMA).write.mode("overwrite").parquet(progress_path)
    return wh.reconcile(staged_counts(spark, staged_root, RECONCILED_TABLES), loaded)
