"""Replace stored tables by versions made from them, so that a stop loses no rows.

The new versions are written whole to a work folder first and only then copied over the
tables. A stop before that leaves the tables as they were; a stop during the copying is
made good by :func:`finish_replacement`, with which every such job starts. All jobs that
replace tables of one warehouse share its work folder and run one after another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.sources.staging import MONTH, writer
from mercato.streaming.upsert import ensure_table

PENDING_SCHEMA = "new_version string, path string, months array<int>"


def replace_tables(
    spark: SparkSession, work: str, tables: dict[str, DataFrame], months: dict[str, list[int]] | None = None
) -> None:
    """Replace the Parquet table at each path by its DataFrame, which may read any of them.

    For a path among ``months``, a table stored by purchase month, the DataFrame holds the
    new rows of those months only, and the other months' files stay untouched.
    """
    moves = [(f"{work}/new-{i}", path, (months or {}).get(path)) for i, path in enumerate(tables)]
    for new_version, path, _ in moves:
        writer(tables[path]).parquet(new_version)
    spark.createDataFrame(moves, PENDING_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{work}/pending")
    finish_replacement(spark, work)


def finish_replacement(spark: SparkSession, work: str) -> None:
    """Copy the new versions that an earlier, stopped replacement had ready."""
    for new_version, path, months in ensure_table(spark, f"{work}/pending", PENDING_SCHEMA).collect():
        if months is None:
            _copy(spark.read.parquet(new_version), path)
        else:
            _copy_months(spark, new_version, path, months)
    spark.createDataFrame([], PENDING_SCHEMA).write.mode("overwrite").parquet(f"{work}/pending")


def _copy(df: DataFrame, path: str) -> None:
    # The new version's files hold a month each, so the copy's do too, without a shuffle.
    writer(df).parquet(path)


def _copy_months(spark: SparkSession, new_version: str, path: str, months: list[int]) -> None:
    schema = spark.read.parquet(path).schema
    rows = spark.read.schema(schema).parquet(new_version)
    filled = {r[0] for r in rows.select(MONTH).distinct().collect()}
    writer(rows).option("partitionOverwriteMode", "dynamic").parquet(path)
    # A month whose last row has gone is replaced by an empty one.
    for month in set(months) - filled:
        rows.drop(MONTH).limit(0).write.mode("overwrite").parquet(f"{path}/{MONTH}={month}")
