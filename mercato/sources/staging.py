"""Staged Parquet tables, catalog tables and warehouse snapshots."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from mercato.session import table_path

# Most bytes of the tables are hexadecimal ids, which this codec halves and the default one doesn't shrink.
CODEC = "zstd"

# Parts a table by purchase month in storage: 202205, or 0 without a purchase date.
MONTH = "_purchase_month"


def by_month(df: DataFrame) -> DataFrame:
    """``df`` with the month of its ``purchase_date``, by which the functions here store it.

    Rows meet by month before they are written, in parts of an even size.
    """
    day = F.col("purchase_date")
    return df.withColumn(MONTH, F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0))).hint("rebalance", MONTH)


def writer(df: DataFrame, mode: str = "overwrite") -> DataFrameWriter:
    """A writer that keeps each month of :func:`by_month` in a folder of its own."""
    w = df.write.mode(mode).option("compression", CODEC)
    return w.partitionBy(MONTH) if MONTH in df.columns else w


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite") -> str:
    """Write ``df`` as the Parquet table ``<root>/<name>.parquet``; by default an
    existing table of that name is replaced. Returns the table path."""
    path = table_path(root, name)
    writer(df, mode).parquet(path)
    return path


def write_table_counted(df: DataFrame, root: str, name: str, mode: str = "overwrite") -> int:
    """Write ``df`` like :func:`write_table` and return the rows written, observed
    during the write itself, so the table is not read again to count it."""
    obs = Observation(f"rows-{name}-{uuid.uuid4().hex[:8]}")
    writer(df.observe(obs, F.count(F.lit(1)).alias("rows")), mode).parquet(table_path(root, name))
    return int(obs.get["rows"])


def counts_frame(spark: SparkSession, counts: dict[str, int], name_col: str = "table_name") -> DataFrame:
    """``(table_name, row_count)`` rows from counts already known on the driver."""
    return spark.createDataFrame(list(counts.items()), f"{name_col} string, row_count bigint")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the staged Parquet table ``name`` under ``root``, however it is stored."""
    return spark.read.parquet(table_path(root, name)).drop(MONTH)


def replace_table(spark: SparkSession, df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Create or replace the catalog table ``name`` from ``df``.

    Overwrite mode replaces an existing table, so running it again leaves the same
    table instead of failing or appending. Returns the table as stored.
    """
    df.write.mode("overwrite").format(fmt).saveAsTable(name)
    return spark.table(name)


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the namespace ``database`` if absent (optionally at ``location``)."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{loc}")


def row_mismatches(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: rows of ``a`` or ``b`` without an equal partner in the other, counted
    with multiplicity (nulls compare equal)."""
    both = a.withColumn("_side", F.lit(1)).unionAll(b.withColumn("_side", F.lit(-1)))
    surplus = both.groupBy(*a.columns).agg(F.abs(F.sum("_side")).alias("_surplus"))
    return surplus.agg(F.coalesce(F.sum("_surplus"), F.lit(0)).alias("mismatched_rows"))


def roundtrip_report(pairs: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per table name: rows read back and mismatched rows between what was written
    (first) and what was read (second)."""
    frames = []
    for name, (written, read) in pairs.items():
        counts = read.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(0).cast("long").alias("mismatched_rows")
        )
        mism = row_mismatches(written, read).select(
            F.lit(name).alias("table_name"), F.lit(0).cast("long").alias("row_count"), "mismatched_rows"
        )
        frames.append(counts.unionByName(mism))
    return (
        reduce(DataFrame.unionByName, frames)
        .groupBy("table_name")
        .agg(F.sum("row_count").alias("row_count"), F.sum("mismatched_rows").alias("mismatched_rows"))
    )


def schema_ddl(df: DataFrame) -> str:
    """Column names and types of ``df`` as DDL text."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def export_snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write every table as Parquet under ``root`` and a manifest beside them.

    The manifest has one row per table: name, schema as DDL text and the rows written
    (observed while writing). Returns the manifest as stored.
    """
    rows = [(name, schema_ddl(df), write_table_counted(df, root, name)) for name, df in tables.items()]
    manifest = spark.createDataFrame(rows, "table_name string, schema_ddl string, row_count bigint").coalesce(1)
    write_table(manifest, root, "_manifest")
    return read_table(spark, root, "_manifest")
