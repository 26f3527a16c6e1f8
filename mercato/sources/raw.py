"""Readers for the raw marketplace exports (Parquet and CSV)."""

from __future__ import annotations

import csv
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.schemas import RAW_DDL, raw_schema
from mercato.session import table_path


# Exports without free text: no field holds a line break, so their files can be split.
ONE_LINE_TABLES = {"order_headers", "order_lines", "order_payments"}


def conform_raw(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of raw table ``name`` by name, cast to the declared types.

    Extra columns are ignored, so exports that grow columns keep working.
    """
    schema = raw_schema(name)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read raw export ``name`` stored as ``<root>/<name>.parquet``, or as ``.csv``.

    The declared schema is given to the reader, so no footer is read to infer it, the
    columns come out in their declared types, and only the columns a query uses are
    scanned.
    """
    if fmt == "csv":
        return read_csv_table(spark, f"{root.rstrip('/')}/{name}.csv", name)
    return spark.read.schema(raw_schema(name)).parquet(table_path(root, name))


def exports_mark(spark: SparkSession, root: str, fmt: str = "parquet") -> str:
    """A text that changes when any file of the raw exports does (name, size or time).

    Files are listed, not read.
    """
    paths = [f"{root.rstrip('/')}/{name}.{fmt}" for name in RAW_DDL]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return str(files.agg(F.sum(file)).first()[0])


def read_raw(spark: SparkSession, root: str, names=None, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read every raw export (or ``names``) under ``root``; scans stay lazy."""
    return {n: read_raw_table(spark, root, n, fmt) for n in (names or RAW_DDL)}


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names in the header row of a CSV file (reads only that row)."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path).columns


def missing_columns(spark: SparkSession, path: str, name: str) -> list[str]:
    """Declared columns of raw table ``name`` that the CSV file's header lacks."""
    header = set(csv_header(spark, path))
    return [f.name for f in raw_schema(name).fields if f.name not in header]


def _local(path: str) -> str:
    """One spelling for local paths, which Spark's sources write with one or three slashes."""
    return path.replace("file:///", "file:/", 1)


def csv_headers(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """Column names of many CSV files by path, found in one job; empty for an empty file."""
    lines = spark.read.text(paths).select(
        "value",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"),
    )
    first = lines.where("start = 0").groupBy("path").agg(F.min_by("value", "line").alias("header")).collect()
    found = {_local(unquote(r["path"])): next(csv.reader([r["header"].lstrip("\ufeff")]), []) for r in first}
    return {p: found.get(_local(p), []) for p in paths}


def misfit_files(
    spark: SparkSession, paths: list[str], header: list[str], name: str, timestamp_format: str = "yyyy-MM-dd HH:mm:ss"
) -> set[str]:
    """Those of the CSV files, all with the same ``header``, that hold a broken row or a
    value that is not of its column's declared type."""
    broken = "_broken_row"
    text = (
        spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in [*header, broken]]))
        .option("header", True)
        .option("multiLine", name not in ONE_LINE_TABLES)
        .option("escape", '"')
        .option("columnNameOfCorruptRecord", broken)
        .csv(paths)
    )
    misfit = F.col(broken).isNotNull()
    for f in raw_schema(name).fields:
        value = F.col(f.name)
        is_time = f.dataType.typeName() == "timestamp_ntz"
        typed = F.try_to_timestamp(value, F.lit(timestamp_format)) if is_time else value.try_cast(f.dataType)
        misfit |= value.isNotNull() & typed.isNull()
    rows = text.where(misfit).select(F.col("_metadata.file_path").alias("path")).distinct().collect()
    found = {_local(unquote(r["path"])) for r in rows}
    return {p for p in paths if _local(p) in found}


def read_csv_table(
    spark: SparkSession,
    path,
    name: str,
    multi_line: bool | None = None,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
) -> DataFrame:
    """Read raw CSV exports (a path or a list of paths) with a header row into the
    declared types of ``name``.

    Every field is read as text first and bound by header name, then cast: this keeps
    leading zeros of zip prefixes, ignores extra columns and accepts any column order.
    Quoted fields may hold doubled quotes and, with ``multi_line``, line breaks. That makes
    each file a single split, so it is off by default for ``ONE_LINE_TABLES``.
    """
    if multi_line is None:
        multi_line = name not in ONE_LINE_TABLES
    text = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .csv(path)
    )
    schema = raw_schema(name)
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "timestamp_ntz":
            c = F.to_timestamp_ntz(c, F.lit(timestamp_format))
        cols.append(c.cast(f.dataType).alias(f.name))
    return text.select(cols)


def write_csv_table(df: DataFrame, path: str, timestamp_format: str = "yyyy-MM-dd HH:mm:ss", rows_per_file: int = 0):
    """Write ``df`` as CSV with a header, double-quote quoting and doubled inner quotes.

    Nulls become empty fields and empty strings a quoted ``""``, so both survive a read.
    With ``rows_per_file``, no file holds more rows.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("emptyValue", '""')
        .option("nullValue", "")
        .option("timestampNTZFormat", timestamp_format)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", rows_per_file)
        .csv(path)
    )
