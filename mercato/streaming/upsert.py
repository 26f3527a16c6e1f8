"""Keyed tables kept by batches.

Each batch writes only its own rows, to its own partition, and the kept rows of a key
are picked when the table is read. A batch that is repeated after a stop replaces its
partition, so it changes nothing. :func:`compact` gathers the picked rows in a new folder,
which readers take up only once its version is recorded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "_batch"
VERSION_SCHEMA = "up_to long"

# Batches between two compactions of a table that a stream keeps.
COMPACT_EVERY = 50

Pick = Callable[[DataFrame], DataFrame]


def ensure_table(spark: SparkSession, path: str, schema, partition_by: str | None = None) -> DataFrame:
    """Create the Parquet table at ``path`` if absent (appending no rows changes an
    existing one not at all) and return it read with ``schema``. For the start of a job."""
    writer = spark.createDataFrame([], schema).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.schema(schema).parquet(path)


def create_keyed_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Prepare the table at ``path`` so that it can be read before its first batch."""
    ensure_table(spark, f"{path}/batches", _with_batch(schema), BATCH)
    ensure_table(spark, f"{path}/versions", VERSION_SCHEMA)


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*(f for f in schema.fields if f.name != BATCH), T.StructField(BATCH, T.LongType())])


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch as a partition of the Parquet table at ``path``, replacing an
    earlier try of the same batch."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("compression", "zstd")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def upsert_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Add the rows of one batch to the keyed table at ``path``."""
    write_batch(df, f"{path}/batches", batch_id)


def _last_version(spark: SparkSession, path: str) -> int | None:
    return spark.read.schema(VERSION_SCHEMA).parquet(f"{path}/versions").agg(F.max("up_to")).first()[0]


def read_keyed_table(spark: SparkSession, path: str, schema: T.StructType, pick: Pick) -> DataFrame:
    """The kept rows of each key, chosen by ``pick`` among the rows of all batches."""
    full = _with_batch(schema)
    rows = spark.read.schema(full).parquet(f"{path}/batches")
    up_to = _last_version(spark, path)
    if up_to is not None:
        base = spark.read.schema(full).parquet(f"{path}/compacted/up_to={up_to}")
        rows = base.unionByName(rows.where(F.col(BATCH) > up_to))
    return pick(rows)


def compact(spark: SparkSession, path: str, schema: T.StructType, pick: Pick, up_to: int) -> None:
    """Store the kept rows as of the finished batch ``up_to``, for shorter reads.

    Starts from the version before. A stop on the way leaves a folder that nobody reads;
    the next try replaces it. A version that is already stored stays as it is.
    """
    last = _last_version(spark, path)
    if last is not None and last >= up_to:
        return
    rows = read_keyed_table(spark, path, schema, lambda df: pick(df.where(F.col(BATCH) <= up_to)))
    rows.write.mode("overwrite").parquet(f"{path}/compacted/up_to={up_to}")
    spark.createDataFrame([(up_to,)], VERSION_SCHEMA).write.mode("append").parquet(f"{path}/versions")


def upsert_and_compact(df: DataFrame, path: str, batch_id: int, pick: Pick, every: int = COMPACT_EVERY) -> None:
    """Add a batch, and compact the table after every so many of them."""
    schema = _with_batch(df.schema)
    upsert_batch(df, path, batch_id)
    if (batch_id + 1) % every == 0:
        compact(df.sparkSession, path, schema, pick, batch_id)


def latest_version_per_key(keys: list[str]) -> Pick:
    """Keep, per key, the row written by the latest batch."""

    def pick(df: DataFrame) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
        return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")

    return pick


def latest_rows_of_key(keys: list[str]) -> Pick:
    """Keep, per key, every row written by the latest batch."""

    def pick(df: DataFrame) -> DataFrame:
        latest = df.withColumn("_max", F.max(BATCH).over(Window.partitionBy(*keys)))
        return latest.where(F.col(BATCH) == F.col("_max")).drop("_max")

    return pick
