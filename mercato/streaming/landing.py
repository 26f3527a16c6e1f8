"""Landing-zone ingest: raw CSV exports picked up as they arrive in a folder.

The stream tracks files, not rows: its source lists new CSV files (only their paths
are read), and each micro-batch checks every new file's header and values against the
declared raw schema. Accepted files are appended to the raw table, rejected files are
recorded with the reason. Both writes replace the micro-batch's own partition, so a
batch replayed after a failure leaves no duplicates, and the stream's checkpoint makes
a restarted job neither read a file twice nor skip one. Files without a single byte are
passed over.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.schemas import raw_schema
from mercato.sources.raw import csv_headers, misfit_files, read_csv_table
from mercato.streaming.upsert import ensure_table

BATCH = "_batch"
REJECT_SCHEMA = "path string, reason string, _batch long"
# Schema of Spark's binary-file source; only ``path`` is ever read.
FILE_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _write_batch_partition(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path)


def sort_files(spark: SparkSession, paths: list[str], name: str) -> tuple[list[list[str]], dict[str, str]]:
    """Valid files of raw table ``name``, in lists with equal headers, and the reason why
    each of the others is set aside."""
    alike: dict[tuple, list[str]] = {}
    bad = {}
    for path, header in (csv_headers(spark, paths) if paths else {}).items():
        missing = [f.name for f in raw_schema(name).fields if f.name not in header]
        if missing:
            bad[path] = "missing columns: " + ", ".join(missing)
        elif len(set(header)) < len(header):
            bad[path] = "repeated columns"
        else:
            alike.setdefault(tuple(header), []).append(path)
    good = []
    for header, some in alike.items():
        misfits = misfit_files(spark, some, list(header), name)
        bad |= dict.fromkeys(misfits, "values not of the declared types")
        if len(misfits) < len(some):
            good.append([p for p in some if p not in misfits])
    return good, bad


def ingest_landing_zone(
    spark: SparkSession,
    landing: str,
    table_path: str,
    rejects_path: str,
    checkpoint: str,
    name: str = "order_headers",
    max_files_per_trigger: int = 1000,
    once: bool = True,
) -> DataFrame:
    """Append every valid CSV file arriving under ``landing`` to the raw table at
    ``table_path`` exactly once; report invalid files in ``rejects_path``.

    Returns the raw table's rows. The file paths of one micro-batch (at most
    ``max_files_per_trigger``) are the only data brought to the driver.
    """
    ensure_table(spark, table_path, _landed_schema(name), BATCH)
    ensure_table(spark, rejects_path, REJECT_SCHEMA, BATCH)
    files = (
        spark.readStream.format("binaryFile")
        .schema(FILE_LISTING_SCHEMA)
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", "36500d")
        .load(landing)
        .select("path")
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        paths = sorted(r["path"] for r in batch.collect())
        good, bad = sort_files(session, paths, name)
        if good:
            rows = reduce(DataFrame.unionByName, [read_csv_table(session, some, name) for some in good])
            _write_batch_partition(rows.withColumn(BATCH, F.lit(batch_id).cast("long")), table_path)
        if bad:
            rejected = [(path, reason, batch_id) for path, reason in bad.items()]
            _write_batch_partition(session.createDataFrame(rejected, REJECT_SCHEMA), rejects_path)

    writer = files.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    q = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        q.awaitTermination()
    return read_landed(spark, table_path, name)


def _landed_schema(name: str) -> T.StructType:
    return T.StructType([*raw_schema(name).fields, T.StructField(BATCH, T.LongType())])


def read_landed(spark: SparkSession, table_path: str, name: str) -> DataFrame:
    """Rows of the raw table built by :func:`ingest_landing_zone`."""
    return spark.read.schema(_landed_schema(name)).parquet(table_path).drop(BATCH)


def read_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    """Files set aside by :func:`ingest_landing_zone`, with the reason."""
    return spark.read.schema(REJECT_SCHEMA).parquet(rejects_path)
