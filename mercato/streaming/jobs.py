"""Structured Streaming jobs over raw exports arriving as files.

Each job reads a folder as a file stream with the declared raw schema, keeps its
progress in ``checkpoint`` (a folder on shared storage), and writes to ``out``. Each
returns the running query; a function beside it reads the table, from before the first
batch on. With ``once=True`` the stream processes everything available and stops
(``availableNow``); started again with the same checkpoint it continues where it
stopped, reading no file twice and skipping none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.operators import kpis as K
from mercato.operators.star import fact_orders, fact_reviews, latest_per_key
from mercato.schemas import raw_schema
from mercato.sources.raw import conform_raw, read_raw_table
from mercato.streaming.upsert import (
    BATCH,
    Pick,
    create_keyed_table,
    ensure_table,
    latest_version_per_key,
    read_keyed_table,
    upsert_and_compact,
)

# Files older than this, against the newest one seen, would be skipped unread.
MAX_FILE_AGE = "36500d"
# The kept rows of the running totals.
LATEST_DAY = latest_version_per_key(["seller_id", "purchase_date"])
LATEST_PAIR = latest_version_per_key(["seller_id", "order_id"])
REVIEW_COLUMNS = ["order_id", "review_score", "review_creation_date"]


def stream_table(
    spark: SparkSession, folder: str, name: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw export ``name`` as a stream of its Parquet files, whatever their dates.

    By default the export is ``<folder>/<name>.parquet``, one file or a folder of files;
    with ``glob``, the files in ``folder`` whose names match it.
    """
    reader = spark.readStream.schema(raw_schema(name)).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        return conform_raw(reader.option("pathGlobFilter", glob).parquet(folder), name)
    # The braces make it a pattern, which may name a single file.
    return conform_raw(reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}"), name)


def run_stream(writer, once: bool) -> StreamingQuery:
    """Start a stream; with ``once``, wait until it has processed what is there."""
    q = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        q.awaitTermination()
    return q


def _append(df: DataFrame, out: str, checkpoint: str, once: bool) -> StreamingQuery:
    ensure_table(df.sparkSession, out, df.schema)
    writer = df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return run_stream(writer.outputMode("append"), once)


def _upsert(df: DataFrame, out: str, checkpoint: str, mode: str, once: bool, pick: Pick) -> StreamingQuery:
    create_keyed_table(df.sparkSession, out, df.schema)
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return run_stream(writer.foreachBatch(lambda batch, batch_id: upsert_and_compact(batch, out, batch_id, pick)), once)


def stream_fact_orders(source: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Derive order facts row by row as raw order rows arrive and append them to the
    Parquet table ``out``. The file sink commits each micro-batch exactly once."""
    return _append(fact_orders(source), out, checkpoint, once)


def latest_review(df: DataFrame) -> DataFrame:
    """The review fact's rule (latest date, then higher score) over batches of reviews."""
    order = [F.col(c).desc_nulls_last() for c in ("review_creation_date", "review_score", BATCH)]
    return latest_per_key(df, ["order_id"], order)


def stream_latest_review(source: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep the latest review of each order in the keyed table ``out`` as reviews
    arrive. A late review older than the kept one, or an exact repeat, changes nothing."""
    return _upsert(source.select(*REVIEW_COLUMNS), out, checkpoint, "append", once, latest_review)


def read_latest_review(spark: SparkSession, out: str) -> DataFrame:
    schema = spark.createDataFrame([], raw_schema("order_reviews")).select(*REVIEW_COLUMNS).schema
    return read_keyed_table(spark, out, schema, latest_review).drop(BATCH)


def daily_seller_revenue(lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Revenue and item rows per (seller, purchase day), for streamed or stored lines.

    Lines join every order row with their order id; lines of absent orders drop out.
    """
    orders = fact_orders(order_headers).select("order_id", "purchase_date")
    totals = lines.join(orders, "order_id", "inner").groupBy("seller_id", "purchase_date")
    return totals.agg(F.sum(F.col("price") + F.col("freight_value")).alias("revenue"), F.count(F.lit(1)).alias("item_rows"))


def stream_daily_seller_revenue(
    lines: DataFrame, order_headers: DataFrame, out: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Keep :func:`daily_seller_revenue` current as lines arrive. Running totals live in
    the state store; each batch writes the groups it changed, so a late line updates its
    day and a repeated batch writes the same totals."""
    return _upsert(daily_seller_revenue(lines, order_headers), out, checkpoint, "update", once, LATEST_DAY)


def read_daily_seller_revenue(spark: SparkSession, out: str) -> DataFrame:
    schema = spark.read.parquet(f"{out}/batches").drop(BATCH).schema
    t = read_keyed_table(spark, out, schema, LATEST_DAY)
    return t.select("seller_id", "purchase_date", F.col("revenue").cast(K.MONEY).alias("revenue"), "item_rows")


def stream_seller_kpis(
    lines: DataFrame, order_headers: DataFrame, order_reviews: DataFrame, out: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Keep the sums behind the seller rollup current while lines stream in.

    The sums of each (seller, order) live in the state store; changed pairs are written.
    Orders and reviews are read whole as static tables.
    """
    orders = fact_orders(order_headers).select("order_id", "delivered_on_time", "delivery_delay_days")
    reviews = fact_reviews(order_reviews).select("order_id", "review_score")
    items = (
        lines.where(F.col("seller_id").isNotNull())
        .join(orders, "order_id", "inner")
        .withColumn("item_total", F.col("price") + F.col("freight_value"))
        .join(reviews, "order_id", "left")
    )
    per_order = items.groupBy("seller_id", "order_id").agg(*K.order_measure_aggs())
    return _upsert(per_order, out, checkpoint, "update", once, LATEST_PAIR)


def read_stream_seller_kpis(spark: SparkSession, out: str, merchants: DataFrame) -> DataFrame:
    """The seller rollup from the stored sums, attached to the seller dimension."""
    schema = spark.read.parquet(f"{out}/batches").drop(BATCH).schema
    pairs = read_keyed_table(spark, out, schema, LATEST_PAIR)
    return K.kpis_from_measures(K.measures_for_seller_rows(K.measures_by_seller(pairs.drop(BATCH)), merchants))


def stream_hourly_orders(
    source: DataFrame, out: str, checkpoint: str, lateness: str = "2 hours", once: bool = True
) -> StreamingQuery:
    """Distinct orders per purchase hour, closing each hour once the watermark (latest
    purchase time seen minus ``lateness``) passes its end. Rows arriving after their
    hour closed are dropped; repeats of an order within the lateness count once."""
    # Watermarks need a zoned timestamp; the cast reads the wall-clock time in the
    # session zone (UTC in the recommended settings) and the hour bounds cast back.
    events = source.withColumn("_event_time", F.col("order_purchase_timestamp").cast("timestamp"))
    h = events.withWatermark("_event_time", lateness).dropDuplicatesWithinWatermark(["order_id"])
    agg = h.groupBy(F.window("_event_time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("orders"))
    rows = agg.select(
        F.col("w.start").cast("timestamp_ntz").alias("hour_start"),
        F.col("w.end").cast("timestamp_ntz").alias("hour_end"),
        "orders",
    )
    return _append(rows, out, checkpoint, once)


def static_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_raw_table(spark, folder, name)
