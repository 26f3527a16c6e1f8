"""The stored history of seller addresses, kept up to date by batches of notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators.addresses import address_periods
from mercato.schemas import raw_schema
from mercato.streaming.upsert import BATCH, create_keyed_table, latest_rows_of_key, read_keyed_table, upsert_batch


def _notices(spark: SparkSession, root: str) -> DataFrame:
    return read_keyed_table(spark, f"{root}/notices", raw_schema("merchant_addresses"), lambda rows: rows.drop(BATCH).dropDuplicates())


def merge_notices(spark: SparkSession, root: str, notices: DataFrame, batch_id: int) -> None:
    """Take a batch of address notices into the history stored under ``root``.

    Notices may come in any order, backdated ones and copies included. The periods of the
    sellers in the batch are found anew from all their notices; other sellers' stay. A batch
    that is repeated after a stop replaces itself.
    """
    create_keyed_table(spark, f"{root}/notices", raw_schema("merchant_addresses"))
    upsert_batch(notices, f"{root}/notices", batch_id)
    sellers = notices.select("seller_id").distinct()
    periods = address_periods(_notices(spark, root).join(sellers, "seller_id", "left_semi"))
    create_keyed_table(spark, f"{root}/periods", periods.schema)
    upsert_batch(periods, f"{root}/periods", batch_id)


def read_address_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods of all sellers."""
    schema = address_periods(spark.createDataFrame([], raw_schema("merchant_addresses"))).schema
    return read_keyed_table(spark, f"{root}/periods", schema, latest_rows_of_key(["seller_id"])).drop(BATCH)
