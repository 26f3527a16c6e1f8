"""A reproducible shuffle into shards, computed from row numbers alone.

Rows are numbered over the whole table, and a keyed Feistel network permutes the
numbers. A permuted number names the shard (remainder) and the slot (quotient), so a
reader can tell where any row lies without a lookup table, and shard sizes differ by one
row at most. Everything is a column expression or an aggregation on balanced buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUCKET_ROWS = 4096
ROUNDS = 6
MAX_WALK = 64


def _feistel(number: Column, side: int, seed: int) -> Column:
    """Permute 0 .. side * side - 1: each round moves one half by a hash of the other."""
    start = F.struct(F.floor(number / side).alias("l"), F.pmod(number, F.lit(side)).alias("r"))

    def turn(pair: Column, k: Column) -> Column:
        moved = F.pmod(pair["l"] + F.pmod(F.xxhash64(pair["r"], k, F.lit(seed)), F.lit(side)), F.lit(side))
        return F.struct(pair["r"].alias("l"), moved.alias("r"))

    steps = F.array(*[F.lit(k) for k in range(ROUNDS)])
    return F.aggregate(steps, start, turn, lambda pair: pair["l"] * side + pair["r"])


def permuted(number: Column, rows: int, seed: int = 0) -> Column:
    """A permutation of 0 .. rows - 1 as a column expression.

    The network works on the next square number; results past the end are permuted again
    until they fall inside (cycle walking). The square is so close that 64 steps always
    do: up to 961 rows no cycle is longer, and beyond that the chance is below 1e-70.
    """
    size = max(1, math.isqrt(max(rows - 1, 0)) + 1)
    once = _feistel(number.cast("long"), size, seed)
    walk = F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_WALK)),
        once,
        lambda x, _: F.when(x < rows, x).otherwise(_feistel(x, size, seed)),
    )
    return F.when(once < rows, once).otherwise(walk)


def number_rows(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Add ``row_number`` from 0, in an order that only the values of ``key`` decide.

    Rows are numbered inside hash buckets, each behind the rows of the buckets before.
    Rows with equal keys are told apart by their other columns; full copies may swap.
    Returns the rows and their count.
    """
    rows = df.count()
    buckets = max(1, -(-rows // BUCKET_ROWS))
    placed = df.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    counts = placed.groupBy("bucket").agg(F.count("*").alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("bucket").orderBy(key, *[c for c in df.columns if c != key])
    numbered = placed.withColumn("place", F.row_number().over(inside) - 1).join(offsets, "bucket")
    return numbered.withColumn("row_number", F.col("offset") + F.col("place")).drop("bucket", "offset", "place"), rows


def shuffled_shards(docs: DataFrame, shards: int = 24, seed: int = 0) -> DataFrame:
    """Assign every document a shard and a slot in it; counts differ by one at most.

    ``docs`` needs doc_id and text. Returns (doc_id, size, text_crc32, shard, slot); size
    is the text's UTF-8 bytes plus 8. Null texts have no bytes. The result depends on the
    doc_ids and the seed, not on how the table is stored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    numbered, count = number_rows(rows, "doc_id")
    at = numbered.withColumn("at", permuted(F.col("row_number"), count, seed))
    return at.select(
        "doc_id",
        "size",
        "text_crc32",
        F.pmod("at", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("at") / shards).alias("slot"),
    )
