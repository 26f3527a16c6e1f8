"""Remove lines that many documents share, such as menus, notices and cookie banners.

Every text is split into lines, a line's key (trimmed, lower-cased) is hashed to 128 bits,
and the documents that hold each key are counted. Lines with frequent keys are dropped and
the others put back in order. Everything is a column expression, an aggregation or a join.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.stages import staged

SPACE = " \t\n\x0b\x0c\r"
# Keys dropped before the shuffle. A key beyond these holds less than one part in
# BROADCAST_KEYS of all lines, so no task of the shuffle gets a large share.
BROADCAST_KEYS = 10_000


def line_key(line: Column) -> Column:
    """The line without outer white space and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(F.lit(seed), key) for seed in (0, 1)]


def frequent_keys(docs: DataFrame, min_documents: int, min_length: int) -> DataFrame:
    """(hi, lo, n): hashes of the keys that ``min_documents`` rows or more hold in ``lines``."""
    keys = F.array_distinct(F.transform("lines", line_key))
    keys = F.filter(keys, lambda key: F.char_length(key) >= min_length)
    hi, lo = _hashes(F.col("key"))
    held = docs.select(F.explode(keys).alias("key")).select(hi.alias("hi"), lo.alias("lo"))
    return held.groupBy("hi", "lo").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents)


def drop_frequent_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1) -> DataFrame:
    """Drop every line whose key is in ``min_documents`` documents or more.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row per row of
    ``docs``: (doc_id, n_lines, n_dropped, kept_text). Lines end at a line feed; null and
    empty texts are one empty line. Keys under ``min_length`` characters are never dropped.
    Each row counts as a document of its own, also rows with a null or repeated doc_id.
    Texts of any length are handled whole. An empty table gives an empty table.
    """
    # Stored row numbers stay the same when a lost task is repeated.
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "numbered")
    split = rows.select("row", "doc_id", F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines"))
    frequent = staged(frequent_keys(split, min_documents, min_length), "frequent-lines")
    commonest = frequent.orderBy(F.desc("n"), "hi", "lo").limit(BROADCAST_KEYS).select("hi", "lo")

    # Place 0 is no line; it keeps the document when all its lines go.
    places = F.posexplode(F.concat(F.array(F.lit(None).cast("string")), "lines")).alias("place", "line")
    marked = split.select("row", "doc_id", F.size("lines").cast("long").alias("n_lines"), places)
    key = line_key(F.col("line"))
    # What must stay gets a hash of its place, which spreads it over all tasks.
    stays = F.col("line").isNull() | (F.char_length(key) < min_length)
    own = [F.xxhash64(F.lit(seed), "row", "place") for seed in (2, 3)]
    hashed = marked.select("*", *[F.when(stays, o).otherwise(h).alias(n) for n, o, h in zip(("hi", "lo"), own, _hashes(key), strict=True)])
    kept = hashed
    for keys in (F.broadcast(commonest), frequent.select("hi", "lo")):
        kept = kept.join(keys, ["hi", "lo"], "left_anti")

    whole = kept.groupBy("row", "doc_id", "n_lines").agg(F.array_sort(F.collect_list(F.struct("place", "line"))).alias("kept"))
    n_kept = F.size("kept") - 1
    return whole.select(
        "doc_id",
        "n_lines",
        (F.col("n_lines") - n_kept).alias("n_dropped"),
        F.array_join(F.slice(F.col("kept")["line"], 2, n_kept), "\n").alias("kept_text"),
    )
