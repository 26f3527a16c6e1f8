"""Usual names for the spellings of a city."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import plain_text


def _shortened(name: Column) -> Column:
    """Hashes of the name and of the name without each one of its characters.

    Two names that are one edit apart always have one of these in common.
    """
    # Without the character at place i; place 0 is none.
    without = F.transform(
        F.sequence(F.lit(0), F.char_length(name)),
        lambda i: F.xxhash64(F.concat(F.substr(name, F.lit(1), F.greatest(i - 1, F.lit(0))), F.substr(name, i + 1))),
    )
    return F.array_distinct(without)


def city_name_map(*places: DataFrame) -> DataFrame:
    """The usual name of every stored spelling of a city, within its state.

    ``places`` are tables of (state, city). A spelling's own name is its trimmed, lower-cased
    text; its usual name is the most frequent one of the state at most one edit away (ties:
    the smallest). Names meet by what is left without one character, not all with all.
    """
    rows = reduce(DataFrame.unionAll, [p.select("state", "city") for p in places]).where("state IS NOT NULL AND city IS NOT NULL")
    spellings = rows.groupBy("state", "city").agg(F.count("*").alias("row_count")).withColumn("name", plain_text("city"))
    names = spellings.groupBy("state", "name").agg(F.sum("row_count").alias("weight"))
    keyed = names.select("state", "name", "weight", F.explode(_shortened(F.col("name"))).alias("key"))
    others = keyed.select("state", "key", F.col("name").alias("other"), F.col("weight").alias("other_weight"))
    near = keyed.join(others, ["state", "key"]).where(F.levenshtein("name", "other") <= 1)
    best = near.groupBy("state", "name").agg(F.min(F.struct((-F.col("other_weight")).alias("rank"), "other")).alias("best"))
    return spellings.join(best, ["state", "name"]).select("state", "city", "row_count", F.col("best.other").alias("usual_name"))
