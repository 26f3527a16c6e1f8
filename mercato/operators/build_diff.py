"""What a new build changed against an earlier one, key by key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOLERANCE = 1e-9


def _row_hash(columns: list[str], seed: int) -> Column:
    """A hash of a row that tells nulls in different columns apart."""
    return F.xxhash64(F.lit(seed), *[x for c in columns for x in (F.isnull(c), F.col(c))])


def changed_keys(before: DataFrame, after: DataFrame, name: str) -> DataFrame:
    """Keys of a table whose rows differ between two builds.

    The first column is the key. Rows are compared as multisets: over hashes of all columns
    but doubles, which are equal within one part in a billion. Returns (table_name, row_key,
    change, rows_before, rows_after), with change ``added``, ``removed`` or ``changed``.
    """
    key = before.columns[0]
    doubles = [c for c, kind in before.dtypes if kind == "double"]
    exact = [c for c in before.columns if c not in doubles]
    sides = [
        df.select(
            F.col(key).cast("string").alias("row_key"),
            _row_hash(exact, 0).alias("hi"),
            _row_hash(exact, 1).alias("lo"),
            F.lit(new).alias("new"),
            *[F.col(c).alias(f"d{i}") for i, c in enumerate(doubles)],
        )
        for df, new in ((before, False), (after, True))
    ]

    def of(side: bool, value: Column) -> Column:
        return F.when(F.col("new") == side, value)

    def differs(a: Column, b: Column) -> Column:
        return F.when(a.isNull() | b.isNull(), a.isNotNull() | b.isNotNull()).otherwise(F.abs(a - b) > TOLERANCE * F.greatest(F.abs(a), F.abs(b)))

    measures = [(f, i) for f in (F.count, F.min, F.max, F.sum) for i in range(len(doubles))]
    counts = [F.count(of(side, F.lit(1))).alias(n) for side, n in ((False, "rows_before"), (True, "rows_after"))]
    values = [f(of(side, F.col(f"d{i}"))).alias(f"m{j}_{side}") for j, (f, i) in enumerate(measures) for side in (False, True)]
    rows = sides[0].unionByName(sides[1]).groupBy("row_key", "hi", "lo").agg(*counts, *values)
    unlike = [differs(F.col(f"m{j}_False"), F.col(f"m{j}_True")) for j in range(len(measures))]
    differ = reduce(lambda a, b: a | b, unlike, F.col("rows_before") != F.col("rows_after"))
    keys = rows.withColumn("differ", differ).groupBy("row_key").agg(
        F.bool_or("differ").alias("differ"), F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after")
    )
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return keys.where("differ").select(F.lit(name).alias("table_name"), "row_key", change.alias("change"), "rows_before", "rows_after")
