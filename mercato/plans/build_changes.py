"""Compare two staged builds of the warehouse, table by table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from mercato.operators.build_diff import changed_keys
from mercato.schemas import STAR_TABLES
from mercato.sources.staging import read_table


def build_changes(spark: SparkSession, last: str, new: str) -> DataFrame:
    """Every key of the star tables and the rollup that differs between the builds staged
    under ``last`` and ``new``."""
    names = [*STAR_TABLES, "seller_kpis"]
    return reduce(DataFrame.unionByName, [changed_keys(read_table(spark, last, n), read_table(spark, new, n), n) for n in names])
