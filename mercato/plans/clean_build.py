"""Build the star schema from cleaned exports, so that no order or sale counts twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import cleaning as C
from mercato.operators.star import build_star
from mercato.schemas import COUNTED_RAW_TABLES
from mercato.session import run_folder
from mercato.sources.raw import read_raw
from mercato.sources.staging import read_table, write_table


def build_clean_star(spark: SparkSession, raw: dict[str, DataFrame], out: str) -> DataFrame:
    """Write audited exports, orphan lines with their faults, and star tables over the kept
    rows to ``out``; return what became of each export's rows."""
    for name in raw:
        write_table(C.audit(name, raw), f"{out}/audited", name)
    audited = {name: read_table(spark, f"{out}/audited", name) for name in raw}
    orphans = audited["order_lines"].where(F.size("_faults") > 0)
    write_table(orphans.drop("_place").withColumnsRenamed({"_faults": "faults", "_rows": "copies"}), out, "orphan_lines")
    for name, df in build_star({name: C.kept_rows(df) for name, df in audited.items()}).items():
        write_table(df, f"{out}/staged", name)
    return reduce(DataFrame.unionByName, [C.cleaning_summary(audited[n], n) for n in COUNTED_RAW_TABLES])


def clean_star_build(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw exports under ``root`` and build the star schema from what is kept."""
    return build_clean_star(spark, read_raw(spark, root), run_folder(spark, "clean_star_build"))
