"""Tables that one operator writes between its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import run_folder


def staged(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then read a stored table: a lost executor costs only its own tasks, and
    nothing before this point runs twice.
    """
    path = f"{run_folder(df.sparkSession, step)}/{step}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """Rows as (doc_id, text, others) with a number of their own for doc_id, stored.

    Operators that need unique ids then also take rows with a null or repeated doc_id.
    """
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    return staged(docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", others), "numbered")


def unnumbered(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of :func:`numbered` with the columns that they had before."""
    return rows.select(*[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in columns])
