"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import decimal
import math
import os
from collections import Counter

import duckdb

from mercato.schemas import FEED_DDL, RAW_DDL

FLOAT_TOL = 1e-9


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per raw export and feed under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in [*RAW_DDL, *FEED_DDL]:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v == v else "nan")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=FLOAT_TOL, abs_tol=FLOAT_TOL)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return False
        return math.isclose(float(a), float(b), rel_tol=FLOAT_TOL, abs_tol=FLOAT_TOL)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def assert_same_rows(df, con, sql: str, ordered: bool = False) -> None:
    """Assert the Spark frame and the SQL result hold the same rows (as multisets unless
    ``ordered``), with column names equal and doubles equal within a tolerance."""
    cols, expected = rows_of_sql(con, sql)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    actual = rows_of_spark(df)
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    bad = [(a, e) for a, e in zip(actual, expected) if not all(_close(x, y) for x, y in zip(a, e))]
    if bad and not ordered:
        # Floating noise can reorder string keys of doubles; fall back to a multiset check.
        ca = Counter(tuple(_norm(x) for x in r) for r in actual)
        ce = Counter(tuple(_norm(x) for x in r) for r in expected)
        if ca == ce:
            return
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
