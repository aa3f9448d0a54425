"""Helpers for testing jobs against independently written DuckDB SQL.

Results are compared as multisets of rows: order is ignored (sort queries
are checked separately), doubles match to a relative tolerance, and
timestamps are compared as UTC instants.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

LANDED_TABLES = ("race_payloads", "team_names", "sponsor_links", "price_bars")


def duckdb_rows(sql: str, folder: str, tables: Iterable[str] = LANDED_TABLES) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over ``<folder>/<table>.parquet`` views; return column names and rows."""
    import duckdb

    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for t in tables:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder.rstrip('/')}/{t}.parquet')")
        rel = con.execute(sql)
        names = [d[0] for d in rel.description]
        return names, rel.fetchall()
    finally:
        con.close()


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    """Collect a (small, test-sized) DataFrame as column names and plain tuples."""
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "is_nan") and not isinstance(v, int):
        return float(v)
    return v


def _sort_key(row: Sequence) -> tuple:
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 6):.6f}"))
        elif isinstance(v, int):
            key.append((1, f"{v:020d}" if v >= 0 else f"-{-v:020d}"))
        else:
            key.append((2, repr(v)))
    return tuple(key)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, int | float) and isinstance(b, int | float):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b, strict=True))
    return a == b


def compare_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two multisets of rows, as messages (empty when equal)."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_sort_key)
    problems: list[str] = []
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} != {len(b)}")
    for x, y in zip(a, b, strict=False):
        if not _close(x, y, rel):
            problems.append(f"first differing rows:\n  {x}\n  {y}")
            break
    return problems[:limit]


def compare_with_sql(df: DataFrame, sql: str, folder: str, rel: float = 1e-9) -> list[str]:
    """Differences between a job's result and a DuckDB statement over the same landed tables."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: {s_cols} != {d_cols}")
    return problems + compare_rows(s_rows, d_rows, rel)
