"""Helpers comparing a Spark result with DuckDB SQL of the expected result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("news_events", "news_mentions", "feed_lines", "feed_manifest", "feed_archives", "served_trends")


def duckdb_result(sql: str, root: Path) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        if t == t.normalize():
            return t.date().isoformat()
        return t.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _key(row):
    return tuple((0, 0.0, "") if v is None else (1, round(float(v), 6), "") if _is_number(v)
                 else (2, 0.0, str(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if _is_number(a) and _is_number(b):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    a_sorted, e_sorted = sorted(actual, key=_key), sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(a_sorted, e_sorted)):
        assert len(a) == len(e) and all(_close(x, y) for x, y in zip(a, e)), \
            f"{label}: row {i} differs:\n  spark  {a}\n  duckdb {e}"
