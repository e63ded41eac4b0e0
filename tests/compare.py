"""Order-insensitive comparison of result tables with a float tolerance."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd


def duckdb_with_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ("usage_raw", "usage_typed", "usage_feed"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is datetime.date:
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        out.append(tuple(None if (x is pd.NaT or (isinstance(x, float) and math.isnan(x))) else _norm(x) for x in rec))
    return out


def _key(row: tuple) -> tuple:
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6g}")
        if isinstance(v, (bool, int)):
            return (1, f"{float(v):.6g}")
        return (2, str(v))

    return tuple(k(v) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, label: str = "") -> None:
    """Equal column names and equal rows as multisets (floats to 1e-9)."""
    assert list(actual.columns) == list(expected.columns), f"{label}: columns {list(actual.columns)} != {list(expected.columns)}"
    a, e = sorted(_rows(actual), key=_key), sorted(_rows(expected), key=_key)
    assert len(a) == len(e), f"{label}: {len(a)} rows != {len(e)} expected"
    for i, (ra, re_) in enumerate(zip(a, e)):
        if not all(_close(x, y) for x, y in zip(ra, re_)):
            raise AssertionError(f"{label}: row {i} differs:\n  got      {ra}\n  expected {re_}")
