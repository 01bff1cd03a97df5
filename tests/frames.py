"""Comparing result tables as multisets of rows, with a tolerance for doubles."""

from __future__ import annotations

import math

import duckdb
import pandas as pd


def duckdb_query(source_dir: str, sql: str, tables: list[str]) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except Exception:
            return v
    import datetime as _dt
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        return _dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        import datetime as dt
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, v) if not isinstance(v, (int, float)) or isinstance(v, bool)
                 else (1, float(v)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 2e-6) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = sorted(rows_of(actual), key=lambda r: repr(_key(r)))
    e = sorted(rows_of(expected), key=lambda r: repr(_key(r)))
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    # Sorting with rounded doubles can order nearly equal rows differently; match greedily.
    for ra, re_ in zip(a, e):
        if not _row_close(ra, re_, tol):
            remaining = [r for r in e if _row_close(ra, r, tol)]
            assert remaining, f"row {ra} not expected; nearest expected {re_}"


def _row_close(a: tuple, b: tuple, tol: float) -> bool:
    for x, y in zip(a, b):
        if x is None or y is None:
            if x is not y:
                return False
        elif isinstance(x, float) or isinstance(y, float):
            if isinstance(x, bool) or isinstance(y, bool):
                if x != y:
                    return False
            elif abs(float(x) - float(y)) > tol * max(1.0, abs(float(y))):
                return False
        elif x != y:
            return False
    return True
