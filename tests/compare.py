"""Checking a Spark query against a SQL statement of the same result.

``duckdb_result`` runs a statement over the Parquet tables of a folder (each
registered as a view named after its table). ``frames_match`` compares two
pandas frames as multisets of rows, with a relative tolerance for floats.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import pandas as pd


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    try:
        for p in sorted(Path(root).glob("*.parquet")):
            con.execute(f"create view \"{p.stem}\" as select * from read_parquet('{p}')")
        return con.sql(sql).df()
    finally:
        con.close()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist(), digits)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(df: pd.DataFrame, digits: int = 9) -> Counter:
    df = df.astype(object).where(pd.notna(df), None)
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.itertuples(index=False, name=None))


def frames_match(got: pd.DataFrame, want: pd.DataFrame, digits: int = 9) -> tuple[bool, str]:
    if list(got.columns) != list(want.columns):
        return False, f"columns differ: {list(got.columns)} != {list(want.columns)}"
    a, b = rows_of(got, digits), rows_of(want, digits)
    if a == b:
        return True, ""
    extra = list((a - b).elements())[:5]
    missing = list((b - a).elements())[:5]
    return False, (f"{sum(a.values())} rows vs {sum(b.values())} expected; "
                   f"unexpected {extra}; missing {missing}")
