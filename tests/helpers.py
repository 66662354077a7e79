"""Comparison helpers for tests."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def norm(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df, digits: int = 6) -> list:
    return sorted((norm(tuple(r), digits) for r in df.collect()), key=repr)


def duck_rows(data_dir: str, sql: str, digits: int = 6) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return sorted((norm(tuple(r), digits) for r in con.execute(sql).fetchall()), key=repr)
