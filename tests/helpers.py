"""Comparison helpers: Spark results against DuckDB statements."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from reelstat.duckdb_sql import RAW_VIEWS


def duck(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_VIEWS:
        path = os.path.join(sf_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def normalise(rows, places: int = 9):
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same(df, sf_dir: str, sql: str, places: int = 9, ordered: bool = False):
    """Same columns and the same multiset of rows (floats to ``places``)."""
    cols, expected = duck(sf_dir, sql)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, (df.columns, cols)
    if ordered:
        assert [tuple(_norm(v, places) for v in r) for r in got] == [
            tuple(_norm(v, places) for v in r) for r in expected
        ]
    a, b = normalise(got, places), normalise(expected, places)
    if a != b:
        only_spark = list((a - b).items())[:5]
        only_duck = list((b - a).items())[:5]
        raise AssertionError(f"rows differ; spark-only {only_spark}; duckdb-only {only_duck}")
