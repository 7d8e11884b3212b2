"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, list | tuple):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _sort_key(row):
    out = []
    for kind, v in row:
        if kind == "f":
            v = round(v, 6)
        out.append((kind, v is None, "" if v is None else repr(v)))
    return out


def _same(a, b) -> bool:
    (ka, va), (kb, vb) = a, b
    if va is None or vb is None:
        return va is None and vb is None
    if ka == "f" or kb == "f":
        return math.isclose(float(va), float(vb), rel_tol=1e-9, abs_tol=1e-9)
    if ka == "d" and kb == "v" or ka == "v" and kb == "d":
        return Decimal(va) == Decimal(vb)
    return va == vb


def assert_same_rows(df: DataFrame, sql: str, folder: str, ordered_by: list[str] | None = None):
    """Same column names, and the same multiset of rows (order ignored)."""
    cols, expected = duckdb_rows(sql, folder)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted(([_norm(v) for v in r] for r in actual), key=_sort_key)
    e = sorted(([_norm(v) for v in r] for r in expected), key=_sort_key)
    for ra, re_ in zip(a, e, strict=True):
        assert len(ra) == len(re_)
        assert all(_same(x, y) for x, y in zip(ra, re_, strict=True)), (ra, re_)
