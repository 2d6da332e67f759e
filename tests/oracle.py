"""Comparing a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("num", v)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, datetime.datetime):
        return ("ts", v.replace(tzinfo=None))
    return ("val", v)


def _sort_key(row):
    return tuple((x[0], repr(x[1])) if x[0] != "num" else ("num", repr(round(x[1], 6))) for x in row)


def _close(a, b, rel: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is y
        if math.isnan(x) and math.isnan(y):
            return True
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if a[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(p, q, rel) for p, q in zip(a[1], b[1]))
    return a[1] == b[1]


def assert_same_rows(spark_rows: list, sql_rows: list[tuple], rel: float = 1e-9, ordered: bool = False) -> None:
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in sql_rows]
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    if not ordered:
        left.sort(key=_sort_key)
        right.sort(key=_sort_key)
    for a, b in zip(left, right):
        assert len(a) == len(b) and all(_close(p, q, rel) for p, q in zip(a, b)), f"{a} != {b}"
