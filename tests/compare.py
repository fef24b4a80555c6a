"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["trades", "users", "trade_feed", "product_sales", "product_catalog"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "")
        return (2, round(v, 6))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, (int,)):
        return (2, float(v))
    return (4, str(v))


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(df, folder: str, sql: str, columns: list[str] | None = None) -> int:
    """Compare the Spark DataFrame with the SQL result as multisets of rows; returns the row count."""
    cols, expected = duckdb_rows(folder, sql)
    columns = columns or cols
    assert set(columns) <= set(df.columns), (columns, df.columns)
    got = [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]
    idx = [cols.index(c) for c in columns]
    exp = [tuple(_norm(row[i]) for i in idx) for row in expected]
    assert len(got) == len(exp), f"row count {len(got)} != expected {len(exp)}"
    got.sort(key=lambda r: tuple(_key(v) for v in r))
    exp.sort(key=lambda r: tuple(_key(v) for v in r))
    for g, e in zip(got, exp):
        assert all(same_value(a, b) for a, b in zip(g, e)), f"row differs:\n got {g}\n exp {e}"
    return len(got)
