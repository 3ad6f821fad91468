"""Compare a Spark answer with an independent DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("menu", "purchases", "members", "pizza_toppings", "pizza_recipes", "customer_orders",
          "runner_orders", "runners", "subscriptions", "customer_nodes", "customer_transactions",
          "weekly_sales", "plans", "pizza_prices", "runner_ratings")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 if not isinstance(v, float) else (False, "float", round(v, 6))
                 for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, data_dir: str, sql: str):
    s_cols = spark_df.columns
    s_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    s_sorted = sorted(s_rows, key=_sort_key)
    d_sorted = sorted(d_rows, key=_sort_key)
    for a, b in zip(s_sorted, d_sorted):
        assert all(_close(x, y) for x, y in zip(a, b)), f"rows differ: {a} vs {b}"
