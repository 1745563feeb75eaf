"""Helpers to compare a Spark job with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SOURCE_TABLES = [
    "bronze_captures",
    "search_pages",
    "marking_rules",
    "metric_baseline",
    "tribunal_catalog",
    "column_notes",
]


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _numeric_equal(a, b) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(a)))
    return a == b


def _key(row):
    return tuple((x is None, str(type(x).__name__ if not isinstance(x, (int, float)) else "num"), str(x) if not isinstance(x, (int, float)) else float(x)) for x in row)


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()], list(df.columns)


def duck_rows(con, sql: str):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return [tuple(_norm(v) for v in r) for r in res.fetchall()], cols


def compare(spark_df, con, sql: str) -> list[str]:
    """Differences between the job's rows and the SQL's rows, as a multiset."""
    s_rows, s_cols = spark_rows(spark_df)
    d_rows, d_cols = duck_rows(con, sql)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: spark={s_cols} sql={d_cols}")
        return problems
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark={len(s_rows)} sql={len(d_rows)}")
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    for a, b in zip(s_sorted, d_sorted):
        if len(a) != len(b) or not all(_numeric_equal(x, y) for x, y in zip(a, b)):
            problems.append(f"row differs:\n  spark={a}\n  sql  ={b}")
            if len(problems) > 5:
                break
    return problems
