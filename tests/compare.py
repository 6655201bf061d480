"""Comparison of Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ["user_visit_action", "user_info", "analysis_task"]


def plain(value):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(plain(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, bool):
        return value
    return value


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(plain(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    rows = Counter(tuple(plain(v) for v in row) for row in result.fetchall())
    con.close()
    return columns, rows


def assert_same(df, sql: str, folder: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    missing = d_rows - s_rows
    extra = s_rows - d_rows
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected;"
        f" e.g. missing {list(missing)[:3]}, unexpected {list(extra)[:3]}"
    )
