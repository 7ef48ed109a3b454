"""Comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "product_master", "sale_feed", "pos_file_lines", "customer_master", "store_master", "late_products",
)


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with the raw tables of ``base_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v)), v) for v in row)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def assert_same(df: DataFrame, base_dir: str, sql: str, ordered: bool = False) -> int:
    """Assert the DataFrame equals the SQL result; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(base_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = [tuple(_norm(v) for v in r) for r in s_rows]
    d = [tuple(_norm(v) for v in r) for r in d_rows]
    if not ordered:
        s, d = sorted(s, key=_key), sorted(d, key=_key)
    if s != d:
        only_s = [r for r in s if r not in set(d)][:5]
        only_d = [r for r in d if r not in set(s)][:5]
        raise AssertionError(
            f"{len(s)} vs {len(d)} rows; only in Spark: {only_s}; only in SQL: {only_d}"
        )
    return len(s)
