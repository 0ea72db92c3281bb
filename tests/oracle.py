"""Comparing a Spark DataFrame with a SQL statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from ledgerloom.sources.catalog import LANDING_TABLES, PURCHASING_TABLES

TABLES = LANDING_TABLES + PURCHASING_TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        return 0.0 if abs(f) < 1e-9 else float(f"{f:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def diff(spark_rows, sql_rows, limit=5):
    a, b = Counter(spark_rows), Counter(sql_rows)
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return only_spark, only_sql


def assert_same(df, con, sql, columns=None):
    columns = columns or df.columns
    s_rows = rows_of_spark(df, columns)
    q_rows = rows_of_sql(con, sql, columns)
    only_spark, only_sql = diff(s_rows, q_rows)
    assert not only_spark and not only_sql, (
        f"{len(s_rows)} spark rows vs {len(q_rows)} sql rows\nonly in spark: {only_spark}\nonly in sql: {only_sql}"
    )


def tie_free_copy(src: str, dst: str) -> str:
    """Copy the landing tables, dropping all but one of the rows that tie on both
    version-order columns while differing in content (their winner is unspecified).
    Nulls, replays, exact copies and repeated keys stay as they are."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(
            f"""COPY (SELECT * EXCLUDE (_r, _k) FROM (
                  SELECT *, rank() OVER w AS _r,
                    dense_rank() OVER (PARTITION BY coalesce(_environment, ''), lower(id),
                      coalesce(lastModifiedDateTime, TIMESTAMP '1900-01-01'), _loadedAt ORDER BY t::VARCHAR) AS _k
                  FROM read_parquet('{src}/{t}.parquet') t
                  WINDOW w AS (PARTITION BY coalesce(_environment, ''), lower(id)
                               ORDER BY coalesce(lastModifiedDateTime, TIMESTAMP '1900-01-01') DESC, _loadedAt DESC))
                WHERE NOT (_r = 1 AND _k > 1))
              TO '{dst}/{t}.parquet' (FORMAT PARQUET)"""
        )
    return dst
