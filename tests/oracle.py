"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["staging_sales", "brand_dim", "model_dim", "color_dim", "customer_dim", "sale_facts"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, repr(round(v, 9)))
    if isinstance(v, decimal.Decimal):
        return (1, str(v.normalize()) if v == v else "nan")
    if isinstance(v, (dt.date, dt.datetime)):
        return (1, v.isoformat())
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, int):
        return (1, str(v))
    return (1, str(v))


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False, columns: list[str] | None = None):
    if columns:
        spark_df = spark_df.select(*columns)
        sql = f"SELECT {', '.join(columns)} FROM ({sql})"
    got, want = rows_of_spark(spark_df), rows_of_sql(con, sql)
    if not ordered:
        got, want = sorted(got), sorted(want)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:5]
        missing = [r for r in want if r not in gs][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; extra={extra} missing={missing}")
