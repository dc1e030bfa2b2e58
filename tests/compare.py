"""Helpers that bring Spark and DuckDB results to one comparable form."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("raw_encounters", "encounter_dates", "landing_files", "ids_mapping")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def norm_rows(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def _key(row):
    return tuple((v is not None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(spark_rows, duck_rows, ordered: bool = False) -> bool:
    a = norm_rows(spark_rows)
    b = norm_rows(duck_rows)
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    return a == b


def diff(spark_rows, duck_rows, limit: int = 5):
    a = set(norm_rows(spark_rows))
    b = set(norm_rows(duck_rows))
    return {"only_spark": sorted(a - b, key=_key)[:limit], "only_duckdb": sorted(b - a, key=_key)[:limit]}
