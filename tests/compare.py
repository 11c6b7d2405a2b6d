"""Row comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("sensor_messages", "monitor_links", "legacy_buckets", "model_runs", "forecast_requests", "live_requests")


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def duck_rows(data_dir: str, sql: str, columns: list[str], digits: int = 6):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = list(rel.columns)
    idx = [names.index(c) for c in columns]
    return sorted(tuple(_norm(r[i], digits) for i in idx) for r in rel.fetchall())


def spark_rows(df, columns: list[str], digits: int = 6):
    return sorted(tuple(_norm(r[c], digits) for c in columns) for r in df.collect())


def assert_same(df, data_dir: str, sql: str, digits: int = 6) -> int:
    cols = list(df.columns)
    a = spark_rows(df, cols, digits)
    b = duck_rows(data_dir, sql, cols, digits)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"spark {len(a)} rows, duckdb {len(b)} rows; only spark {sorted(sa - sb)[:3]}; only duckdb {sorted(sb - sa)[:3]}"
        )
    return len(a)
