"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = [
    "activity_log",
    "archive_files",
    "accounts",
    "account_repos",
    "account_events",
    "category_weights",
    "topic_pools",
    "star_tiers",
]

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_plain(v) for v in row) for row in cur.fetchall()]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c)
        cols.append(c.alias(field.name))
    rows = df.select(*cols).collect()
    return df.columns, [tuple(_plain(v) for v in row) for row in rows]


def _plain(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - _EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    if isinstance(v, Decimal):
        return float(v)
    return v


def _key(row: tuple) -> tuple:
    return tuple((v is None, repr(v)) for v in row)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        fa, fb = float(a), float(b)
        if math.isnan(fa) and math.isnan(fb):
            return True
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
    return a == b


def assert_same_rows(df: DataFrame, sql: str, data_dir: str, tol: float = 1e-9) -> int:
    """Assert the Spark frame and the DuckDB statement hold the same rows (as a multiset)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs duckdb {len(d_rows)}"
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    bad = [(a, b) for a, b in zip(s_sorted, d_sorted) if not _close(a, b, tol)]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} vs duckdb {bad[0][1]}"
    return len(s_rows)
