"""Rows of Spark and DuckDB results in comparable form."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, bool):
        return bool(v)
    return v


def rows_of_spark(df):
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def rows_of_duckdb(sql: str, tables_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return Counter(tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall())


def assert_same_rows(df, sql: str, tables_dir: str):
    got, want = rows_of_spark(df), rows_of_duckdb(sql, tables_dir)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
