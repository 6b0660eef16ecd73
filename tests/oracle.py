"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("users", "cottages", "packages", "safari_types", "bookings", "safari_bookings", "payments",
          "safari_enquiries", "booking_requests", "booking_changes", "entity_changes", "request_log")


def duckdb_rows(path: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        file = os.path.join(path, f"{name}.parquet")
        if os.path.exists(file):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if hasattr(v, "asDict"):
        return ("m", tuple((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return ("m", tuple((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, path: str, sql: str):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(path, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=repr)
    d = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=repr)
    assert len(s) == len(d), f"row counts differ: spark {len(s)} duckdb {len(d)}"
    diffs = [(a, b) for a, b in zip(s, d) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
