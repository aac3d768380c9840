"""Run reference SQL in DuckDB over the Parquet tables and compare result multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("gh_events", "tracked_repos", "chat_messages", "intent_rules", "model_calls")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, places):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if abs(v) < 10 ** -(places + 3):
            return 0.0
        return float(f"{v:.{places + 4}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows, places=6):
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=_key)


def assert_same(spark_df, duck_result, places=6, columns=None):
    cols, drows = duck_result
    sdf = spark_df.select(*(columns or cols))
    srows = [tuple(r) for r in sdf.collect()]
    a, b = normalise(srows, places), normalise(drows, places)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first differing row:\n spark  {x}\n duckdb {y}"
