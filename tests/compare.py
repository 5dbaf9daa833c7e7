"""Helpers to compare a Spark result with a DuckDB statement as multisets."""

from __future__ import annotations

import os
import math

import duckdb
import pandas as pd

TABLES = ["clickstream", "topic_messages", "hub_events", "landing_files", "json_docs",
          "persons", "programs", "statuses", "events", "customer", "orders"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except Exception:
            return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def rows(df_rows, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in df_rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return rows([r.asDict(recursive=True) for r in df.collect()], df.columns)


def duck_rows(con, sql, columns) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = [dict(zip(names, r)) for r in res.fetchall()]
    return rows(data, columns)


def assert_same(df, con, sql):
    got = spark_rows(df)
    want = duck_rows(con, sql, df.columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if got != want:
        diff = [(a, b) for a, b in zip(got, want) if a != b][:5]
        raise AssertionError(f"first differences: {diff}")
