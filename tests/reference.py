"""Run reference SQL in DuckDB over a folder of tables and compare results."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb

TABLES = ("update_log", "ingest_requests", "profile_snapshot", "metric_samples",
          "jmx_readings", "topic_catalog")


def connect(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(con, sql: str) -> list[dict]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def norm(v, as_json: bool = False):
    if as_json and isinstance(v, str):
        return norm(json.loads(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def rows_of(records, columns, json_cols=()):
    out = []
    for r in records:
        out.append(tuple(norm(r[c], c in json_cols) for c in columns))
    return sorted(out, key=repr)
