"""Helpers to compare Spark results with DuckDB reference SQL and with plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["spans", "trace_batches", "metric_batches", "stored_samples", "stored_exemplars", "events"]


def duck(tables_dir: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", int((v - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1)))
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=False) for r in df.collect()]


def same_value(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(actual: list[dict], expected: list[dict], key: list[str], columns: list[str] | None = None):
    cols = columns or list(expected[0].keys() if expected else (actual[0].keys() if actual else []))

    def index(rows):
        out = {}
        for r in rows:
            k = tuple(norm(r[c]) for c in key)
            assert k not in out, f"duplicate key {k}"
            out[k] = {c: norm(r[c]) for c in cols}
        return out
    a, e = index(actual), index(expected)
    missing = set(e) - set(a)
    extra = set(a) - set(e)
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]} ({len(a)} vs {len(e)})"
    for k in e:
        for c in cols:
            assert same_value(a[k][c], e[k][c]), f"{k} {c}: {a[k][c]!r} != {e[k][c]!r}"


def assert_same_multiset(actual: list[dict], expected: list[dict], columns: list[str]):
    def bag(rows):
        out = {}
        for r in rows:
            k = tuple(norm(r[c]) for c in columns)
            out[k] = out.get(k, 0) + 1
        return out
    a, e = bag(actual), bag(expected)
    assert a == e, f"{len(actual)} rows vs {len(expected)}; first differences {list(set(a.items()) ^ set(e.items()))[:3]}"
