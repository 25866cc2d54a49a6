"""Bag comparison of Spark results with equivalent DuckDB SQL.

Rows are compared as bags (order ignored). Non-float values must be equal;
floats are compared with a relative tolerance, since the two engines may sum
in a different order.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import duckdb

TABLES = (
    "api_requests", "log_lines", "host_samples", "process_samples", "service_states",
    "container_states", "cluster_states", "scrape_targets", "metric_samples", "host_facts",
    "customers", "bank_transactions",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.01"))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _split(row):
    key, floats = [], []
    for v in row:
        v = _norm(v)
        if isinstance(v, float):
            key.append("<f>")
            floats.append(v)
        else:
            key.append(v)
    return tuple(key), tuple(floats)


def _close(a: float, b: float) -> bool:
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def mismatch(spark_rows, sql_rows, limit: int = 5) -> str | None:
    """None when the bags agree, else a short description of the difference."""
    groups_a, groups_b = defaultdict(list), defaultdict(list)
    for r in spark_rows:
        k, f = _split(r)
        groups_a[k].append(f)
    for r in sql_rows:
        k, f = _split(r)
        groups_b[k].append(f)
    bad = []
    for k in set(groups_a) | set(groups_b):
        fa = sorted(groups_a.get(k, []), key=lambda t: [x if not math.isnan(x) else math.inf for x in t])
        fb = sorted(groups_b.get(k, []), key=lambda t: [x if not math.isnan(x) else math.inf for x in t])
        if len(fa) != len(fb) or not all(
            all(_close(x, y) for x, y in zip(ta, tb)) for ta, tb in zip(fa, fb)
        ):
            bad.append((k, fa[:2], fb[:2]))
    if not bad:
        return None
    return f"{len(bad)} differing keys, e.g. " + "; ".join(map(str, bad[:limit]))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def sql_rows(con, sql: str):
    return con.execute(sql).fetchall()
