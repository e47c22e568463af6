"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from shelfline.plans.layers import RAW_TABLES

EXTRA_TABLES = ("customer_loads", "product_loads", "supply_deliveries")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES + EXTRA_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _sort_key(row):
    return tuple((x is None, "" if x is None else (f"{x:.6g}" if isinstance(x, float) else str(x))) for x in row)


def _close(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_df, root: str, sql: str, tol: float = 1e-9, loose: dict[str, float] | None = None) -> None:
    cols, ref = duckdb_rows(root, sql)
    got_cols = spark_df.columns
    assert cols == got_cols, f"columns differ:\n reference {cols}\n job       {got_cols}"
    got = [tuple(_canon(v) for v in r) for r in spark_df.collect()]
    ref = [tuple(_canon(v) for v in r) for r in ref]
    assert len(got) == len(ref), f"row counts differ: job {len(got)}, reference {len(ref)}"
    got.sort(key=_sort_key)
    ref.sort(key=_sort_key)
    tols = [(loose or {}).get(c, tol) for c in cols]
    bad = []
    for g, r in zip(got, ref):
        diffs = [(c, gv, rv) for c, gv, rv, t in zip(cols, g, r, tols) if not _close(gv, rv, t)]
        if diffs:
            bad.append(diffs)
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
