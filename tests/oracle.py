"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_rows(sql: str, root: str):
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.6g}")
    if isinstance(v, Decimal):
        f = float(v)
        return int(f) if f.is_integer() else float(f"{f:.6g}")
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date, str)):
        return v
    return str(v)


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), str(v)) for v in row)


def tied_keys_sql(table: str, key: str, version: str, columns) -> str:
    """Keys whose newest landed rows tie on version, run and completeness but differ.

    For those keys the choice is free, so comparisons leave them out.
    """
    cols = ", ".join(columns)
    filled = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in columns)
    return f"""
    SELECT k FROM (
      SELECT {key} AS k, rank() OVER (PARTITION BY {key}
             ORDER BY {version} DESC NULLS LAST, run_timestamp DESC NULLS LAST, {filled} DESC) AS r, ({cols}) AS rowval
      FROM {table} WHERE {key} IS NOT NULL)
    WHERE r = 1 GROUP BY k HAVING count(DISTINCT rowval) > 1"""


def assert_same(df, sql: str, root: str, ignore=("ingested_datetime",),
                key: str | None = None, skip_keys_sql: str | None = None):
    """Row sets must match (order-insensitive), ignoring the listed columns.

    With ``key`` and ``skip_keys_sql``, rows whose key the second query lists
    are left out on both sides.
    """
    ref_cols, ref_rows = duckdb_rows(sql, root)
    got_cols = df.columns
    assert [c for c in got_cols] == ref_cols, (got_cols, ref_cols)
    got_rows = df.collect()
    if key and skip_keys_sql:
        _, skip = duckdb_rows(skip_keys_sql, root)
        skip = {r[0] for r in skip}
        ki = got_cols.index(key)
        got_rows = [r for r in got_rows if r[ki] not in skip]
        ref_rows = [r for r in ref_rows if r[ki] not in skip]
    keep = [i for i, c in enumerate(got_cols) if c not in ignore]
    got = sorted((tuple(_norm(r[i]) for i in keep) for r in got_rows), key=_key)
    ref = sorted((tuple(_norm(r[i]) for i in keep) for r in ref_rows), key=_key)
    assert len(got) == len(ref), f"rows: spark {len(got)} vs reference {len(ref)}"
    diffs = [(a, b) for a, b in zip(got, ref) if a != b]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
