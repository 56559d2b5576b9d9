"""Order-free comparison of a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("hr_raw", "forest_area", "land_area", "regions")


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, Decimal)):
        f = float(v)
        return 0.0 if f == 0 else f
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_cols, spark_rows, other_cols, other_rows, name=""):
    assert list(spark_cols) == list(other_cols), f"{name}: columns {spark_cols} != {other_cols}"
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in other_rows), key=_key)
    assert len(left) == len(right), f"{name}: {len(left)} rows != {len(right)} rows"
    for i, (a, b) in enumerate(zip(left, right)):
        if not all(_close(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"{name}: row {i} differs:\n spark  {a}\n oracle {b}")
