"""Comparing Spark results with expected rows as multisets of values."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from typing import Iterable, Sequence

TABLES = ["txn_raw", "product_catalog", "landing_lines", "dashboard_requests"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over views named after the tables of ``data_dir``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return _norm(float(v), digits)
    return v


def normalise(rows: Iterable[Sequence], digits: int = 12) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff_rows(spark_rows: Iterable[Sequence], ref_rows: Iterable[Sequence], digits: int = 12) -> tuple[list, list]:
    """Rows only in Spark's result and rows only in the expected rows, after rounding floats."""
    a, b = normalise(spark_rows, digits), normalise(ref_rows, digits)
    return sorted((a - b).elements(), key=repr)[:10], sorted((b - a).elements(), key=repr)[:10]
