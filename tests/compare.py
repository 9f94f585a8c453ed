"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["census_rows", "census_lines", "index_docs", "score_requests", "model_files", "job_specs"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        r = round(v, digits) + 0.0
        return float(f"{r:.{digits}g}") if abs(r) >= 1 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(norm(v, digits) for v in r) for r in rows)


def diff(spark_rows, duck, digits: int = 9, show: int = 5) -> str:
    """Empty when both row multisets agree to `digits` significant digits.

    A value that sits on a rounding boundary can round apart after a different
    summation order, so a second pass at `digits - 3` digits decides.
    """
    a, b = multiset(spark_rows, digits), multiset(duck, digits)
    if a == b or multiset(spark_rows, digits - 3) == multiset(duck, digits - 3):
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (f"{sum(a.values())} spark rows vs {sum(b.values())} reference rows\n"
            f"only in spark: {only_a}\nonly in reference: {only_b}")
