"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["service_requests", "housing_buildings", "open_datasets", "dataset_lines",
          "column_extracts", "extract_manifests", "dictionary_terms"]


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{root}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_equal(spark_rows, duck_rows, rel: float = 1e-9):
    """Return a list of mismatch descriptions (empty when equal)."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y):
            problems.append(f"widths differ: {x} vs {y}")
            continue
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)):
                if abs(u - v) > max(1e-6, rel * max(abs(u), abs(v))):
                    problems.append(f"{x} vs {y}")
                    break
            elif u != v:
                problems.append(f"{x} vs {y}")
                break
        if len(problems) > 5:
            break
    return problems
