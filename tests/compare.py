"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(tables: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6) + 0.0)
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    return (5, str(v))


def normalise(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff(df, tables: str, sql: str, limit: int = 5):
    """Return a short description of mismatches ('' when equal)."""
    cols, expected = duckdb_rows(tables, sql)
    got = spark_rows(df)
    if list(df.columns) != list(cols):
        return f"columns differ: spark={df.columns} duckdb={cols}"
    a, b = normalise(got), normalise(expected)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_spark = [r for r in a if r not in sb][:limit]
    only_duck = [r for r in b if r not in sa][:limit]
    return (f"rows spark={len(a)} duckdb={len(b)}\n only spark: {only_spark}\n only duckdb: {only_duck}")
