"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from geopanel.tables import INPUT_TABLES


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__int__") and type(v).__name__ == "Decimal":
        return float(v)
    return v


def diff_rows(spark_rows, sql_rows, places: int = 6, limit: int = 5):
    """Multiset difference of two row lists after rounding floats."""
    a = Counter(tuple(_norm(v, places) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v, places) for v in r) for r in sql_rows)
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return sum((a - b).values()), sum((b - a).values()), only_spark, only_sql


def compare(spark, fn, sql: str, folder: str, places: int = 6):
    df = fn(spark, folder)
    spark_rows = [tuple(r) for r in df.collect()]
    cols, sql_rows = duckdb_rows(folder, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    return len(spark_rows), len(sql_rows), diff_rows(spark_rows, sql_rows, places)
