"""Reusable relational operators built from plain DataFrame calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel.functions.time import day_range


def latest_per_key(df: DataFrame, key: str, order: str, columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    Rows that tie on ``order`` must be identical (they are copies).  The
    maximum of a struct led by the order column is an ordinary aggregate, so
    Spark combines it map-side before the shuffle on ``key``: copies and old
    versions shrink before they cross the network.
    """
    cols = [c for c in (columns or df.columns) if c not in (key, order)]
    packed = F.max(F.struct(F.col(order), *[F.col(c) for c in cols])).alias("_row")
    out = df.groupBy(key).agg(packed)
    return out.select(key, *[F.col("_row")[c].alias(c) for c in [order] + cols])


def first_non_null(value: Column, order: Column) -> Column:
    """Aggregate: ``value`` of the row with the smallest ``order`` among rows
    where ``value`` is not null (null when all are null)."""
    return F.min(F.when(value.isNotNull(), F.struct(order.alias("o"), value.alias("v"))))["v"]


def explode_days(df: DataFrame, start: Column, end: Column, name: str = "date") -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive; rows whose
    end is before their start give nothing."""
    return df.withColumn(name, F.explode(day_range(start, end)))


def ordered_pairs(arr: Column) -> Column:
    """All ordered pairs of distinct positions (i, j), i != j, of an array as
    ``array<struct<a, b>>``: n names give n(n - 1) pairs, and equal names at
    two positions give a pair (A, A)."""
    n = F.size(arr)
    idx = F.sequence(F.lit(0), n - 1)
    return F.when(n > 1, F.flatten(F.transform(idx, lambda i: F.transform(
        F.filter(idx, lambda j: j != i),
        lambda j: F.struct(F.get(arr, i).alias("a"), F.get(arr, j).alias("b"))))))
