"""Time column expressions.

Feed timestamps are text such as ``2023-08-01T09:30:00.000`` without a zone.
They stay ``timestamp_ntz`` so the session time zone can never move a day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_ts(c: Column) -> Column:
    """Feed text to ``timestamp_ntz``; null when it does not parse."""
    return c.try_cast("timestamp_ntz")


def text_day(c: Column) -> Column:
    """The calendar day written in the first ten characters of a feed timestamp."""
    return F.substring(c, 1, 10).try_cast("date")


def day_range(start: Column, end: Column) -> Column:
    """Every date from ``start`` to ``end`` inclusive; empty when ``end`` is
    earlier (a bare ``sequence`` would count backwards)."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))


def week_start(d: Column) -> Column:
    """The Monday on or before date ``d``."""
    return F.date_trunc("week", d).cast("date")


def iso_weekday(d: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(d) + 5) % 7 + 1).cast("int")


def hours_between(later: Column, earlier: Column) -> Column:
    """Hours from ``earlier`` to ``later`` as a double."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / 3.6e9
