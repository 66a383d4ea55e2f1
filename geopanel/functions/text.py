"""Text column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def collapse_whitespace(c: Column) -> Column:
    """Replace every run of white space (any Unicode space, tab and no-break
    space included) with one space."""
    return F.regexp_replace(c, r"(?U)\s+", " ")


def split_trim(c: Column, sep: str = ",") -> Column:
    """Split on ``sep`` and trim spaces from each item; empty items stay, so a
    trailing separator gives a final empty string."""
    return F.transform(F.split(c, sep, -1), lambda s: F.trim(s))


def join_name_parts(*parts: Column) -> Column:
    """Join name parts with single spaces, skipping nulls and keeping empty
    strings; all parts null gives the empty string."""
    return F.concat_ws(" ", *parts)


def ends_with_any(c: Column, suffixes) -> Column:
    """True when ``c`` ends with one of ``suffixes`` (case-sensitive)."""
    return reduce(lambda a, b: a | b, [c.endswith(s) for s in suffixes])


def count_substring(c: Column, sub: str) -> Column:
    """Number of non-overlapping occurrences of ``sub`` in ``c``."""
    return F.floor((F.length(c) - F.length(F.replace(c, F.lit(sub), F.lit("")))) / len(sub))
