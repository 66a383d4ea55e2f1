"""Every job with a SQL statement of its result matches DuckDB on the
smallest tables and on the odd tables (nulls, repeats, dirty keys)."""

from __future__ import annotations

import os

import pytest

from compare import compare
from geopanel import queries as Q

# Streaming jobs read landed files and are compared in their own tests.
SQL = {name: sql for name, sql in Q.reference_sql().items() if hasattr(Q, name)}


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, name, folder):
    n_spark, n_sql, (only_spark, only_sql, a, b) = compare(spark, getattr(Q, name), SQL[name],
                                                           os.path.join(data_root, folder))
    assert (only_spark, only_sql) == (0, 0), (a, b)
    assert n_spark == n_sql
