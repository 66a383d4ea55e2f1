"""Exact quantiles per group against numpy on groups with heavy ties, with
a coarse sketch so the bracket step does the work."""

from __future__ import annotations

import math
import random

import pytest

from geopanel.operators.quantiles import exact_quantiles


def smallest_reaching(values, q):
    s = sorted(values)
    return s[math.ceil(q * len(s)) - 1]


@pytest.mark.parametrize("accuracy", [20, 100, 10000])
def test_matches_sorting(spark, accuracy):
    rnd = random.Random(accuracy)
    rows = []
    for g, n in (("big", 20000), ("small", 7), (None, 300)):
        for _ in range(n):
            v = 0.0 if rnd.random() < 0.4 else round(rnd.expovariate(0.2), 2)
            rows.append((g, v))
    rows.append(("big", None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["n"], r["p50"], r["p90"])
           for r in exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}, accuracy).collect()}
    for g in ("big", "small", None):
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g] == (len(vals), smallest_reaching(vals, 0.5), smallest_reaching(vals, 0.9))
