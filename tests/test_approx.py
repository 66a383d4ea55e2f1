"""Approximate jobs stay within their stated error against exact answers."""

from __future__ import annotations

import bisect
import os

from pyspark.sql import functions as F

from geopanel import queries as Q
from geopanel.functions.time import week_start
from geopanel.plans.cases import resolution_hours


def test_distinct_cases_by_district(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    s = Q.Study(spark, folder)
    exact = (s.case_pairs.join(s.districts.select("boro", "block", "boro_cd"), ["boro", "block"])
             .groupBy("boro_cd", week_start(F.col("date")).alias("week_start"))
             .agg(F.countDistinct("unique_key").alias("exact")))
    got = Q.approx_distinct_cases_by_district(spark, folder).join(exact, ["boro_cd", "week_start"], "full")
    rows = got.collect()
    assert all(r["cases"] is not None and r["exact"] is not None for r in rows)
    close = sum(1 for r in rows if abs(r["cases"] - r["exact"]) <= 0.05 * r["exact"])
    assert close >= 0.95 * len(rows)


def test_resolution_quantile_ranks(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    hours = resolution_hours(Q.Study(spark, folder).requests).toPandas()
    got = Q.approx_resolution_quantiles(spark, folder).toPandas()
    for _, r in got.iterrows():
        vals = sorted(hours.loc[hours["agency"] == r["agency"], "hours"])
        n = len(vals)
        assert r["n"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9)):
            lo, hi = bisect.bisect_left(vals, r[col]), bisect.bisect_right(vals, r[col])
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_panel_totals_with_every_block_are_exact(spark, data_root):
    """Sampling every block must reproduce the panel's borough totals."""
    from geopanel.plans.analysis import approx_panel_totals

    folder = os.path.join(data_root, "sf0.001")
    s = Q.Study(spark, folder)
    got = {r["boro"]: (r["blocks"], r["sampled_blocks"], r["permits_estimate"], r["cases_311_estimate"])
           for r in approx_panel_totals(s.cases, s.locations, s.features, s.districts, s.params, percent=100).collect()}
    exact = {r["boro"]: (r["blocks"], r["permits"], r["cases_311"]) for r in
             s.panel.groupBy("boro").agg(F.countDistinct("block").alias("blocks"), F.sum("permits").alias("permits"),
                                         F.sum("cases_311").alias("cases_311")).collect()}
    assert set(got) == set(exact)
    for boro, (blocks, sampled, permits, cases) in got.items():
        assert blocks == sampled == exact[boro][0]
        assert permits == exact[boro][1] and cases == exact[boro][2]
