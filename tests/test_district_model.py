"""The model of each district against a fit with one dummy per block, and its
test for an estimate against the likelihood far out."""

from __future__ import annotations

import numpy as np
import pytest

from geopanel.plans.district_model import district_filming_effect_poisson, fit_district
from test_models import full_dummy_fit, panel_of, synthetic_panel


def test_each_district_is_fitted_alone(spark):
    first, rows = synthetic_panel(spark, blocks=12)
    second, others = synthetic_panel(spark, blocks=9, beta=-0.3, seed=8)
    quiet = panel_of(spark, lambda b, wd, f: 0 if f else 2).where("boro_cd = 102").selectExpr(
        "boro", "block", "date", "103 AS boro_cd", "permits", "cases_311")
    panel = first.unionByName(second.selectExpr("boro", "block", "date", "102 AS boro_cd", "permits", "cases_311")).unionByName(quiet)
    got = {r["boro_cd"]: r for r in district_filming_effect_poisson(panel).collect()}
    for district, data, rank in ((101, rows, 1), (102, others, 2)):
        beta, error, n = full_dummy_fit(data)
        r = got[district]
        assert (r["beta"], r["std_error"]) == (pytest.approx(beta, abs=1e-8), pytest.approx(error, rel=1e-7))
        assert (r["rows"], r["rank"]) == (n, rank)
        assert (r["low"], r["high"]) == (pytest.approx(np.exp(beta - 1.96 * error)), pytest.approx(np.exp(beta + 1.96 * error)))
    assert tuple(got[103]) == (103, 28, 7, None, None, None, None, None, None)


def test_districts_without_complaints_keep_their_row(spark):
    got = district_filming_effect_poisson(panel_of(spark, lambda b, wd, f: 0)).collect()
    assert sorted(r["boro_cd"] for r in got) == [101, 102]
    assert all(r["rows"] == r["filming_rows"] == 0 and r["rank"] is None for r in got)


def best_likelihood(days, complaints, beta):
    """Largest log-likelihood for a given effect, by scaling blocks and weekdays in turn."""
    base = days * np.exp(beta * np.array([0.0, 1.0]))[None, :, None]
    mean = base.astype(float)
    for _ in range(3000):
        for axes in ((1, 2), (0, 1)):
            now, wanted = mean.sum(axis=axes, keepdims=True), complaints.sum(axis=axes, keepdims=True)
            mean = mean * np.divide(wanted, now, out=np.zeros_like(now), where=now > 0)
    hit = complaints > 0
    rate = mean[hit] / days[hit]
    return (complaints[hit] * np.log(np.maximum(rate, 1e-300))).sum() - mean.sum()


def test_estimates_exist_where_the_likelihood_falls_on_both_sides():
    rng = np.random.default_rng(4)
    outcomes = []
    for _ in range(60):
        days = rng.integers(0, 3, (3, 2, 7)) * (rng.random((3, 2, 7)) < 0.6)
        days[:, :, 4:] = 0
        complaints = rng.integers(1, 4, days.shape) * (rng.random(days.shape) < 0.45) * (days > 0)
        days[:, :, complaints.sum(axis=(0, 1)) == 0] = 0
        kept = complaints.sum(axis=(1, 2)) > 0
        days, complaints = days[kept], complaints[kept]
        if not len(days):
            continue
        falls = all(best_likelihood(days, complaints, 12.0 * side) > best_likelihood(days, complaints, 16.0 * side) + 0.05
                    for side in (1, -1))
        fit = fit_district(days, complaints)
        assert (fit is not None) == falls, (days.tolist(), complaints.tolist())
        if fit:
            top = best_likelihood(days, complaints, fit[0])
            assert all(top >= best_likelihood(days, complaints, fit[0] + step) - 1e-6 for step in (0.05, -0.05))
        outcomes.append(falls)
    assert 8 < sum(outcomes) < len(outcomes) - 8
