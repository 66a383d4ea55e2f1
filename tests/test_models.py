"""The profiled Poisson fit against a full fit with one dummy per block,
on synthetic panels the test builds."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from geopanel.plans.models import (
    expected_cases,
    expected_cases_forecast,
    filming_effect_poisson,
    filming_sensitivity_ranking,
)


def synthetic_panel(spark, blocks=25, days=56, beta=0.4, seed=3):
    rng = np.random.default_rng(seed)
    start = dt.date(2023, 8, 7)   # a Monday
    alpha = rng.normal(0.0, 0.6, blocks)
    gamma = np.array([0.0, 0.1, -0.2, 0.05, 0.3, -0.1, 0.2])
    rows = []
    for b in range(blocks):
        for d in range(days):
            day = start + dt.timedelta(days=d)
            filming = int(rng.random() < 0.2)
            mu = np.exp(alpha[b] + gamma[day.weekday()] + beta * filming)
            rows.append((1, b, day, 101, filming, int(rng.poisson(mu))))
    return spark.createDataFrame(rows, "boro int, block int, date date, boro_cd int, permits bigint, cases_311 bigint"), rows


def full_dummy_fit(rows):
    """Poisson maximum likelihood with one dummy per block (Newton's method)."""
    blocks = sorted({r[1] for r in rows})
    totals = {b: sum(r[5] for r in rows if r[1] == b) for b in blocks}
    kept = [r for r in rows if totals[r[1]] > 0]
    bidx = {b: i for i, b in enumerate(b for b in blocks if totals[b] > 0)}
    nb = len(bidx)
    X = np.zeros((len(kept), nb + 7))
    y = np.array([r[5] for r in kept], float)
    for i, r in enumerate(kept):
        X[i, bidx[r[1]]] = 1.0
        wd = r[2].weekday()
        if wd > 0:
            X[i, nb + wd - 1] = 1.0
        X[i, -1] = 1.0 if r[4] > 0 else 0.0
    coef = np.zeros(X.shape[1])
    coef[:nb] = np.log(np.maximum([np.mean([r[5] for r in kept if bidx[r[1]] == j]) for j in range(nb)], 1e-3))
    for _ in range(50):
        mu = np.exp(X @ coef)
        info = X.T @ (X * mu[:, None])
        step = np.linalg.solve(info, X.T @ (y - mu))
        coef += step
        if np.abs(step).max() < 1e-12:
            break
    cov = np.linalg.inv(X.T @ (X * np.exp(X @ coef)[:, None]))
    return coef[-1], np.sqrt(cov[-1, -1]), len(kept)


def test_profile_fit_equals_full_fit(spark):
    panel, rows = synthetic_panel(spark)
    got = filming_effect_poisson(panel).first()
    beta, se, n = full_dummy_fit(rows)
    assert got["beta"] == pytest.approx(beta, abs=1e-8)
    assert got["std_error"] == pytest.approx(se, rel=1e-6)
    assert got["rows"] == n
    assert got["rate_ratio"] == pytest.approx(np.exp(beta))
    assert abs(got["beta"] - 0.4) < 4 * got["std_error"]


def test_expected_cases_hold_out(spark):
    """Expected counts learned from the first weeks predict the held-out
    later weeks better than the overall mean does."""
    panel, _ = synthetic_panel(spark, beta=0.0, seed=5)
    train = panel.where("date < date'2023-09-18'")
    held_out = panel.where("date >= date'2023-09-18'")
    scored = expected_cases(held_out, history=train).toPandas()
    model_err = np.mean(np.abs(scored["cases_311"] - scored["expected"]))
    mean_err = np.mean(np.abs(scored["cases_311"] - train.toPandas()["cases_311"].mean()))
    assert model_err < mean_err


def test_sensitivity_ranking_finds_the_affected_district(spark):
    """Filming doubles complaints in district 101 only; it ranks first."""
    rng = np.random.default_rng(9)
    start = dt.date(2023, 8, 7)
    rows = []
    for b in range(40):
        cd = 101 if b < 20 else 102
        for d in range(84):
            filming = int(rng.random() < 0.25)
            mu = 3.0 * (2.0 if (filming and cd == 101) else 1.0)
            rows.append((1, b, start + dt.timedelta(days=d), cd, filming, int(rng.poisson(mu))))
    panel = spark.createDataFrame(rows, "boro int, block int, date date, boro_cd int, permits bigint, cases_311 bigint")
    ranking = {r["boro_cd"]: (r["rank"], r["ratio"]) for r in filming_sensitivity_ranking(panel).collect()}
    assert ranking[101][0] == 1 and ranking[101][1] == pytest.approx(2.0, rel=0.15)
    assert ranking[102][1] == pytest.approx(1.0, rel=0.15)
    scored = expected_cases_forecast(panel).toPandas()
    assert scored.loc[scored["boro_cd"] == 101, "z"].mean() > scored.loc[scored["boro_cd"] == 102, "z"].mean()


def panel_of(spark, complaints, days=28):
    """A panel of blocks (number, district) whose complaints are given by a
    function of block, weekday and filming; every fourth day has filming."""
    start = dt.date(2023, 8, 7)
    found = []
    for block, district in ((1, 101), (2, 101), (3, 102)):
        for d in range(days):
            day, filming = start + dt.timedelta(days=d), int(d % 4 == 0)
            found.append((1, block, day, district, filming, complaints(block, day.weekday(), filming)))
    return spark.createDataFrame(found, "boro int, block int, date date, boro_cd int, permits bigint, cases_311 bigint")


def test_no_estimate_without_complaints_on_filming_days(spark):
    for panel in (panel_of(spark, lambda b, wd, f: 0 if f else 2), panel_of(spark, lambda b, wd, f: 2 if f else 0)):
        assert tuple(filming_effect_poisson(panel).first()) == (None, None, None, 84)
    assert tuple(filming_effect_poisson(panel_of(spark, lambda b, wd, f: 0)).first()) == (None, None, None, 0)


def test_weekdays_without_complaints_or_history(spark):
    panel = panel_of(spark, lambda b, wd, f: 0 if wd == 6 else 2 * b * (1 + f))
    assert filming_effect_poisson(panel).first()["rate_ratio"] == pytest.approx(2.0)
    history = panel.where("permits = 0 and dayofweek(date) != 2")  # no Monday
    got = expected_cases(panel, history).selectExpr("block", "dayofweek(date) as day", "expected").distinct().collect()
    for block, day, expected in got:
        assert expected == (None if day == 2 else pytest.approx(0.0 if day == 1 else 2.0 * block))
    assert len(got) == 21


def test_blocks_that_complain_only_while_filming_rank_first(spark):
    panel = panel_of(spark, lambda b, wd, f: 3 * f if b == 3 else 1)
    first, second = filming_sensitivity_ranking(panel).collect()
    assert (first["boro_cd"], first["observed"], first["expected"], first["ratio"]) == (102, 21, 0.0, float("inf"))
    assert (second["boro_cd"], second["ratio"]) == (101, pytest.approx(1.0))
    assert expected_cases_forecast(panel).where("block = 3 and expected = 0 and z is null").count() == 7


def test_blocks_without_history_are_shown(spark):
    panel = panel_of(spark, lambda b, wd, f: 1).where("block != 3 or permits > 0")
    last = filming_sensitivity_ranking(panel).collect()[-1]
    assert (last["boro_cd"], last["filming_rows"], last["ratio"], last["rows_without_history"]) == (102, 0, None, 7)
