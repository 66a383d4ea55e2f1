"""The effect of filming on complaints in each community district.

Every district gets a Poisson model of its own with block and weekday effects.
Spark reduces the panel to one row per block, weekday and filming state, at
most 14 for a block, and fits the districts side by side; what a task holds
grows with the blocks of a district, not with complaints or days.

Whether an estimate exists is decided before fitting.  The likelihood rises
without end, or stays level, in a direction that leaves the mean of every
day with complaints as it is and raises no other mean.  Within a block such a
direction only compares weekdays and filming, so looking for one is a question
of difference constraints between seven weekdays: it exists if and only if no
cycle of constraints has a negative sum.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopanel.functions.time import iso_weekday

WEEKDAYS = 7
FITTED = "boro_cd int, rows bigint, filming_rows bigint, beta double, std_error double"


def _shortest(bounds: np.ndarray) -> np.ndarray:
    """Tightest bounds that follow from ``bounds[a, b]``, each saying that effect
    b exceeds effect a by no more than that (Floyd and Warshall's method)."""
    found = bounds.copy()
    np.fill_diagonal(found, np.minimum(found.diagonal(), 0))
    for k in range(len(found)):
        found = np.minimum(found, found[:, k, None] + found[None, k, :])
    return found


def _bounds(together: np.ndarray, filming: int) -> np.ndarray:
    """Bounds between weekdays if the effect of filming changes by ``filming``.

    ``together[f, a, g, b]`` says that some block has complaints in state f of
    weekday a and days in state g of weekday b, whose mean must not rise above.
    """
    state = np.arange(2)
    change = filming * (state[:, None, None, None] - state[None, None, :, None])
    return np.where(together, change, np.inf).min(axis=(0, 2))


def fit_district(days: np.ndarray, complaints: np.ndarray) -> tuple[float, float] | None:
    """The effect of filming and its standard error by maximum likelihood, or
    None where the likelihood has no single finite maximum in it.

    Both arrays are indexed by block, filming state and weekday.
    """
    seen, hit = days > 0, complaints > 0
    flat = len(days), 2 * WEEKDAYS
    together = (hit.reshape(flat).T.astype(float) @ seen.reshape(flat) > 0).reshape(2, WEEKDAYS, 2, WEEKDAYS)
    if any((_shortest(_bounds(together, change)).diagonal() >= 0).all() for change in (1, -1)):
        return None

    # Weekdays bound to each other both ways are comparable.  In a block, days on
    # others than those of its complaints have a fitted mean of 0 and drop out.
    bound = np.isfinite(_shortest(_bounds(together, 0)))
    group = (bound & bound.T).argmax(axis=1)
    own = np.where(hit.any(axis=1), group, -1).max(axis=1)
    n = np.where(group == own[:, None, None], days, 0).reshape(flat).astype(float)
    y = complaints.reshape(flat).astype(float)
    weekday, filming = np.tile(np.arange(WEEKDAYS), 2), np.repeat([0.0, 1.0], WEEKDAYS)
    used = [d for d in range(WEEKDAYS) if group[d] != d and hit[:, :, d].any()]  # the first of a group is its reference
    x = np.column_stack([*((weekday == d).astype(float) for d in used), filming])

    total, sums = y.sum(axis=1), y.sum(axis=0)

    def likelihood(effects: np.ndarray) -> float:
        return float(sums @ (x @ effects) - total @ np.log(n @ np.exp(x @ effects)))

    effects = np.zeros(x.shape[1])
    for _ in range(200):
        weight = n * np.exp(x @ effects)
        mean = weight * (total / weight.sum(axis=1))[:, None]
        per_block = mean @ x
        information = x.T @ (x * mean.sum(axis=0)[:, None]) - per_block.T @ (per_block / total[:, None])
        step = np.linalg.solve(information, x.T @ (sums - mean.sum(axis=0)))
        if np.abs(step).max() < 1e-11:
            break
        before = likelihood(effects)
        while likelihood(effects + step) < before - 1e-9 * (1 + abs(before)):
            step = step / 2
        effects = effects + step
    return float(effects[-1]), float(np.sqrt(np.linalg.inv(information)[-1, -1]))


def _fit(cells: pd.DataFrame) -> pd.DataFrame:
    """One district's row; ``cells`` has its days and complaints per block, weekday and filming state."""
    block = cells.groupby(["boro", "block"]).ngroup().to_numpy()
    place = block, cells["filming"].to_numpy(), cells["weekday"].to_numpy()
    days, complaints = np.zeros((2, block.max() + 1, 2, WEEKDAYS), dtype=np.int64)
    days[place], complaints[place] = cells["days"], cells["complaints"]
    days[:, :, complaints.sum(axis=(0, 1)) == 0] = 0
    kept = complaints.sum(axis=(1, 2)) > 0
    days, complaints = days[kept], complaints[kept]
    beta, error = (fit_district(days, complaints) if kept.any() else None) or (None, None)
    return pd.DataFrame([(cells["boro_cd"].iloc[0], days.sum(), days[:, 1].sum(), beta, error)],
                        columns=["boro_cd", "rows", "filming_rows", "beta", "std_error"])


def district_filming_effect_poisson(panel: DataFrame) -> DataFrame:
    """Multiplicative effect of filming on daily complaints in each district,
    with its standard error, 95% interval and rank, the largest effect first.

    Blocks and weekdays without complaints in the district are left out.  A
    district whose data allow no finite estimate, as without complaints on
    filming days, keeps its row counts and has nulls otherwise.
    """
    cells = (panel.groupBy("boro_cd", "boro", "block", (iso_weekday(F.col("date")) - F.lit(1)).cast("int").alias("weekday"),
                           (F.col("permits") > 0).cast("int").alias("filming"))
             .agg(F.count("*").alias("days"), F.sum("cases_311").alias("complaints")))
    fitted = cells.groupBy("boro_cd").applyInPandas(_fit, FITTED)
    beta, error = F.col("beta"), F.col("std_error")
    # One row per district, so a single ordered list of them is short.
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("beta"), "boro_cd"))
    return fitted.select("*", F.exp(beta).alias("rate_ratio"), F.exp(beta - 1.96 * error).alias("low"),
                         F.exp(beta + 1.96 * error).alias("high"), F.when(beta.isNotNull(), rank).cast("int").alias("rank"))
