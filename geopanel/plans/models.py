"""Statistical models of complaints around filming.

All three fit Poisson models of daily complaints per block with a block
effect and a weekday effect.  A block effect per block would make the
parameter vector as long as the city, so the block effects are profiled out:
for fixed weekday and filming coefficients the maximum-likelihood block
effect has a closed form (the block's total over its expected total), and
the remaining few coefficients are fitted by Newton's method on the
profile likelihood.  For Poisson models the profile information equals the
Schur complement of the full Fisher information, so its inverse gives the
same standard errors as the full model.

Each Newton step is one Spark aggregation: per-block sums, then their
total, which leaves a handful of numbers for the driver to solve.  The data
is first compressed to one row per block, weekday and filming state and
checkpointed, so later steps neither recompute the panel nor shuffle again.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopanel.functions.time import iso_weekday
from geopanel.session import shared_dir

BLOCK = ["boro", "block"]
LARGEST = 30.0  # a coefficient beyond this grows without end


def _compress(panel: DataFrame) -> DataFrame:
    """One row per block, weekday and filming state with summed complaints
    ``y`` and number of days ``n``; partitioned by block and checkpointed."""
    shared_dir(panel.sparkSession)
    cells = (panel.groupBy(*BLOCK, iso_weekday(F.col("date")).alias("weekday"),
                           (F.col("permits") > 0).cast("double").alias("filming"))
             .agg(F.sum("cases_311").cast("double").alias("y"), F.count(F.lit(1)).alias("n")))
    return cells.repartition(*BLOCK).checkpoint(eager=True)


def _newton(cells: DataFrame, terms: dict[str, Column], max_iter: int = 50,
            tol: float = 1e-10) -> tuple[np.ndarray, np.ndarray] | None:
    """Fit the profile likelihood of one coefficient per term; return the
    coefficients and their information, or None where no finite estimate is
    found."""
    k = len(terms)
    gamma, info = np.zeros(k), np.zeros((k, k))
    if not k:
        return gamma, info
    cells = cells.select(*BLOCK, "y", "n", *(term.cast("double").alias(name) for name, term in terms.items()))
    for _ in range(max_iter):
        eta = sum((F.lit(float(g)) * F.col(n) for g, n in zip(gamma, terms)), F.lit(0.0))
        w = F.col("n") * F.exp(eta)
        per_block = [F.sum(w).alias("S"), F.sum("y").alias("Y")]
        per_block += [F.sum(w * F.col(a)).alias(f"Sx{i}") for i, a in enumerate(terms)]
        per_block += [F.sum(F.col("y") * F.col(a)).alias(f"Syx{i}") for i, a in enumerate(terms)]
        per_block += [F.sum(w * F.col(a) * F.col(b)).alias(f"Sxx{i}_{j}")
                      for i, a in enumerate(terms) for j, b in enumerate(terms) if j >= i]
        blocks = cells.groupBy(*BLOCK).agg(*per_block).where(F.col("Y") > 0)
        ratio = F.col("Y") / F.col("S")
        totals = [F.sum(F.col(f"Syx{i}") - ratio * F.col(f"Sx{i}")).alias(f"g{i}") for i in range(k)]
        totals += [F.sum(ratio * F.col(f"Sxx{i}_{j}") - ratio * F.col(f"Sx{i}") * F.col(f"Sx{j}") / F.col("S"))
                   .alias(f"I{i}_{j}") for i in range(k) for j in range(k) if j >= i]
        row = blocks.agg(*totals).first()
        grad = np.array([row[f"g{i}"] or 0.0 for i in range(k)])
        for i in range(k):
            for j in range(i, k):
                info[i, j] = info[j, i] = row[f"I{i}_{j}"] or 0.0
        if not np.isfinite(info).all() or np.linalg.matrix_rank(info, hermitian=True) < k:
            return None
        step = np.linalg.solve(info, grad)
        gamma = gamma + step * min(1.0, 2 / max(np.abs(step).max(), 1e-300))  # no rate changes more than e**2-fold at once
        if np.abs(step).max() < tol:
            return gamma, info
        if np.abs(gamma).max() > LARGEST:
            return None
    return None


def _weekdays(cells: DataFrame) -> dict[int, float]:
    """Complaints on each weekday that occurs."""
    return {r["weekday"]: r["y"] for r in cells.groupBy("weekday").agg(F.sum("y").alias("y")).collect()}


def _weekday_terms(totals: dict[int, float]) -> dict[str, Column]:
    """One term per weekday with complaints but the first, which the others are relative to."""
    return {f"weekday{d}": F.col("weekday") == d for d in sorted(d for d, y in totals.items() if y > 0)[1:]}


def filming_effect_poisson(panel: DataFrame) -> DataFrame:
    """Multiplicative effect of filming on daily complaints.

    Model: ``cases_311 ~ Poisson``, ``log mean = block + weekday + beta *
    filming``, over blocks with at least one complaint, fitted by unpenalised
    maximum likelihood.  Returns ``beta``, its standard error, ``exp(beta)``
    as the rate ratio and the number of panel rows used.  The first three are
    null where no finite estimate exists, as when there are complaints only on
    days with, or only on days without filming.
    """
    spark = panel.sparkSession
    cells = _compress(panel)
    used = (cells.groupBy(*BLOCK).agg(F.sum("y").alias("Y"), F.sum("n").alias("N"),
                                      F.sum(F.col("y") * F.col("filming")).alias("F")).where(F.col("Y") > 0)
            .agg(F.sum("N").alias("rows"), F.sum("Y").alias("complaints"), F.sum("F").alias("filming")).first())
    fit = None
    if used["complaints"] and 0 < used["filming"] < used["complaints"]:
        totals = _weekdays(cells)
        # A weekday without complaints has a fitted mean of 0 and says nothing about filming.
        fit = _newton(cells.where(F.col("weekday").isin([d for d, y in totals.items() if y > 0])),
                      {**_weekday_terms(totals), "filming_effect": F.col("filming")})
    beta = error = rate = None
    if fit:
        beta, error = float(fit[0][-1]), math.sqrt(np.linalg.inv(fit[1])[-1, -1])
        rate = math.exp(beta)
    return spark.createDataFrame([(beta, error, rate, int(used["rows"] or 0))],
                                 "beta double, std_error double, rate_ratio double, rows bigint")


def expected_cases(panel: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Expected daily complaints per block-day from history: a Poisson model
    with block and weekday effects fitted on ``history`` (by default the
    panel's days without filming), applied to the panel's rows.

    Adds ``expected`` to every panel row.  It is 0 for a block or a weekday
    whose history has no complaint, and null for one without history, or
    throughout if the model has no finite estimate.
    """
    cells = _compress(panel.where(F.col("permits") == 0) if history is None else history)
    totals = _weekdays(cells)
    terms = _weekday_terms(totals)
    fit = _newton(cells.where(F.col("weekday").isin([d for d, y in totals.items() if y > 0])), terms)

    def factor(weekday: Column) -> Column:
        found = F.lit(None).cast("double")
        if fit:
            effects = dict(zip(terms, fit[0]))
            for d, y in totals.items():
                found = F.when(weekday == d, F.lit(math.exp(effects.get(f"weekday{d}", 0.0)) if y > 0 else 0.0)).otherwise(found)
        return found

    rates = (cells.groupBy(*BLOCK).agg(F.sum("y").alias("Y"), F.sum(F.col("n") * factor(F.col("weekday"))).alias("S"))
             .select(*BLOCK, F.when(F.col("Y") > 0, F.col("Y") / F.col("S")).otherwise(0.0).alias("_rate")))
    return (panel.join(rates, BLOCK, "left")
            .withColumn("expected", F.col("_rate") * factor(iso_weekday(F.col("date")))).drop("_rate"))


def expected_cases_forecast(panel: DataFrame) -> DataFrame:
    """Filming days scored against each block's expected complaints:
    ``excess`` is observed minus expected and ``z`` the excess over the
    Poisson standard deviation, null where nothing is expected."""
    scored = expected_cases(panel).where(F.col("permits") > 0)
    excess = F.col("cases_311") - F.col("expected")
    return scored.select("boro", "block", "date", "boro_cd", "permits", "cases_311", "expected", excess.alias("excess"),
                         F.when(F.col("expected") > 0, excess / F.sqrt("expected")).alias("z"))


def filming_sensitivity_ranking(panel: DataFrame) -> DataFrame:
    """Districts ranked by complaints on filming days relative to what their
    blocks' own history predicts for those days (observed over expected).

    A district with complaints where none are expected has an infinite ratio
    and ranks first.  Rows of blocks without history are counted in
    ``rows_without_history`` and left out of the other figures.
    """
    scored = expected_cases(panel).where(F.col("permits") > 0)
    known = F.col("expected").isNotNull()
    per_district = scored.groupBy("boro_cd").agg(
        F.count_if(known).alias("filming_rows"), F.sum(F.when(known, F.col("cases_311"))).alias("observed"),
        F.sum("expected").alias("expected"), F.count_if(~known).alias("rows_without_history"))
    ratio = (F.when(F.col("expected") > 0, F.col("observed") / F.col("expected"))
             .when(F.col("observed") > 0, F.lit(float("inf"))))
    out = per_district.withColumn("ratio", ratio)
    # A ranking of districts: the table has one row per district.
    order = Window.orderBy(F.desc_nulls_last("ratio"), F.desc_nulls_last("observed"), F.asc("boro_cd"))
    return out.withColumn("rank", F.row_number().over(order).cast("int")) \
        .select("rank", "boro_cd", "filming_rows", "observed", "expected", "ratio", "rows_without_history")
