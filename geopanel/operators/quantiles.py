"""Exact quantiles per group without holding a group in one task.

The exact ``q`` quantile of a group (the smallest value whose cumulative
share reaches ``q``) normally needs the group's values sorted in one place.
Here it takes a few aggregations:

1. A mergeable quantile sketch (``percentile_approx``) gives, per group and
   level, two values ``lo`` and ``hi`` whose ranks lie just below and just
   above the target rank; the sketch's rank error is at most
   ``n / accuracy``.
2. Rows below ``lo`` are counted, and rows between ``lo`` and ``hi`` are
   grouped by value.  Every distinct value in a bracket has a row ranked
   inside it, so a group contributes at most about ``6 n / accuracy + 1``
   value rows per level, however the values repeat.  A running count over
   those rows finds the exact answer.

Groups whose bracket does not contain the target (which the sketch's bound
rules out) are computed by sorting, so the result is exact in every case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, keys: list[str], value: str, levels: dict[str, float],
                    accuracy: int = 10000) -> DataFrame:
    """Per group of ``keys`` (null keys form their own groups): ``n`` and one
    column per ``levels`` entry (name -> level in (0, 1]) holding the exact
    quantile of ``value``.  Null values are ignored."""
    # One struct key: never null itself, and null fields compare equal in joins.
    vals = df.where(F.col(value).isNotNull()).select(F.struct(*keys).alias("_k"), F.col(value).alias("_v"))
    names, qs = list(levels), [float(levels[n]) for n in levels]
    margin = 3.0 / accuracy
    probes = [p for q in qs for p in (max(q - margin, 0.0), min(q + margin, 1.0))]
    sketch = vals.groupBy("_k").agg(F.count(F.lit(1)).alias("n"),
                                    F.percentile_approx("_v", probes, accuracy).alias("_b"))
    # One row per group and level with its bracket and target rank.
    level_rows = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(q).alias("q")) for i, q in enumerate(qs)])
    brackets = (sketch.select("_k", "n", "_b", F.explode(level_rows).alias("_l"))
                .select("_k", "n", F.col("_l.i").alias("_i"),
                        F.get(F.col("_b"), F.col("_l.i") * 2).alias("_lo"),
                        F.get(F.col("_b"), F.col("_l.i") * 2 + 1).alias("_hi"),
                        F.ceil(F.col("n") * F.col("_l.q")).alias("_target")))
    tagged = vals.join(brackets, "_k")
    per_value = (tagged.where(F.col("_v") <= F.col("_hi"))
                 .groupBy("_k", "_i", F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_v"))
                 .agg(F.count(F.lit(1)).alias("_c")))
    # The row with a null value counts everything below the bracket.
    w = (Window.partitionBy("_k", "_i").orderBy(F.col("_v").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (per_value.join(brackets.select("_k", "_i", "_target"), ["_k", "_i"])
              .withColumn("_cum", F.sum("_c").over(w)))
    hits = (ranked.where(F.col("_v").isNotNull() & (F.col("_cum") >= F.col("_target"))
                         & (F.col("_cum") - F.col("_c") < F.col("_target")))
            .select("_k", "_i", F.col("_v").alias("_q")))
    # Groups and levels the bracket missed are sorted in full.
    missed = brackets.join(hits, ["_k", "_i"], "left_anti").select("_k", "_i")
    found = hits.select("_k", "_i", "_q", F.lit(None).cast("double").alias("_p"))
    answers = found.unionByName(_fallback_levels(vals, missed, qs))
    out = answers.groupBy("_k").agg(*[F.max(F.when(F.col("_i") == i, F.coalesce("_q", "_p"))).alias(name)
                                      for i, name in enumerate(names)])
    result = sketch.select("_k", "n").join(out, "_k", "left")
    return result.select(*[F.col("_k")[k].alias(k) for k in keys], "n", *names)


def _fallback_levels(vals: DataFrame, missed: DataFrame, qs: list[float]) -> DataFrame:
    """Exact quantiles by sorting, for the (group, level) pairs in ``missed``."""
    parts = []
    for i, q in enumerate(qs):
        pick = missed.where(F.col("_i") == i).select("_k")
        parts.append(vals.join(pick, "_k").groupBy("_k")
                     .agg(F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY _v)").alias("_p"))
                     .select("_k", F.lit(i).alias("_i"), F.lit(None).cast("double").alias("_q"), "_p"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
