"""Complaints on block-days that filming may have disturbed, by distance,
category of the permit, and days before and after.

Each compares the complaints of such block-days with what their blocks have on
an average day without filming.  Blocks that have no such day are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopanel.plans.panel import PANEL_CTE

BAND = 50  # feet
MOST_DAYS = 7  # before and after filming


def with_expected(panel: DataFrame) -> DataFrame:
    """Panel rows with ``expected``, their block's mean complaints on days without filming."""
    usual = F.avg(F.when(F.col("permits") == 0, F.col("cases_311"))).over(Window.partitionBy("boro", "block"))
    return panel.withColumn("expected", usual).where("expected is not null")


def _sums(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count("*").alias("block_days"), F.sum("cases_311").alias("cases_311"),
                                   F.sum("expected").alias("expected"))


def _every(spark, first: int, last: int, name: str, sums: DataFrame) -> DataFrame:
    """``sums`` with a row for every number from ``first`` to ``last``."""
    numbers = spark.range(first, last + 1).select(F.col("id").cast("int").alias(name))
    return numbers.join(sums, name, "left").fillna(0, ["block_days", "cases_311", "expected"])


def _ratio(above: str, below: str) -> Column:
    return F.when(F.col(below) > 0, F.col(above) / F.col(below))


def block_distance_profile(panel: DataFrame, permit_pairs: DataFrame) -> DataFrame:
    """Filming block-days by the distance of the day's nearest filming, in bands of 50 feet."""
    nearest = permit_pairs.groupBy("boro", "block", "date").agg(F.min("distance").alias("distance"))
    band = F.greatest(F.ceil(F.col("distance") / BAND) - 1, F.lit(0)).cast("int").alias("band")
    rows = with_expected(panel).join(nearest, ["boro", "block", "date"]).select("cases_311", "expected", band)
    return _every(panel.sparkSession, 0, 3, "band", _sums(rows, "band")).select(
        (F.col("band") * BAND).alias("band_from"), ((F.col("band") + 1) * BAND).alias("band_to"), "block_days", "cases_311",
        _ratio("cases_311", "block_days").alias("cases_per_block_day"), "expected", _ratio("cases_311", "expected").alias("lift"))


def permit_category_effect(panel: DataFrame, permit_pairs: DataFrame, staged_permits: DataFrame) -> DataFrame:
    """Filming block-days by category of the permits there; a day with several categories counts for each."""
    filmed = (permit_pairs.select("eventid", "boro", "block", "date").distinct()
              .join(staged_permits.select("eventid", "category"), "eventid")
              .select("boro", "block", "date", "category").distinct())
    return _sums(with_expected(panel).join(filmed, ["boro", "block", "date"]), "category").select(
        "category", "block_days", "cases_311", _ratio("cases_311", "block_days").alias("cases_per_block_day"), "expected",
        _ratio("cases_311", "expected").alias("lift"))


def filming_before_after(panel: DataFrame) -> DataFrame:
    """Block-days by the number of days since (above 0) or until (below 0) the
    block's nearest filming day on that side; filming days themselves are 0."""
    days = Window.partitionBy("boro", "block").orderBy("date")
    filming = F.when(F.col("permits") > 0, F.col("date"))
    last = F.last(filming, True).over(days.rowsBetween(Window.unboundedPreceding, 0))
    coming = F.first(filming, True).over(days.rowsBetween(0, Window.unboundedFollowing))
    offsets = F.array_distinct(F.array(F.datediff("date", "last"), F.datediff("date", "coming")))
    rows = (with_expected(panel).withColumns({"last": last, "coming": coming})
            .select("cases_311", "expected", F.explode(offsets).alias("day_offset")))
    sums = _sums(rows.where(F.abs("day_offset") <= MOST_DAYS), "day_offset")
    return _every(panel.sparkSession, -MOST_DAYS, MOST_DAYS, "day_offset", sums).withColumn(
        "lift", _ratio("cases_311", "expected"))


# DuckDB SQL stating the results over the raw tables.

EXPECTED_CTE = PANEL_CTE + """,
usual AS (SELECT boro, block, avg(cases_311) AS expected FROM panel_rows WHERE permits = 0 GROUP BY ALL),
scored AS (SELECT * FROM panel_rows JOIN usual USING (boro, block))"""

BLOCK_DISTANCE_PROFILE_SQL = "WITH" + EXPECTED_CTE + """,
nearest AS (SELECT boro, block, date, min(distance) AS distance FROM permit_pairs GROUP BY ALL),
bands AS (SELECT unnest([0, 50, 100, 150]) AS band_from)
SELECT band_from, band_from + 50 AS band_to, count(n.distance) AS block_days,
       coalesce(sum(CASE WHEN n.distance IS NOT NULL THEN cases_311 END), 0) AS cases_311,
       sum(cases_311) / nullif(count(n.distance), 0) AS cases_per_block_day,
       coalesce(sum(expected), 0) AS expected, sum(cases_311) / nullif(sum(expected), 0) AS lift
FROM bands LEFT JOIN (nearest JOIN scored USING (boro, block, date)) n
  ON n.distance <= band_from + 50 AND (n.distance > band_from OR band_from = 0)
GROUP BY band_from"""

PERMIT_CATEGORY_EFFECT_SQL = "WITH" + EXPECTED_CTE + """,
filmed AS (SELECT DISTINCT boro, block, date, category FROM permit_pairs JOIN staged_permits USING (eventid))
SELECT category, count(*) AS block_days, sum(cases_311) AS cases_311, sum(cases_311) / count(*) AS cases_per_block_day,
       sum(expected) AS expected, sum(cases_311) / nullif(sum(expected), 0) AS lift
FROM filmed JOIN scored USING (boro, block, date) GROUP BY category"""

FILMING_BEFORE_AFTER_SQL = "WITH" + EXPECTED_CTE + """,
filming AS (SELECT boro, block, date AS filmed FROM panel_rows WHERE permits > 0),
sides AS (
  SELECT s.boro, s.block, s.date, s.cases_311, s.expected, max(filmed) FILTER (WHERE filmed <= s.date) AS last,
         min(filmed) FILTER (WHERE filmed >= s.date) AS coming
  FROM scored s JOIN filming USING (boro, block) GROUP BY ALL
),
placed AS (
  SELECT date - last AS day_offset, cases_311, expected FROM sides WHERE last IS NOT NULL
  UNION ALL
  SELECT date - coming, cases_311, expected FROM sides WHERE coming > date
)
SELECT CAST(k AS INTEGER) AS day_offset, count(cases_311) AS block_days, coalesce(sum(cases_311), 0) AS cases_311,
       coalesce(sum(expected), 0) AS expected, sum(cases_311) / nullif(sum(expected), 0) AS lift
FROM (SELECT unnest(range(-7, 8)) AS k) LEFT JOIN placed ON day_offset = k GROUP BY k"""
