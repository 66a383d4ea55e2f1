"""Where the panel loses complaints and filming closures, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.config import DEFAULT, PanelParams
from geopanel.functions.time import text_day
from geopanel.operators.relational import explode_days
from geopanel.operators.spatial import distance_join
from geopanel.plans.panel import PANEL_CTE


def _reach(points: DataFrame, features: DataFrame, districts: DataFrame, params: PanelParams) -> DataFrame:
    """Per day: points, those near a block, those near a kept block, and the
    pairs of points and features of kept blocks.

    Points at one place share their fate, so each place is matched once a day.
    """
    places = points.groupBy("date", "x", "y").agg(F.count("*").alias("n"))
    kept = features.join(districts.select("boro", "block", F.lit(1).alias("kept")), ["boro", "block"], "left")
    near = (distance_join(places, kept.select("kept", "parts"), params.radius, params.cell_size)
            .groupBy("date", "x", "y").agg(F.lit(1).alias("near"), F.count("kept").alias("pairs")))
    return (places.join(near, ["date", "x", "y"], "left").groupBy("date")
            .agg(F.sum("n").alias("located"), F.sum(F.col("n") * F.col("near")).alias("near"),
                 F.sum(F.when(F.col("pairs") > 0, F.col("n"))).alias("counted"), F.sum(F.col("n") * F.col("pairs")).alias("pairs")))


def panel_reconciliation(staged: DataFrame, cases: DataFrame, parsed: DataFrame, days: DataFrame, locations: DataFrame,
                         features: DataFrame, districts: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    """One row per window day: how many complaints were staged, located, near a
    block and near a block that the panel keeps, and the panel's count of pairs;
    and the same for parking segments on their permits' days."""
    per_day = staged.groupBy(text_day(F.col("created_date")).alias("date")).agg(F.count("*").alias("staged"))
    segments = parsed.groupBy("eventid").agg(F.count("*").alias("n"))
    segment_days = days.join(segments, "eventid").groupBy("date").agg(F.sum("n").alias("segment_days"))
    complaints = _reach(cases, features, districts, params).withColumnsRenamed({"near": "near_block", "pairs": "cases_311"})
    filming = _reach(locations, features, districts, params).drop("near").withColumnsRenamed(
        {"located": "located_segment_days", "counted": "counted_segment_days", "pairs": "permits"})
    out = explode_days(staged.sparkSession.range(1).drop("id"), F.lit(params.start), F.lit(params.end))
    for part in (per_day, complaints, segment_days, filming):
        out = out.join(part, "date", "left")
    return out.fillna(0).select("date", "staged", "located", "near_block", "counted", "cases_311", "segment_days",
                                "located_segment_days", "counted_segment_days", "permits")


# DuckDB SQL stating the result over the raw tables, by brute force.

PANEL_RECONCILIATION_SQL = "WITH" + PANEL_CTE + """,
case_steps AS (
  SELECT date, count(*) AS located, count(*) FILTER (WHERE near) AS near_block, count(*) FILTER (WHERE kept) AS counted
  FROM (SELECT c.date, EXISTS (SELECT 1 FROM case_pairs p WHERE p.unique_key = c.unique_key) AS near,
               EXISTS (SELECT 1 FROM case_pairs p JOIN district_rows USING (boro, block) WHERE p.unique_key = c.unique_key) AS kept
        FROM prepared_cases c)
  GROUP BY date
),
segment_steps AS (
  SELECT date, count(*) AS located_segment_days, count(*) FILTER (WHERE kept) AS counted_segment_days
  FROM (SELECT l.date, EXISTS (SELECT 1 FROM permit_pairs p JOIN district_rows USING (boro, block)
                               WHERE p.eventid = l.eventid AND p.seg_no = l.seg_no AND p.date = l.date) AS kept
        FROM location_rows l)
  GROUP BY date
),
staged_days AS (SELECT CAST(substr(created_date, 1, 10) AS DATE) AS date, count(*) AS staged FROM staged_cases GROUP BY 1),
parsed_days AS (SELECT date, count(*) AS segment_days FROM parsed_segments JOIN permit_day_rows USING (eventid) GROUP BY 1),
panel_days AS (SELECT date, sum(cases_311) AS cases_311, sum(permits) AS permits FROM panel_rows GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-08-01', DATE '2023-10-31', INTERVAL 1 DAY)) AS DATE) AS date)
SELECT date, coalesce(staged, 0) AS staged, coalesce(located, 0) AS located, coalesce(near_block, 0) AS near_block,
       coalesce(counted, 0) AS counted, coalesce(cases_311, 0) AS cases_311, coalesce(segment_days, 0) AS segment_days,
       coalesce(located_segment_days, 0) AS located_segment_days, coalesce(counted_segment_days, 0) AS counted_segment_days,
       coalesce(permits, 0) AS permits
FROM days LEFT JOIN staged_days USING (date) LEFT JOIN case_steps USING (date) LEFT JOIN parsed_days USING (date)
LEFT JOIN segment_steps USING (date) LEFT JOIN panel_days USING (date)"""
