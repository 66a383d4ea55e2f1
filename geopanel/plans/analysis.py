"""Analyses of the activity panel and of complaints near filming.

These are the comparisons the panel exists for: complaint levels on filming
days against the same blocks' other days, roll-ups to districts, boroughs
and weeks, and the complaints made close to an active closure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopanel.config import DEFAULT, PanelParams
from geopanel.functions.time import iso_weekday, parse_ts, week_start
from geopanel.operators.spatial import point_distance_join
from geopanel.plans.cases import ranked
from geopanel.plans.geocode import GEOCODED_CTE
from geopanel.plans.cases import PREPARED_CASES_CTE
from geopanel.plans.panel import PANEL_CTE, PERMIT_PAIRS_CTE


def _filming():
    return F.col("permits") > 0


def filming_vs_baseline_by_block(panel: DataFrame) -> DataFrame:
    """Per block, mean complaints on filming days against its other days."""
    out = panel.groupBy("boro", "block", "boro_cd").agg(
        F.count(F.when(_filming(), 1)).alias("filming_days"),
        F.count(F.when(~_filming(), 1)).alias("other_days"),
        F.avg(F.when(_filming(), F.col("cases_311"))).alias("mean_filming"),
        F.avg(F.when(~_filming(), F.col("cases_311"))).alias("mean_other"))
    return (out.where((F.col("filming_days") > 0) & (F.col("other_days") > 0))
            .withColumn("difference", F.col("mean_filming") - F.col("mean_other")))


def filming_vs_baseline_by_district(panel: DataFrame) -> DataFrame:
    """Per district, mean complaints per block-day with and without filming."""
    out = panel.groupBy("boro_cd").agg(
        F.count(F.when(_filming(), 1)).alias("filming_rows"),
        F.count(F.when(~_filming(), 1)).alias("other_rows"),
        F.avg(F.when(_filming(), F.col("cases_311"))).alias("mean_filming"),
        F.avg(F.when(~_filming(), F.col("cases_311"))).alias("mean_other"))
    ratio = F.when(F.col("mean_other") != 0, F.col("mean_filming") / F.col("mean_other"))
    return out.withColumn("ratio", ratio)


def district_day_panel(panel: DataFrame) -> DataFrame:
    """The panel rolled up to district and day."""
    return panel.groupBy("boro_cd", "date").agg(
        F.count(F.lit(1)).alias("blocks"), F.count(F.when(_filming(), 1)).alias("filming_blocks"),
        F.sum("permits").alias("permits"), F.sum("cases_311").alias("cases_311"))


def borough_week_panel(panel: DataFrame) -> DataFrame:
    """Weekly (Monday-based) totals per borough."""
    return panel.groupBy("boro", week_start(F.col("date")).alias("week_start")).agg(
        F.countDistinct("date").alias("days"), F.sum("permits").alias("permits"),
        F.sum("cases_311").alias("cases_311"))


def block_totals(panel: DataFrame) -> DataFrame:
    return panel.groupBy("boro", "block").agg(
        F.count(F.when(_filming(), 1)).alias("filming_days"), F.sum("permits").alias("permits"),
        F.sum("cases_311").alias("cases_311"))


def top_filmed_blocks(panel: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` blocks with the most filming days (then permits)."""
    totals = block_totals(panel).where(F.col("filming_days") > 0)
    order = [F.desc("filming_days"), F.desc("permits"), F.asc("boro"), F.asc("block")]
    return ranked(totals, order, top).select("rank", "boro", "block", "filming_days", "permits", "cases_311")


def blocks_without_activity(panel: DataFrame) -> DataFrame:
    """Kept blocks with neither complaints nor filming nearby all window."""
    out = panel.groupBy("boro", "block", "boro_cd").agg(
        F.max("permits").alias("_p"), F.max("cases_311").alias("_c"))
    return out.where((F.col("_p") == 0) & (F.col("_c") == 0)).select("boro", "block", "boro_cd")


def block_day_deviation(panel: DataFrame) -> DataFrame:
    """Each block-day's complaints against the block's non-filming baseline:
    mean ``m`` and population standard deviation ``s`` over its days without
    filming; ``z`` is null when ``s`` is 0.

    A window per block needs one shuffle on the block key, and a block has at
    most one row per window day.
    """
    w = Window.partitionBy("boro", "block")
    base = F.when(~_filming(), F.col("cases_311"))
    df = (panel.withColumn("_m", F.avg(base).over(w))
          .withColumn("_s", F.stddev_pop(base).over(w))
          .where(F.col("_m").isNotNull()))
    dev = F.col("cases_311") - F.col("_m")
    return df.select("boro", "block", "date", _filming().alias("filming"), "cases_311",
                     dev.alias("deviation"),
                     F.when(F.col("_s") != 0, dev / F.col("_s")).alias("z"),
                     F.col("_m").alias("baseline"))


def hot_block_days(panel: DataFrame, min_excess: float = 3.0, min_ratio: float = 3.0) -> DataFrame:
    """Block-days at least ``min_excess`` above and ``min_ratio`` times the
    block's non-filming baseline."""
    dev = block_day_deviation(panel)
    hot = (F.col("deviation") >= min_excess) & (F.col("cases_311") >= min_ratio * F.col("baseline"))
    return dev.where(hot).select("boro", "block", "date", "filming", "cases_311", "baseline")


def _near_pairs(cases: DataFrame, locations: DataFrame, params: PanelParams) -> DataFrame:
    right = locations.select("eventid", "date", F.col("x").alias("rx"), F.col("y").alias("ry"))
    return point_distance_join(cases, right, params.radius, keys=["date"])


def cases_near_filming(cases: DataFrame, locations: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    """Complaints made within the radius of an active closure on the same
    day, with the number of distinct permits there and the nearest one."""
    pairs = _near_pairs(cases.select("unique_key", "date", "complaint_type", "x", "y"), locations, params)
    return pairs.groupBy("unique_key", "date", "complaint_type").agg(
        F.countDistinct("eventid").alias("n_permits"), F.min("distance").alias("nearest"))


def repeat_complaints(cases: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    """Each complaint with ``first_key``, the earliest complaint of its day and
    type within the radius, or null if that is the complaint itself.

    ``cases`` carry ``created_date``, whose text gives the order, ties going by
    request number.  Only the first complaint of each place takes part in the
    distance join, so a place that many callers name costs no more than others.
    """
    place = ["date", "complaint_type", "x", "y"]
    first = cases.groupBy(*place).agg(F.min(F.struct("created_date", "unique_key")).alias("first"))
    other = first.withColumnsRenamed({"x": "rx", "y": "ry"})
    earliest = (point_distance_join(first.drop("first"), other, params.radius, keys=place[:2])
                .groupBy(*place).agg(F.min("first").alias("first")))
    first_key = F.col("first.unique_key")
    return cases.join(earliest, place).select(
        "unique_key", "date", "complaint_type", F.when(first_key != F.col("unique_key"), first_key).alias("first_key"))


def permit_complaint_counts(cases: DataFrame, locations: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    """Per permit: days it was located, and distinct complaints near any of
    its closures on the same day."""
    pairs = _near_pairs(cases.select("unique_key", "date", "x", "y"), locations, params)
    near = pairs.groupBy("eventid").agg(F.countDistinct("unique_key").alias("cases"))
    days = locations.groupBy("eventid").agg(F.countDistinct("date").alias("located_days"))
    return (days.join(near, "eventid", "left")
            .select("eventid", "located_days", F.coalesce(F.col("cases"), F.lit(0)).alias("cases")))


def complaint_type_filming_lift(cases: DataFrame, near: DataFrame) -> DataFrame:
    """Share of each complaint type among complaints near filming against its
    share among all complaints.  The two totals are sums over the per-type
    table, read as two numbers and applied as literals."""
    flagged = cases.select("unique_key", "complaint_type").join(
        near.select("unique_key", F.lit(1).alias("_near")), "unique_key", "left")
    per_type = flagged.groupBy("complaint_type").agg(
        F.count("_near").alias("near"), F.count(F.lit(1)).alias("total"))
    totals = per_type.agg(F.sum("near").alias("near"), F.sum("total").alias("total")).first()
    all_near, all_rows = totals["near"] or 0, totals["total"] or 0
    near_share = F.col("near") / F.lit(all_near) if all_near else F.lit(None).cast("double")
    total_share = F.col("total") / F.lit(all_rows) if all_rows else F.lit(None).cast("double")
    return per_type.select("complaint_type", "near", "total", near_share.alias("near_share"),
                           total_share.alias("total_share"), (near_share / total_share).alias("lift"))


def case_hour_profile(cases: DataFrame, near: DataFrame) -> DataFrame:
    """Complaints by weekday (1 = Monday) and hour, split by whether filming
    was active nearby.  ``cases`` are prepared complaints that carry
    ``created_date``."""
    df = (cases.select("unique_key", parse_ts(F.col("created_date")).alias("_ts"))
          .join(near.select("unique_key", F.lit(True).alias("_near")), "unique_key", "left")
          .where(F.col("_ts").isNotNull()))
    return df.groupBy(iso_weekday(F.to_date("_ts")).alias("weekday"), F.hour("_ts").cast("int").alias("hour"),
                      F.coalesce(F.col("_near"), F.lit(False)).alias("near_filming")) \
        .agg(F.count(F.lit(1)).alias("cases"))


def multi_permit_block_days(permit_pairs: DataFrame) -> DataFrame:
    """Block-days with two or more distinct permits nearby, and their ids."""
    out = permit_pairs.groupBy("boro", "block", "date").agg(
        F.sort_array(F.collect_set("eventid")).alias("eventids"))
    return (out.withColumn("n_permits", F.size("eventids").cast("long"))
            .where(F.col("n_permits") >= 2).select("boro", "block", "date", "n_permits", "eventids"))


def approx_distinct_cases_by_district(case_pairs: DataFrame, districts: DataFrame,
                                      rsd: float = 0.01) -> DataFrame:
    """Approximate distinct complaints reaching each district per week.

    HyperLogLog++ sketches merge across partitions, so the memory per group is
    fixed however many complaints a district receives.
    """
    df = case_pairs.join(districts.select("boro", "block", "boro_cd"), ["boro", "block"])
    return df.groupBy("boro_cd", week_start(F.col("date")).alias("week_start")).agg(
        F.approx_count_distinct("unique_key", rsd).alias("cases"))


def approx_panel_totals(cases: DataFrame, locations: DataFrame, features: DataFrame, districts: DataFrame,
                        params: PanelParams = DEFAULT, percent: int = 10) -> DataFrame:
    """Estimated panel totals per borough from a hash sample of blocks.

    About ``percent`` percent of blocks are chosen by a hash of their key, so
    the choice is stable between runs and every feature of a chosen block is
    kept.  Only the chosen blocks take part in the spatial join; each
    borough's sample sums are scaled by its kept blocks over its sampled
    blocks.
    """
    from geopanel.plans.panel import block_day_counts

    chosen = F.abs(F.xxhash64("boro", "block")) % 100 < percent
    sample_blocks = districts.where(chosen)
    sample_features = features.join(sample_blocks.select("boro", "block"), ["boro", "block"], "left_semi")
    counts = block_day_counts(cases, locations, sample_features, params)
    in_window = counts.where(F.col("date").between(F.lit(params.start), F.lit(params.end)))
    sums = (in_window.join(sample_blocks.select("boro", "block"), ["boro", "block"], "left_semi")
            .groupBy("boro").agg(F.sum("permits").alias("_p"), F.sum("cases_311").alias("_c")))
    sizes = districts.groupBy("boro").agg(F.count(F.lit(1)).alias("blocks"),
                                          F.count(F.when(chosen, 1)).alias("sampled_blocks"))
    df = sizes.join(sums, "boro", "left")
    scale = F.when(F.col("sampled_blocks") > 0, F.col("blocks") / F.col("sampled_blocks"))
    return df.select("boro", "blocks", "sampled_blocks",
                     (F.coalesce(F.col("_p"), F.lit(0)) * scale).alias("permits_estimate"),
                     (F.coalesce(F.col("_c"), F.lit(0)) * scale).alias("cases_311_estimate"))


# DuckDB SQL stating the results of the analyses above over the raw tables;
# the tests compare each job with it.


FILMING_VS_BASELINE_BY_BLOCK_SQL = "WITH" + PANEL_CTE + """
SELECT boro, block, boro_cd, count(*) FILTER (WHERE permits > 0) AS filming_days,
       count(*) FILTER (WHERE permits = 0) AS other_days,
       avg(cases_311) FILTER (WHERE permits > 0) AS mean_filming,
       avg(cases_311) FILTER (WHERE permits = 0) AS mean_other,
       avg(cases_311) FILTER (WHERE permits > 0) - avg(cases_311) FILTER (WHERE permits = 0) AS difference
FROM panel_rows GROUP BY boro, block, boro_cd
HAVING count(*) FILTER (WHERE permits > 0) > 0 AND count(*) FILTER (WHERE permits = 0) > 0"""

FILMING_VS_BASELINE_BY_DISTRICT_SQL = "WITH" + PANEL_CTE + """
SELECT boro_cd, filming_rows, other_rows, mean_filming, mean_other,
       CASE WHEN mean_other <> 0 THEN mean_filming / mean_other END AS ratio
FROM (SELECT boro_cd, count(*) FILTER (WHERE permits > 0) AS filming_rows,
             count(*) FILTER (WHERE permits = 0) AS other_rows,
             avg(cases_311) FILTER (WHERE permits > 0) AS mean_filming,
             avg(cases_311) FILTER (WHERE permits = 0) AS mean_other
      FROM panel_rows GROUP BY boro_cd)"""

DISTRICT_DAY_PANEL_SQL = "WITH" + PANEL_CTE + """
SELECT boro_cd, date, count(*) AS blocks, count(*) FILTER (WHERE permits > 0) AS filming_blocks,
       sum(permits) AS permits, sum(cases_311) AS cases_311
FROM panel_rows GROUP BY boro_cd, date"""

BOROUGH_WEEK_PANEL_SQL = "WITH" + PANEL_CTE + """
SELECT boro, CAST(date_trunc('week', date) AS DATE) AS week_start, count(DISTINCT date) AS days,
       sum(permits) AS permits, sum(cases_311) AS cases_311
FROM panel_rows GROUP BY ALL"""

TOP_FILMED_BLOCKS_SQL = "WITH" + PANEL_CTE + """,
totals AS (
  SELECT boro, block, count(*) FILTER (WHERE permits > 0) AS filming_days, sum(permits) AS permits,
         sum(cases_311) AS cases_311
  FROM panel_rows GROUP BY boro, block HAVING count(*) FILTER (WHERE permits > 0) > 0
)
SELECT CAST(row_number() OVER (ORDER BY filming_days DESC, permits DESC, boro, block) AS INTEGER) AS rank,
       boro, block, filming_days, permits, cases_311
FROM totals ORDER BY rank LIMIT 100"""

BLOCKS_WITHOUT_ACTIVITY_SQL = "WITH" + PANEL_CTE + """
SELECT boro, block, boro_cd FROM panel_rows GROUP BY ALL
HAVING max(permits) = 0 AND max(cases_311) = 0"""

BLOCK_DAY_DEVIATION_SQL = "WITH" + PANEL_CTE + """,
base AS (
  SELECT boro, block, avg(cases_311) AS m, stddev_pop(cases_311) AS s
  FROM panel_rows WHERE permits = 0 GROUP BY boro, block
)
SELECT boro, block, date, permits > 0 AS filming, cases_311, cases_311 - m AS deviation,
       CASE WHEN s <> 0 THEN (cases_311 - m) / s END AS z
FROM panel_rows JOIN base USING (boro, block)"""

HOT_BLOCK_DAYS_SQL = "WITH" + PANEL_CTE + """,
base AS (
  SELECT boro, block, avg(cases_311) AS m FROM panel_rows WHERE permits = 0 GROUP BY boro, block
)
SELECT boro, block, date, permits > 0 AS filming, cases_311, m AS baseline
FROM panel_rows JOIN base USING (boro, block)
WHERE cases_311 - m >= 3 AND cases_311 >= 3 * m"""

NEAR_CTE = PREPARED_CASES_CTE + "," + GEOCODED_CTE + """,
near_pairs AS (
  SELECT c.unique_key, c.date, c.complaint_type, l.eventid,
         sqrt((c.x - l.x) ^ 2 + (c.y - l.y) ^ 2) AS distance
  FROM prepared_cases c JOIN location_rows l
    ON c.date = l.date AND abs(c.x - l.x) <= 200 AND abs(c.y - l.y) <= 200
  WHERE sqrt((c.x - l.x) ^ 2 + (c.y - l.y) ^ 2) <= 200
),
near_cases AS (
  SELECT unique_key, date, complaint_type, count(DISTINCT eventid) AS n_permits, min(distance) AS nearest
  FROM near_pairs GROUP BY ALL
)"""

CASES_NEAR_FILMING_SQL = "WITH" + NEAR_CTE + "\nSELECT * FROM near_cases"

PERMIT_COMPLAINT_COUNTS_SQL = "WITH" + NEAR_CTE + """
SELECT eventid, count(DISTINCT date) AS located_days,
       coalesce((SELECT count(DISTINCT unique_key) FROM near_pairs n WHERE n.eventid = l.eventid), 0) AS cases
FROM location_rows l GROUP BY eventid"""

COMPLAINT_TYPE_FILMING_LIFT_SQL = "WITH" + NEAR_CTE + """,
per_type AS (
  SELECT c.complaint_type, count(n.unique_key) AS near, count(*) AS total
  FROM prepared_cases c LEFT JOIN near_cases n USING (unique_key) GROUP BY c.complaint_type
)
SELECT complaint_type, near, total,
       CASE WHEN sum(near) OVER () > 0 THEN near / sum(near) OVER () END AS near_share,
       total / sum(total) OVER () AS total_share,
       CASE WHEN sum(near) OVER () > 0 THEN (near / sum(near) OVER ()) / (total / sum(total) OVER ()) END AS lift
FROM per_type"""

CASE_HOUR_PROFILE_SQL = "WITH" + NEAR_CTE + """
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, near_filming, count(*) AS cases
FROM (SELECT TRY_CAST(s.created_date AS TIMESTAMP) AS ts, n.unique_key IS NOT NULL AS near_filming
      FROM prepared_cases c JOIN staged_cases s USING (unique_key)
      LEFT JOIN near_cases n USING (unique_key))
WHERE ts IS NOT NULL GROUP BY ALL"""

MULTI_PERMIT_BLOCK_DAYS_SQL = "WITH" + PERMIT_PAIRS_CTE + """
SELECT boro, block, date, count(DISTINCT eventid) AS n_permits, list(DISTINCT eventid ORDER BY eventid) AS eventids
FROM pairs GROUP BY ALL HAVING count(DISTINCT eventid) >= 2"""

REPEAT_COMPLAINTS_SQL = "WITH" + PREPARED_CASES_CTE + """,
timed AS (SELECT p.*, s.created_date FROM prepared_cases p JOIN staged_cases s USING (unique_key))
SELECT c.unique_key, c.date, c.complaint_type, arg_min(o.unique_key, (o.created_date, o.unique_key)) AS first_key
FROM timed c LEFT JOIN timed o ON o.date = c.date AND o.complaint_type = c.complaint_type
  AND sqrt((o.x - c.x) ^ 2 + (o.y - c.y) ^ 2) <= 200 AND (o.created_date, o.unique_key) < (c.created_date, c.unique_key)
GROUP BY c.unique_key, c.date, c.complaint_type"""
