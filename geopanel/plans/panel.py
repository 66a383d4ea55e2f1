"""The block-by-day activity panel.

Complaints and located permit days are points with a date.  Each is paired
with every block feature within the radius, the pairs are counted per block
and day, and the sparse counts are laid onto the dense grid of kept blocks
and window days, zeros included.

Counting needs only how many points sit at each location on each day, so the
points are first aggregated by (date, x, y).  This pre-aggregation runs
map-side before any shuffle and turns a location that holds a large share of
all complaints into one row per day, so a hot address cannot skew the
spatial join or the counts.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.config import DEFAULT, PanelParams
from geopanel.operators.spatial import buffer_join, distance_join, nearest_join
from geopanel.plans.blocks import zone_day_grid

BLOCK_COLUMNS = ["feature_no", "boro", "block", "parts"]
from geopanel.plans.blocks import BLOCK_FEATURES_CTE
from geopanel.plans.cases import PREPARED_CASES_CTE
from geopanel.plans.geocode import GEOCODED_CTE


def case_block_pairs(cases: DataFrame, features: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    """Every complaint paired with every block feature within the radius."""
    pts = cases.select("unique_key", "date", "x", "y")
    pairs = distance_join(pts, features.select(*BLOCK_COLUMNS), params.radius, params.cell_size)
    return pairs.select("unique_key", "feature_no", "boro", "block", "date", "distance")


def case_home_block(cases: DataFrame, features: DataFrame, districts: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    """Every complaint with its one nearest block feature within the radius and
    that block's district; complaints near none stay, with nulls."""
    home = nearest_join(cases.select("unique_key", "date", "x", "y"), features.select(*BLOCK_COLUMNS), params.radius,
                        "feature_no", params.cell_size)
    return home.join(districts.select("boro", "block", "boro_cd"), ["boro", "block"], "left").select(
        "unique_key", "date", "feature_no", "boro", "block", "boro_cd", "distance")


def permit_block_pairs(locations: DataFrame, features: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    """Every located permit day paired with every block feature within the radius."""
    pts = locations.select("eventid", "seg_no", "date", "x", "y")
    pairs = distance_join(pts, features.select(*BLOCK_COLUMNS), params.radius, params.cell_size)
    return pairs.select("eventid", "seg_no", "date", "feature_no", "boro", "block", "distance")


def _located_counts(points: DataFrame, name: str) -> DataFrame:
    return points.groupBy("date", "x", "y").agg(F.count(F.lit(1)).alias(name))


def block_day_counts(cases: DataFrame | None, locations: DataFrame | None, features: DataFrame,
                     params: PanelParams = DEFAULT, join: Callable = distance_join) -> DataFrame:
    """Sparse (boro, block, date) counts of point-feature pairs: ``permits``
    from permit locations and ``cases_311`` from complaints.

    Both point sets go through one spatial join: each is aggregated to
    (date, x, y) with its count, the two are stacked, and the join's pairs are
    summed per block and day.
    """
    parts = []
    if locations is not None:
        parts.append(_located_counts(locations, "permits").withColumn("cases_311", F.lit(0).cast("long")))
    if cases is not None:
        parts.append(_located_counts(cases, "cases_311").withColumn("permits", F.lit(0).cast("long"))
                     .select("date", "x", "y", "permits", "cases_311"))
    pts = parts[0]
    for p in parts[1:]:
        pts = pts.unionByName(p)
    pairs = join(pts, features.select(*BLOCK_COLUMNS), params.radius, params.cell_size)
    return pairs.groupBy("boro", "block", "date").agg(
        F.sum("permits").alias("permits"), F.sum("cases_311").alias("cases_311"))


def block_day_case_counts(cases: DataFrame, features: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    counts = block_day_counts(cases, None, features, params)
    return counts.select("boro", "block", "date", "cases_311")


def block_day_permit_counts(locations: DataFrame, features: DataFrame,
                            params: PanelParams = DEFAULT) -> DataFrame:
    counts = block_day_counts(None, locations, features, params)
    return counts.select("boro", "block", "date", "permits")


def densify(grid: DataFrame, counts: DataFrame, count_columns: list[str],
            date_column: str = "date") -> DataFrame:
    """Left join sparse counts onto the grid and fill missing counts with 0.
    Counts outside the grid (blocks without a district, days outside the
    window) drop out here."""
    sparse = counts.withColumnRenamed("date", date_column) if date_column != "date" else counts
    out = grid.join(sparse, ["boro", "block", date_column], "left")
    return out.select("boro", "block", date_column, "boro_cd",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in count_columns])


def activity_panel(cases: DataFrame, locations: DataFrame, features: DataFrame, districts: DataFrame,
                   params: PanelParams = DEFAULT, join: Callable = distance_join,
                   date_column: str = "date") -> DataFrame:
    """Permit closures and complaints near each kept block on each window day.

    ``cases`` are prepared complaints (``date``, ``x``, ``y``), ``locations``
    located permit days, ``features`` valid block features and ``districts``
    the kept blocks.  Pairs are counted, not distinct permits or complaints:
    a point near two features of one block counts twice.
    """
    counts = block_day_counts(cases, locations, features, params, join)
    grid = zone_day_grid(districts, params, date_column)
    return densify(grid, counts, ["permits", "cases_311"], date_column)


def activity_panel_polygon(cases: DataFrame, locations: DataFrame, features: DataFrame,
                           districts: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    """The panel with buffer semantics: a point matches a feature when the
    feature intersects the point's 64-sided buffer."""
    return activity_panel(cases, locations, features, districts, params, join=buffer_join)


# DuckDB SQL stating the results of the jobs above over the raw tables, by
# brute force: every point is tested against every block edge near it, with
# no grid.  The tests compare each job with it.


EDGES_CTE = """
feature_parts AS (
  SELECT feature_no, boro, block, generate_subscripts(parts, 1) AS pi, unnest(parts) AS part
  FROM block_features WHERE valid
),
feature_rings AS (SELECT feature_no, boro, block, pi, unnest(part) AS ring FROM feature_parts),
feature_edges AS (
  SELECT feature_no, boro, block, pi, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2,
         ring[i + 1][2] AS y2
  FROM (SELECT *, unnest(generate_series(1, len(ring) - 1)) AS i FROM feature_rings)
),
feature_boxes AS (
  SELECT feature_no, boro, block, min(least(x1, x2)) AS minx, max(greatest(x1, x2)) AS maxx,
         min(least(y1, y2)) AS miny, max(greatest(y1, y2)) AS maxy
  FROM feature_edges GROUP BY ALL
)"""


def _distance_pairs_sql(points: str, keys: list[str], prefix: str = "") -> str:
    """Pairs of ``points`` (with ``key`` columns, date, x, y) and features
    within 200 feet, with the distance, by brute force over edges; the
    common table names start with ``prefix``."""
    pk = ", ".join(f"p.{k}" for k in keys)
    ck = ", ".join(f"c.{k}" for k in keys)
    key = ", ".join(keys)
    return f"""
{prefix}cand AS (
  SELECT {pk}, p.date, p.x, p.y, b.feature_no, b.boro, b.block
  FROM {points} p JOIN feature_boxes b
    ON p.x BETWEEN b.minx - 200 AND b.maxx + 200 AND p.y BETWEEN b.miny - 200 AND b.maxy + 200
),
{prefix}per_part AS (
  SELECT {ck}, c.date, c.feature_no, c.boro, c.block, e.pi,
         min(CASE WHEN l2 = 0 THEN (c.x - e.x1) ^ 2 + (c.y - e.y1) ^ 2
                  ELSE (e.x1 + t * (e.x2 - e.x1) - c.x) ^ 2 + (e.y1 + t * (e.y2 - e.y1) - c.y) ^ 2 END) AS d2,
         sum(CASE WHEN (e.y1 > c.y) <> (e.y2 > c.y)
                   AND c.x < e.x1 + (c.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) THEN 1 ELSE 0 END) AS crossings
  FROM {prefix}cand c JOIN (
    SELECT *, (x2 - x1) ^ 2 + (y2 - y1) ^ 2 AS l2 FROM feature_edges) e USING (feature_no),
  LATERAL (SELECT CASE WHEN l2 = 0 THEN 0
                       ELSE greatest(0, least(1, ((c.x - e.x1) * (e.x2 - e.x1) + (c.y - e.y1) * (e.y2 - e.y1))
                                                 / l2)) END AS t)
  GROUP BY ALL
),
{prefix}pairs AS (
  SELECT {key}, date, feature_no, boro, block,
         CASE WHEN bool_or(crossings % 2 = 1) THEN 0 ELSE sqrt(min(d2)) END AS distance
  FROM {prefix}per_part GROUP BY ALL
  HAVING CASE WHEN bool_or(crossings % 2 = 1) THEN 0 ELSE sqrt(min(d2)) END <= 200
)"""


GEOCODE_IN_BOROUGH_SQL = ("WITH" + GEOCODED_CTE + "," + BLOCK_FEATURES_CTE + "," + EDGES_CTE + """,
node_points AS (SELECT DISTINCT nodeid, CAST(NULL AS DATE) AS date, x, y FROM gazetteer_rows),"""
                          + _distance_pairs_sql("node_points", ["nodeid"]) + """,
node_boros AS (SELECT DISTINCT nodeid, boro FROM pairs),
boro_lookup AS (
  SELECT street_a, street_b, boro, min(nodeid) AS nodeid, arg_min(x, nodeid) AS x, arg_min(y, nodeid) AS y
  FROM gazetteer_rows JOIN node_boros USING (nodeid) GROUP BY ALL
),
own AS (
  SELECT s.*, CASE p.borough WHEN 'Manhattan' THEN 1 WHEN 'Bronx' THEN 2 WHEN 'Brooklyn' THEN 3 WHEN 'Queens' THEN 4
         WHEN 'Staten Island' THEN 5 END AS boro
  FROM parsed_segments s JOIN prepared_permits p USING (eventid) WHERE s.ok
)
SELECT o.eventid, o.seg_no, f.nodeid AS from_nodeid, t.nodeid AS to_nodeid, (f.x + t.x) / 2 AS x, (f.y + t.y) / 2 AS y,
       f.nodeid IS DISTINCT FROM g.from_nodeid OR t.nodeid IS DISTINCT FROM g.to_nodeid AS changed
FROM own o JOIN located_segments g USING (eventid, seg_no)
LEFT JOIN boro_lookup f ON f.street_a = o.main_street AND f.street_b = o.from_street AND f.boro = o.boro
LEFT JOIN boro_lookup t ON t.street_a = o.main_street AND t.street_b = o.to_street AND t.boro = o.boro""")

CASE_PAIRS_CTE = (PREPARED_CASES_CTE + "," + BLOCK_FEATURES_CTE + "," + EDGES_CTE + ","
                  + _distance_pairs_sql("prepared_cases", ["unique_key"]))

CASE_BLOCK_PAIRS_SQL = "WITH" + CASE_PAIRS_CTE + """
SELECT unique_key, feature_no, boro, block, date, distance FROM pairs"""

CASE_HOME_BLOCK_SQL = "WITH" + CASE_PAIRS_CTE + """,
tied AS (
  SELECT unique_key, feature_no, boro, block, distance,
         row_number() OVER (PARTITION BY unique_key ORDER BY feature_no) AS turn
  FROM (SELECT *, min(distance) OVER (PARTITION BY unique_key) AS least FROM pairs)
  WHERE distance <= least + 0.000001
)
SELECT c.unique_key, c.date, t.feature_no, t.boro, t.block, d.boro_cd, t.distance
FROM prepared_cases c LEFT JOIN tied t ON t.unique_key = c.unique_key AND t.turn = 1
LEFT JOIN district_rows d ON d.boro = t.boro AND d.block = t.block"""

BLOCK_DAY_CASE_COUNTS_SQL = "WITH" + CASE_PAIRS_CTE + """
SELECT boro, block, date, count(*) AS cases_311 FROM pairs GROUP BY ALL"""

PERMIT_PAIRS_CTE = (GEOCODED_CTE + "," + BLOCK_FEATURES_CTE + "," + EDGES_CTE + ","
                    + _distance_pairs_sql("location_rows", ["eventid", "seg_no"]))

PERMIT_BLOCK_PAIRS_SQL = "WITH" + PERMIT_PAIRS_CTE + """
SELECT eventid, seg_no, date, feature_no, boro, block, distance FROM pairs"""

BLOCK_DAY_PERMIT_COUNTS_SQL = "WITH" + PERMIT_PAIRS_CTE + """
SELECT boro, block, date, count(*) AS permits FROM pairs GROUP BY ALL"""

PANEL_CTE = (PREPARED_CASES_CTE + "," + GEOCODED_CTE + "," + BLOCK_FEATURES_CTE + "," + EDGES_CTE + ","
             + _distance_pairs_sql("prepared_cases", ["unique_key"], "case_") + ","
             + _distance_pairs_sql("location_rows", ["eventid", "seg_no"], "permit_") + """,
panel_rows AS (
  SELECT g.boro, g.block, g.date, g.boro_cd, coalesce(p.n, 0) AS permits, coalesce(c.n, 0) AS cases_311
  FROM grid_rows g
  LEFT JOIN (SELECT boro, block, date, count(*) AS n FROM permit_pairs GROUP BY ALL) p USING (boro, block, date)
  LEFT JOIN (SELECT boro, block, date, count(*) AS n FROM case_pairs GROUP BY ALL) c USING (boro, block, date)
)""")

ACTIVITY_PANEL_SQL = "WITH" + PANEL_CTE + "\nSELECT * FROM panel_rows"

UNMATCHED_CASES_SQL = "WITH" + CASE_PAIRS_CTE + """,
lost AS (SELECT * FROM prepared_cases c WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.unique_key = c.unique_key)),
edge_d AS (
  SELECT c.unique_key, min(CASE WHEN l2 = 0 THEN (c.x - e.x1) ^ 2 + (c.y - e.y1) ^ 2
         ELSE (e.x1 + t * (e.x2 - e.x1) - c.x) ^ 2 + (e.y1 + t * (e.y2 - e.y1) - c.y) ^ 2 END) AS d2
  FROM lost c, (SELECT *, (x2 - x1) ^ 2 + (y2 - y1) ^ 2 AS l2 FROM feature_edges) e,
  LATERAL (SELECT CASE WHEN l2 = 0 THEN 0 ELSE greatest(0, least(1, ((c.x - e.x1) * (e.x2 - e.x1)
                  + (c.y - e.y1) * (e.y2 - e.y1)) / l2)) END AS t)
  GROUP BY c.unique_key
)
SELECT l.unique_key, l.date, l.x, l.y, sqrt(d.d2) AS nearest_distance
FROM lost l LEFT JOIN edge_d d USING (unique_key)"""

BLOCK_CASE_DENSITY_SQL = "WITH" + CASE_PAIRS_CTE + """,
rings AS (
  SELECT feature_no, boro, block, generate_subscripts(part, 1) AS ri, unnest(part) AS ring FROM feature_parts
),
ring_areas AS (
  SELECT boro, block, CASE WHEN ri = 1 THEN 1 ELSE -1 END * abs(0.5 * list_sum(list_transform(range(1, len(ring)),
         lambda i: (ring[i][1] - ring[1][1]) * (ring[i + 1][2] - ring[1][2])
                   - (ring[i + 1][1] - ring[1][1]) * (ring[i][2] - ring[1][2])))) AS a
  FROM rings
),
areas AS (SELECT boro, block, sum(a) AS area_sqft FROM ring_areas GROUP BY boro, block),
counts AS (SELECT boro, block, count(*) AS cases FROM pairs GROUP BY boro, block)
SELECT d.boro, d.block, a.area_sqft / 43560 AS area_acres, coalesce(c.cases, 0) AS cases,
       coalesce(c.cases, 0) / (a.area_sqft / 43560) AS density
FROM district_rows d JOIN areas a USING (boro, block) LEFT JOIN counts c USING (boro, block)
WHERE a.area_sqft > 0"""

WRONG_BOROUGH_GEOCODES_SQL = ("WITH" + GEOCODED_CTE + "," + BLOCK_FEATURES_CTE + "," + EDGES_CTE + """,
segment_points AS (
  SELECT eventid, seg_no, CAST(NULL AS DATE) AS date, x, y FROM located_segments WHERE x IS NOT NULL
),""" + _distance_pairs_sql("segment_points", ["eventid", "seg_no"]) + """,
near AS (SELECT eventid, seg_no, list(DISTINCT boro ORDER BY boro) AS located_boros FROM pairs GROUP BY ALL)
SELECT n.eventid, n.seg_no, p.borough, n.located_boros
FROM near n JOIN prepared_permits p USING (eventid)
WHERE NOT coalesce(list_contains(n.located_boros, CASE p.borough WHEN 'Manhattan' THEN 1 WHEN 'Bronx' THEN 2
      WHEN 'Brooklyn' THEN 3 WHEN 'Queens' THEN 4 WHEN 'Staten Island' THEN 5 END), false)""")
