"""Tax blocks and what lies next to them: districts for blocks without one, and
complaints on the blocks around filming.

Two blocks are neighbours when some feature of one lies within the radius of
some feature of the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopanel.config import DEFAULT, PanelParams
from geopanel.operators.spatial import near_polygons_join, nearest_polygon
from geopanel.plans.blocks import BLOCK_FEATURES_CTE, block_districts
from geopanel.plans.panel import EDGES_CTE, PANEL_CTE

BLOCK = ["boro", "block"]


def mend_block_districts(blocks: DataFrame, parsed: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    """Every tax block with a district: its own, or that of the nearest feature
    of its borough that has one, named in ``donor_feature_no``.

    Equally near features go to the smallest ``feature_no``.  A block without
    usable geometry, or in a borough without districts, keeps a null.  Only
    districts of the map are handed on, so the order of rows does not matter.
    """
    own = block_districts(blocks).select(*BLOCK, "boro_cd")
    donors = parsed.where("valid AND boro_cd IS NOT NULL").select(
        F.col("feature_no").alias("donor_feature_no"), "boro", F.col("boro_cd").alias("given"), "parts")
    lacking = parsed.where("valid").join(own, BLOCK, "left_anti")
    found = nearest_polygon(lacking, donors, BLOCK, "donor_feature_no", params.cell_size, keys=["boro"])
    return (blocks.select(*BLOCK).distinct().join(own, BLOCK, "left").join(found, BLOCK, "left")
            .select(*BLOCK, F.coalesce("boro_cd", "given").alias("boro_cd"), "donor_feature_no", "distance"))


def block_neighbours(features: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    """Each pair of different blocks within the radius of each other, both ways
    round: ``boro``, ``block`` and ``next_boro``, ``next_block``."""
    left = features.select(*BLOCK, "parts").repartition(*BLOCK)  # a map comes in few splits, and each pair takes time
    right = features.select(F.col("boro").alias("next_boro"), F.col("block").alias("next_block"), F.col("parts").alias("other_parts"))
    pairs = near_polygons_join(left, right, params.radius, params.cell_size)
    return (pairs.where("boro != next_boro OR block != next_block")
            .select(*BLOCK, "next_boro", "next_block").distinct())


def filming_spillover(panel: DataFrame, permit_pairs: DataFrame, features: DataFrame, districts: DataFrame,
                      params: PanelParams = DEFAULT) -> DataFrame:
    """Complaints on filmed blocks, on blocks next to them and on all others
    (``clear``), by district, against what the blocks have on clear days.

    Blocks without a clear day have no usual level and are left out.
    """
    mapped = features.join(districts.select(*BLOCK), BLOCK, "left_semi")
    filmed = permit_pairs.select(F.col("boro").alias("next_boro"), F.col("block").alias("next_block"), "date").distinct()
    beside = (block_neighbours(mapped, params).join(filmed, ["next_boro", "next_block"])
              .select(*BLOCK, "date").distinct().withColumn("beside", F.lit(True)))
    exposure = F.when(F.col("permits") > 0, "filmed").when(F.col("beside"), "next").otherwise("clear")
    usual = F.avg(F.when(F.col("exposure") == "clear", F.col("cases_311"))).over(Window.partitionBy(*BLOCK))
    rows = (panel.join(beside, [*BLOCK, "date"], "left").withColumn("exposure", exposure)
            .withColumn("expected", usual).where("expected IS NOT NULL"))
    sums = rows.groupBy("boro_cd", "exposure").agg(
        F.count("*").alias("block_days"), F.sum("cases_311").alias("cases_311"), F.sum("expected").alias("expected"))
    return sums.withColumn("lift", F.when(F.col("expected") > 0, F.col("cases_311") / F.col("expected")))


# DuckDB SQL stating the results over the raw tables, by brute force.

def _polygon_distances_sql(candidates: str) -> str:
    """``polygon_distances``: the distance between the areas of each pair of
    features ``a`` and ``b`` in ``candidates``."""
    return f"""
both_ways AS (SELECT a, b, a AS seen, b AS other FROM {candidates} UNION ALL SELECT a, b, b, a FROM {candidates}),
vertex_distances AS (
  SELECT w.a, w.b, w.seen, v.x1 AS x, v.y1 AS y, e.pi,
         min((e.x1 + t * (e.x2 - e.x1) - v.x1) ^ 2 + (e.y1 + t * (e.y2 - e.y1) - v.y1) ^ 2) AS d2,
         count(DISTINCT CASE WHEN (e.y1 > v.y1) <> (e.y2 > v.y1)
                              AND v.x1 < e.x1 + (v.y1 - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
                             THEN (e.x1, e.y1, e.x2, e.y2) END) % 2 = 1 AS inside
  FROM both_ways w JOIN feature_edges v ON v.feature_no = w.seen JOIN feature_edges e ON e.feature_no = w.other,
  LATERAL (SELECT coalesce(greatest(0, least(1, ((v.x1 - e.x1) * (e.x2 - e.x1) + (v.y1 - e.y1) * (e.y2 - e.y1))
                                                / nullif((e.x2 - e.x1) ^ 2 + (e.y2 - e.y1) ^ 2, 0))), 0) AS t)
  GROUP BY ALL
),
crossing AS (
  SELECT DISTINCT c.a, c.b
  FROM {candidates} c JOIN feature_edges p ON p.feature_no = c.a JOIN feature_edges q ON q.feature_no = c.b
  WHERE ((q.x2 - q.x1) * (p.y1 - q.y1) > (q.y2 - q.y1) * (p.x1 - q.x1))
        <> ((q.x2 - q.x1) * (p.y2 - q.y1) > (q.y2 - q.y1) * (p.x2 - q.x1))
    AND ((p.x2 - p.x1) * (q.y1 - p.y1) > (p.y2 - p.y1) * (q.x1 - p.x1))
        <> ((p.x2 - p.x1) * (q.y2 - p.y1) > (p.y2 - p.y1) * (q.x2 - p.x1))
),
polygon_distances AS (
  SELECT d.a, d.b, CASE WHEN bool_or(inside) OR any_value(x.a) IS NOT NULL THEN 0 ELSE sqrt(min(d2)) END AS distance
  FROM vertex_distances d LEFT JOIN crossing x ON x.a = d.a AND x.b = d.b GROUP BY d.a, d.b
)"""


MEND_BLOCK_DISTRICTS_SQL = "WITH" + BLOCK_FEATURES_CTE + "," + EDGES_CTE + """,
candidates AS (
  SELECT f.feature_no AS a, d.feature_no AS b
  FROM block_features f JOIN block_features d ON d.boro = f.boro AND d.valid AND d.boro_cd IS NOT NULL
  WHERE f.valid AND NOT EXISTS (SELECT 1 FROM district_rows r WHERE r.boro = f.boro AND r.block = f.block)
),""" + _polygon_distances_sql("candidates") + """,
donors AS (
  SELECT f.boro, f.block, p.b AS donor_feature_no, min(distance) AS distance
  FROM polygon_distances p JOIN tax_blocks f ON f.feature_no = p.a GROUP BY ALL
),
chosen AS (
  SELECT boro, block, min(donor_feature_no) AS donor_feature_no, arg_min(distance, donor_feature_no) AS distance
  FROM (SELECT *, min(distance) OVER (PARTITION BY boro, block) AS least FROM donors)
  WHERE distance <= least + 0.000001 GROUP BY ALL
)
SELECT t.boro, t.block, coalesce(r.boro_cd, d.boro_cd) AS boro_cd, c.donor_feature_no, c.distance
FROM (SELECT DISTINCT boro, block FROM tax_blocks) t
LEFT JOIN district_rows r ON r.boro = t.boro AND r.block = t.block
LEFT JOIN chosen c ON c.boro = t.boro AND c.block = t.block
LEFT JOIN tax_blocks d ON d.feature_no = c.donor_feature_no"""

FILMING_SPILLOVER_SQL = "WITH" + PANEL_CTE + """,
candidates AS (
  SELECT a.feature_no AS a, b.feature_no AS b
  FROM feature_boxes a JOIN feature_boxes b ON a.feature_no < b.feature_no AND (a.boro, a.block) <> (b.boro, b.block)
    AND a.minx <= b.maxx + 200 AND b.minx <= a.maxx + 200 AND a.miny <= b.maxy + 200 AND b.miny <= a.maxy + 200
),""" + _polygon_distances_sql("candidates") + """,
near AS (SELECT a, b FROM polygon_distances WHERE distance <= 200 UNION ALL SELECT b, a FROM polygon_distances WHERE distance <= 200),
beside AS (
  SELECT DISTINCT a.boro, a.block, p.date
  FROM near JOIN tax_blocks a ON a.feature_no = near.a JOIN tax_blocks b ON b.feature_no = near.b
  JOIN panel_rows p ON p.boro = b.boro AND p.block = b.block AND p.permits > 0
),
exposed AS (
  SELECT p.*, CASE WHEN permits > 0 THEN 'filmed' WHEN s.date IS NOT NULL THEN 'next' ELSE 'clear' END AS exposure
  FROM panel_rows p LEFT JOIN beside s ON s.boro = p.boro AND s.block = p.block AND s.date = p.date
),
usual AS (SELECT boro, block, avg(cases_311) AS expected FROM exposed WHERE exposure = 'clear' GROUP BY ALL)
SELECT boro_cd, exposure, count(*) AS block_days, sum(cases_311) AS cases_311, sum(expected) AS expected,
       sum(cases_311) / nullif(sum(expected), 0) AS lift
FROM exposed JOIN usual USING (boro, block) GROUP BY ALL"""
