"""Daily counts near any kind of zone.

The caller says which columns of the polygons name a zone, and adds one named
count column after another to a grid of zones and days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.config import DEFAULT, PanelParams
from geopanel.operators.relational import explode_days
from geopanel.operators.spatial import distance_join
from geopanel.plans.blocks import BLOCK_FEATURES_CTE
from geopanel.plans.cases import PREPARED_CASES_CTE
from geopanel.plans.geocode import GEOCODED_CTE
from geopanel.plans.panel import EDGES_CTE, _distance_pairs_sql


def zone_grid(zones: DataFrame, keys: list[str], params: PanelParams = DEFAULT) -> DataFrame:
    """``keys`` and ``date``: every zone on every day of the window.  Rows with
    a null key belong to no zone."""
    named = zones.select(*keys).dropna().distinct()
    return explode_days(named, F.lit(params.start), F.lit(params.end))


def add_zone_counts(grid: DataFrame, counts: dict[str, DataFrame], features: DataFrame, keys: list[str],
                    params: PanelParams = DEFAULT) -> DataFrame:
    """``grid`` with one more column for each name in ``counts``: how many pairs
    of its points (``date``, ``x``, ``y``) and of the zone's ``features``
    (``keys``, ``parts``) lie within the radius on the day, 0 included.

    Columns that the grid has already stay as they are; a name that it has is
    refused.  All point sets given together share one spatial join.
    """
    if taken := set(counts) & set(grid.columns):
        raise ValueError(f"the grid has a column {', '.join(sorted(taken))} already")
    points = None
    for name, rows in counts.items():
        # Points at one place and day are one row from here on.
        found = rows.groupBy("date", "x", "y").agg(F.count("*").alias(name))
        points = found if points is None else points.unionByName(found, allowMissingColumns=True)
    zoned = features.select(*keys, "parts").dropna(subset=keys)
    sums = (distance_join(points, zoned, params.radius, params.cell_size)
            .groupBy(*keys, "date").agg(*(F.sum(name).alias(name) for name in counts)))
    return grid.join(sums, [*keys, "date"], "left").fillna(0, list(counts))


def district_agency_panel(cases: DataFrame, locations: DataFrame, parsed_blocks: DataFrame,
                          params: PanelParams = DEFAULT) -> DataFrame:
    """Filming closures, and complaints of each agency, near each community
    district on each day.  A block feature counts for its own district."""
    keys = ["boro_cd"]
    features = parsed_blocks.where("valid")
    grid = zone_grid(parsed_blocks, keys, params)
    grid = add_zone_counts(grid, {"permits": locations}, features, keys, params)
    return add_zone_counts(grid, {agency.lower(): cases.where(F.col("agency") == agency) for agency in params.agencies},
                           features, keys, params).select("boro_cd", "date", "permits", *(a.lower() for a in params.agencies))


# DuckDB SQL stating the result over the raw tables, by brute force.

DISTRICT_AGENCY_PANEL_SQL = ("WITH" + PREPARED_CASES_CTE + "," + GEOCODED_CTE + "," + BLOCK_FEATURES_CTE + "," + EDGES_CTE + ","
                             + _distance_pairs_sql("prepared_cases", ["unique_key"], "case_") + ","
                             + _distance_pairs_sql("location_rows", ["eventid", "seg_no"], "permit_") + """,
zone_days AS (
  SELECT boro_cd, CAST(unnest(generate_series(DATE '2023-08-01', DATE '2023-10-31', INTERVAL 1 DAY)) AS DATE) AS date
  FROM (SELECT DISTINCT boro_cd FROM tax_blocks WHERE boro_cd IS NOT NULL)
),
permit_counts AS (
  SELECT b.boro_cd, p.date, count(*) AS permits FROM permit_pairs p JOIN tax_blocks b USING (feature_no) GROUP BY ALL
),
case_counts AS (
  SELECT b.boro_cd, p.date, count(*) FILTER (WHERE agency = 'NYPD') AS nypd, count(*) FILTER (WHERE agency = 'DOT') AS dot,
         count(*) FILTER (WHERE agency = 'DSNY') AS dsny
  FROM case_pairs p JOIN tax_blocks b USING (feature_no) JOIN prepared_cases c USING (unique_key) GROUP BY ALL
)
SELECT boro_cd, date, coalesce(permits, 0) AS permits, coalesce(nypd, 0) AS nypd, coalesce(dot, 0) AS dot,
       coalesce(dsny, 0) AS dsny
FROM zone_days LEFT JOIN permit_counts USING (boro_cd, date) LEFT JOIN case_counts USING (boro_cd, date)""")
