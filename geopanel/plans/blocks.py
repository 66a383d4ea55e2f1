"""Tax blocks: geometry parsing, districts and the block-by-day grid.

A block is keyed by (boro, block) and may be stored as several features.
Features keep their file position (``feature_no``), which decides which
district a block takes when its features disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.config import DEFAULT, SQFT_PER_ACRE, PanelParams
from geopanel.functions import geometry as G
from geopanel.operators.relational import explode_days, first_non_null


def parse_tax_blocks(blocks: DataFrame) -> DataFrame:
    """One row per feature with its polygon parsed from GeoJSON text.

    ``valid`` is false, with null ``parts`` and 0 vertices, when the geometry
    is missing, unparseable, not a Polygon or MultiPolygon, or has a ring
    that is too short or not closed.
    """
    df = blocks.withColumn("_parts", G.parse_polygon_json(F.col("geometry")))
    df = df.withColumn("valid", G.polygon_is_valid("_parts"))
    return df.select(
        "feature_no", "boro", "block", "boro_cd",
        F.when(F.col("valid"), F.col("_parts")).alias("parts"),
        F.when(F.col("valid"), G.vertex_count("_parts")).otherwise(F.lit(0)).cast("int").alias("n_vertices"),
        "valid")


def blocks_of_features(features: DataFrame) -> DataFrame:
    """Imported map features (``position``, ``properties``, ``geometry``) as a
    table of tax blocks."""
    number = {name: F.col("properties")[name].try_cast("int").alias(name) for name in ("boro", "block", "boro_cd")}
    return features.select(F.col("position").alias("feature_no"), *number.values(), "geometry")


def valid_features(parsed: DataFrame) -> DataFrame:
    """Features with usable polygons: ``feature_no``, ``boro``, ``block``, ``parts``."""
    return parsed.where("valid").select("feature_no", "boro", "block", "parts")


def block_districts(blocks: DataFrame) -> DataFrame:
    """One row per block with the district of its first feature (in file
    order) that has one; blocks with no district at all are left out."""
    out = blocks.groupBy("boro", "block").agg(
        first_non_null(F.col("boro_cd"), F.col("feature_no")).alias("boro_cd"),
        F.count(F.lit(1)).alias("n_features"))
    return out.where(F.col("boro_cd").isNotNull())


def zone_day_grid(districts: DataFrame, params: PanelParams = DEFAULT, date_column: str = "date") -> DataFrame:
    """Every kept block on every day of the window with its district.  The
    days come from ``sequence`` on each row, so no join is needed."""
    df = districts.select("boro", "block", "boro_cd")
    grid = explode_days(df, F.lit(params.start), F.lit(params.end), date_column)
    return grid.select("boro", "block", date_column, "boro_cd")


def block_areas(parsed: DataFrame) -> DataFrame:
    """Polygon area per block in square feet, over its valid features."""
    return (parsed.where("valid").groupBy("boro", "block")
            .agg(F.sum(G.polygon_area("parts")).alias("area_sqft")))


def block_case_density(parsed: DataFrame, districts: DataFrame, case_counts: DataFrame) -> DataFrame:
    """Complaints per acre per kept block with a positive area.

    ``case_counts`` holds complaint-feature pairs per block (``boro``,
    ``block``, ``cases``).
    """
    areas = block_areas(parsed)
    df = (districts.select("boro", "block").join(areas, ["boro", "block"])
          .join(case_counts, ["boro", "block"], "left")
          .where(F.col("area_sqft") > 0))
    acres = F.col("area_sqft") / SQFT_PER_ACRE
    return df.select("boro", "block", acres.alias("area_acres"),
                     F.coalesce(F.col("cases"), F.lit(0)).cast("long").alias("cases"),
                     (F.coalesce(F.col("cases"), F.lit(0)) / acres).alias("density"))


# DuckDB SQL stating the results of the jobs above over the raw tables; the
# tests compare each job with it.

BLOCK_FEATURES_CTE = """
block_geometry AS (
  SELECT feature_no, boro, block, boro_cd,
         CASE json_extract_string(geometry, '$.type')
           WHEN 'Polygon' THEN [TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
           WHEN 'MultiPolygon' THEN TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][])
         END AS parts
  FROM tax_blocks
),
block_features AS (
  SELECT *, coalesce(parts IS NOT NULL AND len(parts) > 0 AND list_bool_and(list_transform(parts,
    lambda p: p IS NOT NULL AND len(p) > 0 AND list_bool_and(list_transform(p,
      lambda r: r IS NOT NULL AND len(r) >= 4
        AND list_bool_and(list_transform(r, lambda v: v IS NOT NULL AND len(v) >= 2
                                                   AND v[1] IS NOT NULL AND v[2] IS NOT NULL))
        AND r[1][1] = r[len(r)][1] AND r[1][2] = r[len(r)][2])))), false) AS valid
  FROM block_geometry
),
district_rows AS (
  SELECT boro, block, arg_min(boro_cd, feature_no) FILTER (WHERE boro_cd IS NOT NULL) AS boro_cd,
         count(*) AS n_features
  FROM tax_blocks GROUP BY boro, block
  HAVING count(boro_cd) > 0
),
grid_rows AS (
  SELECT boro, block, CAST(unnest(generate_series(DATE '2023-08-01', DATE '2023-10-31', INTERVAL 1 DAY))
                           AS DATE) AS date, boro_cd
  FROM district_rows
)"""

PARSE_TAX_BLOCKS_SQL = "WITH" + BLOCK_FEATURES_CTE + """
SELECT feature_no, boro, block, boro_cd, CASE WHEN valid THEN parts END AS parts,
       CASE WHEN valid THEN CAST(list_sum(list_transform(parts, lambda p: list_sum(list_transform(p,
         lambda r: len(r))))) AS INTEGER) ELSE 0 END AS n_vertices, valid
FROM block_features"""

BLOCK_DISTRICTS_SQL = "WITH" + BLOCK_FEATURES_CTE + "\nSELECT * FROM district_rows"

ZONE_DAY_GRID_SQL = "WITH" + BLOCK_FEATURES_CTE + "\nSELECT * FROM grid_rows"
