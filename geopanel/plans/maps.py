"""Map files of the panel's totals, one GeoJSON document per community district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.plans.panel import PANEL_CTE
from geopanel.sources.storage import Snapshots

BLOCK = ["boro", "block"]
DOCUMENT = ("features array<struct<properties: struct<boro_cd: int, boro: int, block: int, permits: bigint, cases_311: bigint>, "
            "geometry: struct<coordinates: array<array<array<array<double>>>>>>>")


def district_maps(panel: DataFrame, features: DataFrame, districts: DataFrame) -> DataFrame:
    """``boro_cd`` and ``collection``, a FeatureCollection with every block of
    the district: its filming and complaint totals and, as one MultiPolygon, the
    parts of all its features in file order.  A block without usable geometry
    has none.  A document grows with the blocks of its district only.
    """
    totals = panel.groupBy(*BLOCK).agg(F.sum("permits").alias("permits"), F.sum("cases_311").alias("cases_311"))
    pieces = F.array_sort(F.collect_list(F.struct("feature_no", "parts")))
    shapes = features.groupBy(*BLOCK).agg(F.flatten(F.transform(pieces, lambda piece: piece["parts"])).alias("parts"))
    blocks = (districts.select(*BLOCK, "boro_cd").join(totals, BLOCK, "left").fillna(0, ["permits", "cases_311"])
              .join(shapes, BLOCK, "left"))
    shape = F.struct(F.lit("MultiPolygon").alias("type"), F.col("parts").alias("coordinates"))
    properties = F.struct("boro_cd", *BLOCK, "permits", "cases_311")
    feature = F.to_json(F.struct(F.lit("Feature").alias("type"), properties.alias("properties"),
                                 F.when(F.col("parts").isNotNull(), shape).alias("geometry")), {"ignoreNullFields": "false"})
    listed = F.array_sort(F.collect_list(F.struct(*BLOCK, feature.alias("feature"))))
    text = F.array_join(F.transform(listed, lambda one: one["feature"]), ",\n")
    return blocks.groupBy("boro_cd").agg(
        F.concat(F.lit('{"type":"FeatureCollection","features":[\n'), text, F.lit("\n]}")).alias("collection"))


def export_district_maps(spark: SparkSession, maps: DataFrame, path: str) -> DataFrame:
    """Make ``maps`` the current export at ``path``, one folder with one document
    per district, and read its features back."""
    versions = Snapshots(spark, path, "text", ["boro_cd"])
    versions.replace(maps)
    documents = spark.read.schema(DOCUMENT).json(versions.current(), multiLine=True, recursiveFileLookup=True)
    return documents.select(F.explode("features").alias("f")).select(
        "f.properties.*", F.col("f.geometry.coordinates").alias("parts"))


# DuckDB SQL stating what the documents hold.

DISTRICT_MAP_EXPORT_SQL = "WITH" + PANEL_CTE + """,
shapes AS (
  SELECT boro, block, flatten(list(parts ORDER BY feature_no)) AS parts FROM block_features WHERE valid GROUP BY ALL
)
SELECT boro_cd, boro, block, sum(permits) AS permits, sum(cases_311) AS cases_311, any_value(s.parts) AS parts
FROM panel_rows LEFT JOIN shapes s USING (boro, block) GROUP BY boro_cd, boro, block"""
