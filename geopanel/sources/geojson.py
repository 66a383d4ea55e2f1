"""Reading GeoJSON feature files.

Geometries stay as their GeoJSON text, which
``geopanel.functions.geometry.parse_polygon_json`` turns into polygons, and
properties arrive as a map of text values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopanel.session import new_subdir
from geopanel.sources.storage import write_new

FEATURE_FIELDS = "type string, properties map<string, string>, geometry string"
FEATURE = "struct<type: string, properties: map<string, string>, geometry: string>"


def read_feature_collections(spark: SparkSession, path: str, **options) -> DataFrame:
    """Features of FeatureCollection documents (one document per file), with
    ``feature_no``, the feature's position in its file.  A document is one
    record, so large inputs should be many files or line-delimited."""
    docs = (spark.read.schema(f"type string, features array<{FEATURE}>").options(multiLine="true", **options)
            .json(path).withColumn("_file", F.col("_metadata.file_path")))
    feats = docs.select("_file", F.posexplode("features").alias("feature_no", "f"))
    return feats.select(F.col("_file").alias("source_file"), F.col("feature_no").cast("long"),
                        F.col("f.properties").alias("properties"), F.col("f.geometry").alias("geometry"))


def read_feature_lines(spark: SparkSession, path: str) -> DataFrame:
    """Line-delimited features (one Feature per line), splittable at scale."""
    df = spark.read.schema(FEATURE_FIELDS).json(path)
    return df.select("properties", "geometry")


def import_features(spark: SparkSession, path: str) -> DataFrame:
    """The features of all GeoJSON files in the folder ``path`` with ``position``,
    their place counted from 0 through all files in order of file name.

    Files ending in ``.geojson`` hold one FeatureCollection, files ending in
    ``.geojsonl`` one feature per line; the latter are read in splits.  The
    features are written once to the shared folder with their place in their
    split.  Positions then follow from the number of features in each split.
    """
    row = F.monotonically_increasing_id()
    lines = (spark.read.schema(FEATURE_FIELDS).option("pathGlobFilter", "*.geojsonl").json(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                     row.alias("row"), "properties", "geometry"))
    documents = read_feature_collections(spark, path, pathGlobFilter="*.geojson").select(
        F.col("source_file").alias("file"), F.lit(0).cast("long").alias("split"), F.col("feature_no").alias("row"),
        "properties", "geometry")
    folder = new_subdir(spark, "features")
    write_new(lines.unionByName(documents), folder)
    features = spark.read.parquet(folder)
    # One row per split of the files, so a single ordered list of them is short.
    before = Window.orderBy("file", "split").rowsBetween(Window.unboundedPreceding, -1)
    splits = features.groupBy("file", "split").agg(F.count("*").alias("n"), F.min("row").alias("first")).withColumn(
        "start", F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first"))
    return features.join(F.broadcast(splits.select("file", "split", "start")), ["file", "split"]).select(
        (F.col("row") + F.col("start")).alias("position"), "properties", "geometry")
