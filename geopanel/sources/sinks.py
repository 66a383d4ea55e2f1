"""Writers for results: CSV, tables, date-partitioned tables and GeoJSON.

Writers never delete: ``write_*`` functions create a folder that must not
exist yet, and ``replace_*`` functions keep the target as numbered versions
(see ``geopanel.sources.storage``), where the newest complete version is the
table.  Rerunning a job therefore never leaves two copies of its result in
the current version, and never removes what was there before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.sources.storage import Snapshots, write_new

TABLE_FORMATS = ("parquet", "orc", "json", "csv", "table", "jdbc")
CSV_OPTIONS = {"header": "true", "dateFormat": "yyyy-MM-dd"}


def write_csv(df: DataFrame, path: str) -> None:
    """CSV files with a header row, dates as ``YYYY-MM-DD``, in a new folder."""
    write_new(df, path, "csv", **CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with a declared schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def csv_table(spark: SparkSession, path: str, schema: str) -> Snapshots:
    """The versions of a CSV table kept under ``path``."""
    return Snapshots(spark, path, "csv", schema=schema, **CSV_OPTIONS)


def replace_csv(spark: SparkSession, df: DataFrame, path: str, schema: str) -> DataFrame:
    """Make ``df`` the current version of the CSV table at ``path`` and read
    it back typed by ``schema``."""
    return csv_table(spark, path, schema).replace(df)


def write_table(df: DataFrame, target: str, fmt: str = "parquet", table_name: str | None = None,
                partition_by: list[str] | None = None, **options) -> DataFrame | None:
    """Store a result table.

    ``fmt`` is a file format: ``target`` is then the table's folder and
    ``df`` becomes its next version (returned, read back).  ``table`` does the
    same with Parquet and points the catalog name ``table_name`` (default
    ``default``) at the new version, as a view, so that readers of the
    name always see one complete copy; a name that belongs to a real table is
    an error.  ``jdbc`` creates the table ``table_name`` at the JDBC URL
    ``target`` and refuses to drop an existing one.  Anything else is an error.
    """
    if fmt not in TABLE_FORMATS:
        raise ValueError(f"unknown output format {fmt!r}; use one of {', '.join(TABLE_FORMATS)}")
    if fmt == "table":
        versions = Snapshots(df.sparkSession, target, "parquet", partition_by, **options)
        written = versions.replace(df)
        df.sparkSession.sql(f"CREATE OR REPLACE VIEW {table_name or '`default`'} AS "
                            f"SELECT * FROM parquet.`{versions.current()}`")
        return written
    if fmt == "jdbc":
        df.write.mode("errorifexists").jdbc(target, table_name or "default", properties=options)
        return None
    return Snapshots(df.sparkSession, target, fmt, partition_by, **options).replace(df)


def write_partitioned_by_date(df: DataFrame, path: str, date_column: str = "date") -> None:
    """A new Parquet table partitioned by day, so a reader of one day touches
    one folder.  Rows are clustered by day first so each task writes few
    files per day."""
    write_new(df.repartition(date_column), path, "parquet", [date_column])


def replace_partitioned_by_date(df: DataFrame, path: str, date_column: str = "date") -> DataFrame:
    """Make ``df`` the current version of the day-partitioned table at
    ``path``; returns it read back."""
    return Snapshots(df.sparkSession, path, "parquet", [date_column]).replace(df.repartition(date_column))


def write_geojson_lines(features: DataFrame, path: str, column: str = "feature") -> None:
    """Line-delimited GeoJSON: one Feature text per line, many files."""
    write_new(features.select(column), path, "text")


def feature_collections(features: DataFrame, shards: int, column: str = "feature") -> DataFrame:
    """Fold Feature texts into up to ``shards`` FeatureCollection documents, so
    no single record holds the whole table."""
    shard = F.pmod(F.xxhash64(column), F.lit(shards))
    grouped = features.groupBy(shard.alias("_shard")).agg(F.collect_list(column).alias("_f"))
    doc = F.concat(F.lit('{"type":"FeatureCollection","features":['), F.array_join("_f", ","), F.lit("]}"))
    return grouped.select(doc.alias("collection"))


def write_feature_collections(features: DataFrame, path: str, shards: int, column: str = "feature") -> None:
    """Write the documents of ``feature_collections``, each to a file of its own."""
    docs = feature_collections(features, shards, column)
    write_new(docs.repartitionByRange(shards, "collection"), path, "text", maxRecordsPerFile=1)


def append_batch(df: DataFrame, path: str) -> None:
    """Append one fetched batch to a staging folder.  Appends are not
    idempotent: a batch appended twice is there twice, so restartable jobs
    use stage-once outputs or snapshots instead."""
    df.write.mode("append").parquet(path)
