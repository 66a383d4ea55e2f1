"""Reading the input tables from a folder of Parquet files.

Every input has a declared schema: the jobs rely on these names and types,
and a declared schema spares Spark a job per table to read file footers
before planning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the input tables.
INPUT_SCHEMAS = {
    "service_requests": (
        "unique_key string, created_date string, closed_date string, agency string, agency_name string, "
        "complaint_type string, descriptor string, location_type string, incident_address string, "
        "x_coordinate_state_plane string, y_coordinate_state_plane string, latitude string, longitude string, "
        "status string, resolution_description string, fetched_at timestamp_ntz"),
    "permit_pages": "page_offset bigint, page_limit int, fetched_at timestamp_ntz, body string",
    "tax_blocks": "feature_no bigint, boro int, block int, boro_cd int, geometry string",
    "street_nodes": "nodeid bigint, shape struct<x: double, y: double>",
    "node_street_names": "nodeid string, stname string",
    "street_altnames": "street string, pdir string, sname string, stype string, sdir string",
}

# The input tables the jobs read.
INPUT_TABLES = tuple(INPUT_SCHEMAS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its declared schema; Catalyst
    prunes columns and pushes filters into the scan."""
    reader = spark.read
    if name in INPUT_SCHEMAS:
        reader = reader.schema(INPUT_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
