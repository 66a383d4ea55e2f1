"""End-to-end jobs that write their results.

``activity_panel_job`` is the production entry point: it stages both feeds,
builds the gazetteer, computes the panel and replaces the output table.
Each stage is written once to shared storage and reused while its complete
copy exists (see ``geopanel.sources.storage``), so a rerun after a stop
picks up where the last complete stage left off, and ``refresh=True``
rebuilds everything.

Stages live under a work folder, by default one named after the input folder
and the parameters.  Each notes the input files and parameters it was made
from, so changed ones never reuse a stale stage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.config import DEFAULT, PanelParams
from geopanel.plans import blocks, cases, geocode, network, panel, permits
from geopanel.session import shared_dir
from geopanel.sources import sinks
from geopanel.sources.storage import inputs_key, materialize, write_new
from geopanel.plans.panel import ACTIVITY_PANEL_SQL
from geopanel.tables import INPUT_TABLES, read_table, table_path

# Raised whenever a change of the library alters what a stage holds, so that
# stages made before it are built anew.
RULES = 2

PANEL_SCHEMA = "boro int, block int, date date, boro_cd int, permits bigint, cases_311 bigint"


def work_folder(spark: SparkSession, folder: str, params: PanelParams = DEFAULT, name: str = "panel") -> str:
    """A folder under the shared storage keyed by inputs and parameters."""
    key = hashlib.sha1(f"{folder}|{params!r}".encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/geopanel/{name}-{key}"


def _stage(spark: SparkSession, folder: str, tables: tuple[str, ...], build: Callable[[], DataFrame], path: str,
           params: PanelParams, refresh: bool) -> DataFrame:
    """The complete output at ``path`` made from these tables and parameters; built if there is none."""
    source = inputs_key(spark, [table_path(folder, name) for name in tables], params, RULES)
    return materialize(spark, build, path, refresh, source=source)


def cached_gazetteer(spark: SparkSession, folder: str, work: str | None = None, params: PanelParams = DEFAULT,
                     refresh: bool = False) -> DataFrame:
    """The street-pair gazetteer, built from the network tables once and
    reused from ``{work}/gazetteer`` while its complete copy exists."""
    def build():
        streets = network.node_streets(read_table(spark, folder, "street_nodes"),
                                       read_table(spark, folder, "node_street_names"),
                                       read_table(spark, folder, "street_altnames"))
        return network.gazetteer(network.street_intersections(streets, params))
    work = work or work_folder(spark, folder, params)
    return _stage(spark, folder, ("street_nodes", "node_street_names", "street_altnames"), build,
                  f"{work}/gazetteer", params, refresh)


def staged_cases(spark: SparkSession, folder: str, work: str | None = None, params: PanelParams = DEFAULT,
                 refresh: bool = False) -> DataFrame:
    """The window's complaints as a text table, written once to ``{work}/staged_cases``."""
    work = work or work_folder(spark, folder, params)
    return _stage(spark, folder, ("service_requests",),
                  lambda: cases.stage_cases_window(read_table(spark, folder, "service_requests"), params),
                  f"{work}/staged_cases", params, refresh)


def staged_permits(spark: SparkSession, folder: str, work: str | None = None, params: PanelParams = DEFAULT,
                   refresh: bool = False) -> DataFrame:
    """The window's permits as a text table, written once to ``{work}/staged_permits``."""
    work = work or work_folder(spark, folder, params)
    return _stage(spark, folder, ("permit_pages",),
                  lambda: permits.stage_permits_window(read_table(spark, folder, "permit_pages"), params),
                  f"{work}/staged_permits", params, refresh)


def panel_from_stages(spark: SparkSession, folder: str, staged_cases: DataFrame, staged_permits: DataFrame,
                      gaz: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    """The activity panel from staged feeds, a gazetteer and the blocks."""
    prepared = permits.prepare_permits(staged_permits)
    parsed = permits.parse_parking_segments(prepared, params.min_segments)
    located = geocode.geocode_segments(parsed, network.pair_lookup(gaz))
    locations = geocode.permit_day_locations(located, permits.permit_days(prepared))
    tax_blocks = read_table(spark, folder, "tax_blocks")
    features = blocks.valid_features(blocks.parse_tax_blocks(tax_blocks))
    return panel.activity_panel(cases.prepare_cases(staged_cases), locations, features,
                                blocks.block_districts(tax_blocks), params)


def activity_panel_job(spark: SparkSession, folder: str, work: str | None = None,
                       params: PanelParams = DEFAULT, refresh: bool = False,
                       output_table: str = "points_by_block") -> DataFrame:
    """Stage, build, compute and make the panel the current version of
    ``{work}/{output_table}``; returns the written table.

    With unchanged inputs and parameters and no ``refresh`` the output table
    stays as it is.
    """
    work = work or work_folder(spark, folder, params)

    def build():
        stages = [stage(spark, folder, work, params, refresh) for stage in (staged_cases, staged_permits, cached_gazetteer)]
        return panel_from_stages(spark, folder, *stages, params)
    return _stage(spark, folder, INPUT_TABLES, build, f"{work}/{output_table}", params, refresh)


def export_panel_csv(spark: SparkSession, panel_df: DataFrame, path: str) -> DataFrame:
    """Make the panel the current version of the CSV table at ``path`` (with a
    header) and read it back typed."""
    return sinks.replace_csv(spark, panel_df, path, PANEL_SCHEMA)


def write_panel_by_date(spark: SparkSession, panel_df: DataFrame, path: str) -> DataFrame:
    """Make the panel the current version of the date-partitioned table at
    ``path`` and read it back."""
    back = sinks.replace_partitioned_by_date(panel_df, path)
    return back.select("boro", "block", "date", "boro_cd", "permits", "cases_311")


def write_geocode_outputs(located: DataFrame, rejects: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Write located segments and their rejects side by side under ``path``.

    With ``strict`` the job fails, after writing, when any segment was
    rejected.  Returns the written rejects.
    """
    write_new(located, f"{path}/located")
    write_new(rejects, f"{path}/rejects")
    written = located.sparkSession.read.parquet(f"{path}/rejects")
    if strict and (n := written.count()):
        raise ValueError(f"{n} parking segments could not be located; see {path}/rejects")
    return written


def quarantine(df: DataFrame, path: str) -> DataFrame:
    """Write rows set aside by validation to their own new table and read it back."""
    write_new(df, path)
    return df.sparkSession.read.parquet(path)


def export_geojson_lines(features: DataFrame, path: str) -> DataFrame:
    """Write Feature texts one per line and read the folder back."""
    sinks.write_geojson_lines(features, path)
    return features.sparkSession.read.text(path).select(F.col("value").alias("feature"))


# DuckDB SQL stating the results of the jobs above; written and re-read
# outputs must equal the panel computed directly.

ACTIVITY_PANEL_JOB_SQL = ACTIVITY_PANEL_SQL
PANEL_CSV_EXPORT_SQL = ACTIVITY_PANEL_SQL
PANEL_PARTITIONED_WRITE_SQL = ACTIVITY_PANEL_SQL
