"""Named jobs over a folder of input tables.

Each public function takes ``(spark, folder)``, reads the Parquet tables it
needs from ``folder`` and returns a lazy DataFrame.  ``Study`` builds each
intermediate DataFrame once per call chain, so jobs that share a step share
one plan and Spark can reuse its exchanges.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.config import DEFAULT, PanelParams
from geopanel.operators.spatial import distance_join, nearest_distance
from geopanel.plans import analysis, blocks, cases, district_model, exposure, geocode, incremental, jobs, maps, models, neighbours, network, panel, permits, reconcile, zones
from geopanel.session import new_subdir
from geopanel.sources import sinks
from geopanel.sources.feed import apply_hook
from geopanel.sources.storage import Snapshots
from geopanel.tables import read_table


class Study:
    """The inputs and shared intermediate tables of one panel run."""

    def __init__(self, spark: SparkSession, folder: str, params: PanelParams = DEFAULT):
        self.spark, self.folder, self.params = spark, folder, params

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    # Raw inputs.
    @cached_property
    def requests(self) -> DataFrame:
        return self.table("service_requests")

    @cached_property
    def pages(self) -> DataFrame:
        return self.table("permit_pages")

    @cached_property
    def tax_blocks(self) -> DataFrame:
        return self.table("tax_blocks")

    # Complaints.
    @cached_property
    def staged_cases(self) -> DataFrame:
        return cases.stage_cases_window(self.requests, self.params)

    @cached_property
    def cases(self) -> DataFrame:
        located = cases.stage_cases_window(self.requests, self.params, cases.LOCATED_COLUMNS)
        return cases.prepare_cases(located)

    # Permits.
    @cached_property
    def staged_permits(self) -> DataFrame:
        return permits.stage_permits_window(self.pages, self.params)

    @cached_property
    def permits(self) -> DataFrame:
        return permits.prepare_permits(self.staged_permits)

    @cached_property
    def parsed_segments(self) -> DataFrame:
        return permits.parse_parking_segments(self.permits, self.params.min_segments)

    @cached_property
    def permit_days(self) -> DataFrame:
        return permits.permit_days(self.permits)

    # Street network.
    @cached_property
    def node_streets(self) -> DataFrame:
        return network.node_streets(self.table("street_nodes"), self.table("node_street_names"),
                                    self.table("street_altnames"))

    @cached_property
    def intersections(self) -> DataFrame:
        return network.street_intersections(self.node_streets, self.params)

    @cached_property
    def gazetteer(self) -> DataFrame:
        return network.gazetteer(self.intersections)

    @cached_property
    def lookup(self) -> DataFrame:
        return network.pair_lookup(self.gazetteer)

    # Geocoding.
    @cached_property
    def geocoded(self) -> DataFrame:
        return geocode.geocode_segments(self.parsed_segments, self.lookup)

    @cached_property
    def locations(self) -> DataFrame:
        return geocode.permit_day_locations(self.geocoded, self.permit_days)

    # Blocks.
    @cached_property
    def parsed_blocks(self) -> DataFrame:
        return blocks.parse_tax_blocks(self.tax_blocks)

    @cached_property
    def features(self) -> DataFrame:
        return blocks.valid_features(self.parsed_blocks)

    @cached_property
    def districts(self) -> DataFrame:
        return blocks.block_districts(self.tax_blocks)

    # Panel.
    @cached_property
    def panel(self) -> DataFrame:
        return panel.activity_panel(self.cases, self.locations, self.features, self.districts, self.params)

    @cached_property
    def case_pairs(self) -> DataFrame:
        return panel.case_block_pairs(self.cases, self.features, self.params)

    @cached_property
    def permit_pairs(self) -> DataFrame:
        return panel.permit_block_pairs(self.locations, self.features, self.params)

    @cached_property
    def near_filming(self) -> DataFrame:
        return analysis.cases_near_filming(self.cases, self.locations, self.params)


# Complaint feed.

def stage_cases_window(spark, folder):
    """The window's complaints, written once and reused while the feed is unchanged."""
    return jobs.staged_cases(spark, folder)


def prepare_cases(spark, folder):
    return Study(spark, folder).cases


def invalid_case_locations(spark, folder):
    """Quarantined complaints, written to their own table and read back."""
    bad = cases.invalid_case_locations(Study(spark, folder).staged_cases)
    return jobs.quarantine(bad, new_subdir(spark, "invalid-case-locations"))


def latest_case_versions(spark, folder):
    return cases.latest_case_versions(Study(spark, folder).requests)


def staged_feed_audit(spark, folder):
    return cases.staged_feed_audit(Study(spark, folder).requests)


def late_arrival_report(spark, folder):
    return cases.late_arrival_report(Study(spark, folder).requests)


def daily_cases_by_agency_type(spark, folder):
    return cases.daily_cases_by_agency_type(Study(spark, folder).staged_cases)


def case_resolution_hours(spark, folder):
    return cases.case_resolution_hours(Study(spark, folder).requests)


def approx_resolution_quantiles(spark, folder):
    return cases.approx_resolution_quantiles(Study(spark, folder).requests)


def top_complaint_addresses(spark, folder):
    return cases.top_complaint_addresses(Study(spark, folder).requests)


def case_page_slice(spark, folder):
    return cases.case_page_slice(Study(spark, folder).staged_cases)


# Permit feed.

def union_feed_pages(spark, folder):
    return permits.union_feed_pages(Study(spark, folder).pages)


def feed_page_walk(spark, folder):
    return permits.feed_page_walk(Study(spark, folder).pages)


def stage_permits_window(spark, folder):
    """The window's permits, written once and reused while the feed is unchanged."""
    return jobs.staged_permits(spark, folder)


def permit_feed_rejects(spark, folder):
    """Pages and records that cannot be used, written with their text to a quarantine table."""
    rejects = permits.permit_feed_rejects(Study(spark, folder).pages)
    return jobs.quarantine(rejects, new_subdir(spark, "permit-feed-rejects")).drop("rejected")


def permit_window_exclusions(spark, folder):
    return permits.permit_window_exclusions(Study(spark, folder).pages)


def prepare_permits(spark, folder):
    return Study(spark, folder).permits


def parse_parking_segments(spark, folder):
    return Study(spark, folder).parsed_segments


def permit_days(spark, folder):
    return Study(spark, folder).permit_days


def permit_days_by_category(spark, folder):
    s = Study(spark, folder)
    return permits.permit_days_by_category(s.staged_permits, s.permits)


# Street network and geocoding.

def street_aliases(spark, folder):
    return network.street_aliases(Study(spark, folder).table("street_altnames"))


def node_streets(spark, folder):
    return Study(spark, folder).node_streets


def street_intersections(spark, folder):
    return Study(spark, folder).intersections


def intersection_exclusions(spark, folder):
    s = Study(spark, folder)
    return network.intersection_exclusions(s.node_streets, s.params)


def gazetteer_build(spark, folder):
    """The street-pair gazetteer, written once and reused while the network is unchanged."""
    return jobs.cached_gazetteer(spark, folder)


def ambiguous_street_pairs(spark, folder):
    return network.ambiguous_street_pairs(Study(spark, folder).gazetteer)


def intersections_geojson(spark, folder):
    """Intersections as line-delimited GeoJSON, written and read back."""
    features = network.intersections_geojson(Study(spark, folder).intersections)
    return jobs.export_geojson_lines(features, new_subdir(spark, "intersections-geojson"))


def geocode_segments(spark, folder):
    return Study(spark, folder).geocoded


def geocode_rejects(spark, folder):
    """Segments that could not be located, written beside the located ones."""
    s = Study(spark, folder)
    rejects = geocode.geocode_rejects(s.parsed_segments, s.lookup)
    return jobs.write_geocode_outputs(s.geocoded, rejects, new_subdir(spark, "geocode"))


def permit_day_locations(spark, folder):
    return Study(spark, folder).locations


def geocode_coverage_by_borough(spark, folder):
    s = Study(spark, folder)
    return geocode.geocode_coverage_by_borough(s.permits, s.parsed_segments, s.geocoded, s.params)


def single_segment_permits(spark, folder):
    s = Study(spark, folder)
    return geocode.single_segment_permits(s.permits, s.lookup)


def wrong_borough_geocodes(spark, folder):
    s = Study(spark, folder)
    pts = s.geocoded.where(F.col("x").isNotNull()).select("eventid", "seg_no", "x", "y")
    near = distance_join(pts, s.features.select("feature_no", "boro", "block", "parts"),
                         s.params.radius, s.params.cell_size)
    return geocode.wrong_borough_geocodes(s.geocoded, s.permits, near)


def geocode_in_borough(spark, folder):
    s = Study(spark, folder)
    return geocode.geocode_in_borough(s.parsed_segments, s.permits, s.gazetteer, s.features, s.params)


# Blocks and the panel.

def parse_tax_blocks(spark, folder):
    return Study(spark, folder).parsed_blocks


def block_districts(spark, folder):
    return Study(spark, folder).districts


def mend_block_districts(spark, folder):
    s = Study(spark, folder)
    return neighbours.mend_block_districts(s.tax_blocks, s.parsed_blocks, s.params)


def zone_day_grid(spark, folder):
    s = Study(spark, folder)
    return blocks.zone_day_grid(s.districts, s.params)


def case_block_pairs(spark, folder):
    return Study(spark, folder).case_pairs


def case_home_block(spark, folder):
    s = Study(spark, folder)
    return panel.case_home_block(s.cases, s.features, s.districts, s.params)


def permit_block_pairs(spark, folder):
    return Study(spark, folder).permit_pairs


def block_day_case_counts(spark, folder):
    s = Study(spark, folder)
    return panel.block_day_case_counts(s.cases, s.features, s.params)


def block_day_permit_counts(spark, folder):
    s = Study(spark, folder)
    return panel.block_day_permit_counts(s.locations, s.features, s.params)


def activity_panel(spark, folder):
    return Study(spark, folder).panel


def activity_panel_polygon(spark, folder):
    s = Study(spark, folder)
    return panel.activity_panel_polygon(s.cases, s.locations, s.features, s.districts, s.params)


def block_case_density(spark, folder):
    s = Study(spark, folder)
    counts = panel.block_day_case_counts(s.cases, s.features, s.params) \
        .groupBy("boro", "block").agg(F.sum("cases_311").alias("cases"))
    return blocks.block_case_density(s.parsed_blocks, s.districts, counts)


def unmatched_cases(spark, folder):
    s = Study(spark, folder)
    lost = s.cases.join(s.case_pairs.select("unique_key").distinct(), "unique_key", "left_anti")
    nearest = nearest_distance(lost, s.features.select("feature_no", "parts"), "unique_key",
                               2 * s.params.radius)
    return lost.join(nearest, "unique_key", "left").select("unique_key", "date", "x", "y", "nearest_distance")


def panel_reconciliation(spark, folder):
    s = Study(spark, folder)
    located = cases.stage_cases_window(s.requests, s.params, cases.LOCATED_COLUMNS)
    return reconcile.panel_reconciliation(located, cases.prepare_cases(located), s.parsed_segments, s.permit_days, s.locations,
                                          s.features, s.districts, s.params)


# Analyses of the panel.

def filming_vs_baseline_by_block(spark, folder):
    return analysis.filming_vs_baseline_by_block(Study(spark, folder).panel)


def filming_vs_baseline_by_district(spark, folder):
    return analysis.filming_vs_baseline_by_district(Study(spark, folder).panel)


def district_day_panel(spark, folder):
    return analysis.district_day_panel(Study(spark, folder).panel)


def borough_week_panel(spark, folder):
    return analysis.borough_week_panel(Study(spark, folder).panel)


def top_filmed_blocks(spark, folder):
    return analysis.top_filmed_blocks(Study(spark, folder).panel)


def blocks_without_activity(spark, folder):
    s = Study(spark, folder)
    return analysis.blocks_without_activity(s.panel)


def block_day_deviation(spark, folder):
    return analysis.block_day_deviation(Study(spark, folder).panel).drop("baseline")


def hot_block_days(spark, folder):
    return analysis.hot_block_days(Study(spark, folder).panel)


def cases_near_filming(spark, folder):
    return Study(spark, folder).near_filming


def permit_complaint_counts(spark, folder):
    s = Study(spark, folder)
    return analysis.permit_complaint_counts(s.cases, s.locations, s.params)


def repeat_complaints(spark, folder):
    s = Study(spark, folder)
    located = cases.stage_cases_window(s.requests, s.params, cases.LOCATED_COLUMNS)
    return analysis.repeat_complaints(cases.prepare_cases(located, ("created_date",)), s.params)


def complaint_type_filming_lift(spark, folder):
    s = Study(spark, folder)
    return analysis.complaint_type_filming_lift(s.cases, s.near_filming)


def case_hour_profile(spark, folder):
    s = Study(spark, folder)
    located = cases.stage_cases_window(s.requests, s.params, cases.LOCATED_COLUMNS)
    return analysis.case_hour_profile(cases.prepare_cases(located, ("created_date",)), s.near_filming)


def multi_permit_block_days(spark, folder):
    return analysis.multi_permit_block_days(Study(spark, folder).permit_pairs)


def approx_distinct_cases_by_district(spark, folder):
    s = Study(spark, folder)
    return analysis.approx_distinct_cases_by_district(s.case_pairs, s.districts)


def approx_panel_totals(spark, folder):
    s = Study(spark, folder)
    return analysis.approx_panel_totals(s.cases, s.locations, s.features, s.districts, s.params)


def block_distance_profile(spark, folder):
    s = Study(spark, folder)
    return exposure.block_distance_profile(s.panel, s.permit_pairs)


def permit_category_effect(spark, folder):
    s = Study(spark, folder)
    return exposure.permit_category_effect(s.panel, s.permit_pairs, s.staged_permits)


def filming_before_after(spark, folder):
    return exposure.filming_before_after(Study(spark, folder).panel)


def filming_spillover(spark, folder):
    s = Study(spark, folder)
    return neighbours.filming_spillover(s.panel, s.permit_pairs, s.features, s.districts, s.params)


# Jobs that write their results.

def district_agency_panel(spark, folder):
    """Closures and complaints by agency near each district, published as a catalog table."""
    s = Study(spark, folder)
    counts = zones.district_agency_panel(s.cases, s.locations, s.parsed_blocks, s.params)
    return sinks.write_table(counts, f"{jobs.work_folder(spark, folder)}/district_agency_panel", "table", "district_agency_panel")


def district_map_export(spark, folder):
    """Map files of the blocks' totals, replaced on every run and read back."""
    s = Study(spark, folder)
    collections = maps.district_maps(s.panel, s.features, s.districts)
    return maps.export_district_maps(spark, collections, f"{jobs.work_folder(spark, folder)}/district_maps")


def activity_panel_job(spark, folder):
    """The staged production job: stage feeds, build the gazetteer, compute
    and replace the panel table."""
    return jobs.activity_panel_job(spark, folder)


def panel_csv_export(spark, folder):
    return jobs.export_panel_csv(spark, Study(spark, folder).panel, new_subdir(spark, "panel-csv"))


def panel_partitioned_write(spark, folder):
    return jobs.write_panel_by_date(spark, Study(spark, folder).panel, new_subdir(spark, "panel-by-date"))


def upsert_staged_cases(spark, folder):
    """Complaint rows merged batch by batch in fetch order into the staged table."""
    s = Study(spark, folder)
    return incremental.upsert_staged_cases(spark, s.requests, new_subdir(spark, "staged-cases"))


def incremental_panel_update(spark, folder):
    """The panel kept current batch by batch as complaint rows arrive."""
    s = Study(spark, folder)
    return incremental.incremental_panel_update(spark, s.requests, s.locations, s.tax_blocks,
                                                new_subdir(spark, "panel-updates"), s.params)


def extend_panel_window(spark, folder, former_end=dt.date(2023, 8, 31)):
    """The panel written for a shorter window, then moved on to the whole one;
    ``former_permits`` is what the shorter panel had."""
    s = Study(spark, folder)
    first = Study(spark, folder, replace(DEFAULT, end=former_end))
    table = Snapshots(spark, new_subdir(spark, "extended-panel"))
    written = table.replace(first.panel)
    extended = table.replace(incremental.extend_panel(written, first.params, s.requests, s.pages, s.lookup, s.features,
                                                      s.districts, s.params))
    return extended.join(written.select("boro", "block", "date", F.col("permits").alias("former_permits")),
                         ["boro", "block", "date"], "left").select(*extended.columns, "former_permits")


def tidy_text_fields(pdf):
    """Example staging hook: strip surrounding white space from text fields."""
    out = pdf.copy()
    for col in out.columns:
        if out[col].dtype == object:
            out[col] = out[col].str.strip()
    return out


def ingest_transform_hook(spark, folder):
    """Permit records passed through a caller's pandas hook before staging."""
    s = Study(spark, folder)
    records = permits.page_records(permits.distinct_pages(s.pages))
    hooked = apply_hook(records, tidy_text_fields, pandas=True)
    return permits.stage_records(hooked, s.params)


# Models.

def filming_effect_poisson(spark, folder):
    return models.filming_effect_poisson(Study(spark, folder).panel)


def district_filming_effect_poisson(spark, folder):
    return district_model.district_filming_effect_poisson(Study(spark, folder).panel)


def expected_cases_forecast(spark, folder):
    return models.expected_cases_forecast(Study(spark, folder).panel)


def filming_sensitivity_ranking(spark, folder):
    return models.filming_sensitivity_ranking(Study(spark, folder).panel)


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating the result of each job that SQL can state, keyed by
    job name; tables are views named after the input tables."""
    out = {}
    from geopanel.streaming import permits as stream_permits

    for module in (cases, permits, network, geocode, blocks, panel, zones, reconcile, exposure, analysis, neighbours, maps, jobs, incremental,
                   stream_permits):
        for attr in dir(module):
            if attr.endswith("_SQL") and isinstance(getattr(module, attr), str):
                out[attr[: -len("_SQL")].lower()] = getattr(module, attr)
    return out
