"""Incremental maintenance of the staged complaints and the panel.

Complaint rows arrive in batches, in any order of ``fetched_at``.  Two tables are
kept as numbered snapshots (see ``geopanel.sources.storage``):

* the complaints: each batch adds one part, the versions of requests that it
  brought, with the day and place where each counts;
* the panel, whose complaint counts change only where a batch adds a
  request or replaces its version.

A batch changes the panel by a delta: the pairs of the new current versions
of the batch's requests minus the pairs of their previous versions, counted
per block and day.  Only requests that count on another day or at another place
than before go through the spatial join.  A small batch is sent to the known
versions to find those it replaces; a large one meets them in one shuffle of a
few short columns.  Merging rows again changes nothing, so every row given is
merged, however late it arrives.  Each panel names the complaint parts that it
counts, so one left behind by a stopped run is never taken for one of them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.config import DEFAULT, PanelParams
from geopanel.operators.relational import latest_per_key
from geopanel.plans import blocks, cases, geocode, panel, permits
from geopanel.plans.cases import LATEST_CASES_CTE
from geopanel.plans.panel import ACTIVITY_PANEL_SQL
from geopanel.sources.storage import Snapshots

STATE = "_complaint_parts"

# What is kept of a request's version to count it and to tell which is newer.
PLACE_COLUMNS = ("date", "x", "y")
VERSION_COLUMNS = ("unique_key", "fetched_at", *PLACE_COLUMNS)


def batch_bounds(requests: DataFrame, batches: int) -> list:
    """Upper ``fetched_at`` bounds splitting the rows into about ``batches``
    consecutive batches; only the bounds reach the driver."""
    micros = F.unix_micros(F.col("fetched_at").cast("timestamp"))
    qs = [i / batches for i in range(1, batches)]
    cuts = requests.select(micros.alias("m")).approxQuantile("m", qs, 0.001) if qs else []
    top = requests.agg(F.max(micros)).first()[0]
    bounds = sorted(set(int(c) for c in cuts) | ({int(top)} if top is not None else set()))
    return bounds


def _between(df: DataFrame, low, high) -> DataFrame:
    micros = F.unix_micros(F.col("fetched_at").cast("timestamp"))
    cond = micros <= F.lit(high)
    if low is not None:
        cond = cond & (micros > F.lit(low))
    return df.where(cond)


def merge_batch(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The current row per request after a batch: its latest fetched version."""
    rows = batch if current is None else current.unionByName(batch)
    return latest_per_key(rows, "unique_key", "fetched_at", batch.columns)


def upsert_staged_cases(spark: SparkSession, requests: DataFrame, path: str, batches: int = 4) -> DataFrame:
    """Merge the complaint rows into the staged table at ``path`` batch by
    batch (in ``fetched_at`` order) and return the final table."""
    snaps = Snapshots(spark, path)
    cols = requests.columns
    low = None
    for high in batch_bounds(requests, batches):
        snaps.replace(merge_batch(snaps.read(), _between(requests, low, high)))
        low = high
    final = snaps.read()
    return final.select(*cols) if final is not None else requests.where(F.lit(False))


def merge_versions(known: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The latest version of each request in ``batch`` that is newer than the
    ``known`` ones; both have the columns of ``cases.counted_places``.

    ``replaced`` is the day and place of the version that it took the place of
    (null for a new request), and ``changed`` tells whether it counts elsewhere.
    The aggregates are of fixed width, so Spark hashes the rows and sorts none.
    """
    rows = batch.select(*VERSION_COLUMNS, F.col("fetched_at").alias("new_at"))
    if known is not None:
        former = known.select(*VERSION_COLUMNS).join(batch.select("unique_key"), "unique_key", "left_semi")
        rows = rows.unionByName(former.withColumn("old_at", F.col("fetched_at")), allowMissingColumns=True)
    else:
        rows = rows.withColumn("old_at", F.lit(None).cast(rows.schema["fetched_at"].dataType))
    both = rows.groupBy("unique_key").agg(
        F.max("new_at").alias("fetched_at"), F.max("old_at").alias("old_at"),
        *(F.max_by(c, "new_at").alias(c) for c in PLACE_COLUMNS),
        *(F.max_by(c, "old_at").alias(f"old_{c}") for c in PLACE_COLUMNS))
    same = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in PLACE_COLUMNS]
    replaced = F.struct(*(F.col(f"old_{c}").alias(c) for c in PLACE_COLUMNS))
    return (both.where("old_at IS NULL OR fetched_at > old_at")
            .select(*VERSION_COLUMNS, (~(same[0] & same[1] & same[2])).alias("changed"),
                    F.when(F.col("old_at").isNotNull(), replaced).alias("replaced")))


def case_count_changes(merged: DataFrame, features: DataFrame, params: PanelParams) -> DataFrame:
    """``delta`` per block and day: complaint-feature pairs of the versions that
    a batch brought minus those of the versions replaced (see ``merge_versions``)."""
    changed = merged.where("changed")
    brought = changed.where("date IS NOT NULL").select(*PLACE_COLUMNS)
    replaced = changed.where("replaced.date IS NOT NULL").select("replaced.*")
    # One spatial join counts two sets of points; the replaced versions are the second.
    pairs = panel.block_day_counts(brought, replaced, features, params)
    return (pairs.select("boro", "block", "date", (F.col("cases_311") - F.col("permits")).alias("delta"))
            .where(F.col("delta") != 0))


def incremental_panel_update(spark: SparkSession, requests: DataFrame, permit_locations: DataFrame,
                             tax_blocks: DataFrame, path: str, params: PanelParams = DEFAULT,
                             batches: int = 4) -> DataFrame:
    """Keep the panel at ``path`` current as complaint batches arrive.

    The first run writes the panel with its permit counts and no complaints;
    each batch then adds its delta.  Returns the final panel.
    """
    features = blocks.valid_features(blocks.parse_tax_blocks(tax_blocks)).cache()
    versions = Snapshots(spark, f"{path}/current_cases")
    places = cases.counted_places(requests, params)
    panel_snaps = Snapshots(spark, f"{path}/panel")
    if panel_snaps.latest() is None:
        empty = cases.prepare_cases(cases.stage_cases_window(requests.where(F.lit(False)), params))
        start = panel.activity_panel(empty, permit_locations, features, blocks.block_districts(tax_blocks), params)
        panel_snaps.write(start.withColumn(STATE, F.lit("")), 0)
    low = None
    for high in batch_bounds(requests, batches):
        seq = panel_snaps.latest()
        board = panel_snaps.read(seq)
        row = board.select(STATE).first()
        counted = [int(part) for part in row[0].split()] if row else []
        part = (versions.latest() or 0) + 1
        merged = versions.write(merge_versions(versions.read_each(only=counted), _between(places, low, high)), part)
        low = high
        delta = case_count_changes(merged, features, params)
        updated = (board.drop(STATE).join(delta, ["boro", "block", "date"], "left")
                   .withColumn("cases_311", (F.col("cases_311") + F.coalesce(F.col("delta"), F.lit(0))).cast("long"))
                   .drop("delta"))
        panel_snaps.write(updated.withColumn(STATE, F.lit(" ".join(map(str, [*counted, part])))), seq + 1)
    features.unpersist()
    return panel_snaps.read().drop(STATE).select("boro", "block", "date", "boro_cd", "permits", "cases_311")


def extend_panel(written: DataFrame, former: PanelParams, requests: DataFrame, pages: DataFrame, lookup: DataFrame,
                 features: DataFrame, districts: DataFrame, params: PanelParams) -> DataFrame:
    """The panel of the window ``params`` from the one written for ``former``,
    which starts on the same day and ends earlier.

    Earlier days keep their complaints, so only those of new days are counted.
    A permit that crossed the former end was left out as a whole; it is counted
    now on all its days and added to what the written panel has.
    """
    new_days = replace(params, start=former.end + dt.timedelta(days=1))
    complaints = cases.prepare_cases(cases.stage_cases_window(requests, new_days, cases.LOCATED_COLUMNS))
    added = permits.prepare_permits(permits.newly_inside(permits.stage_permits_window(pages, params), former))
    located = geocode.geocode_segments(permits.parse_parking_segments(added, params.min_segments), lookup)
    locations = geocode.permit_day_locations(located, permits.permit_days(added))
    delta = panel.block_day_counts(complaints, locations, features, params)
    known = written.select("boro", "block", "date", "permits", "cases_311")
    counts = known.unionByName(delta).groupBy("boro", "block", "date").agg(
        F.sum("permits").alias("permits"), F.sum("cases_311").alias("cases_311"))
    return panel.densify(blocks.zone_day_grid(districts, params), counts, ["permits", "cases_311"])


# DuckDB SQL stating the results of the jobs above: after all batches the
# merged tables equal the batch computations over the whole feed.

UPSERT_STAGED_CASES_SQL = "WITH" + LATEST_CASES_CTE + "\nSELECT * FROM latest_cases"
INCREMENTAL_PANEL_UPDATE_SQL = ACTIVITY_PANEL_SQL
EXTEND_PANEL_WINDOW_SQL = f"""
WITH extended AS ({ACTIVITY_PANEL_SQL}),
first_panel AS ({ACTIVITY_PANEL_SQL.replace("2023-10-31", "2023-08-31")})
SELECT e.*, f.permits AS former_permits FROM extended e LEFT JOIN first_panel f USING (boro, block, date)"""
