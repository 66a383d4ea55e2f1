"""Counts for any zone, nearest polygons, map files and unusable feed records."""

from __future__ import annotations

import datetime as dt
import json
import os
from dataclasses import replace

import pytest

from geopanel.config import DEFAULT
from geopanel.operators.spatial import nearest_join
from geopanel.plans.permits import permit_feed_rejects
from geopanel.plans.zones import add_zone_counts, zone_grid
from geopanel.sources.geojson import import_features

DAY = dt.date(2023, 8, 1)
PARTS = "array<array<array<array<double>>>>"


def square(x, y, size=100.0):
    return [[[[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]]]


def test_columns_added_in_turn_all_remain(spark):
    zones = spark.createDataFrame([("a", 1, square(0.0, 0.0)), ("a", 1, square(50.0, 0.0)), ("b", 1, square(5000.0, 0.0)),
                                   (None, 1, square(0.0, 0.0))], f"area string, part int, parts {PARTS}")
    params, keys = replace(DEFAULT, end=DAY + dt.timedelta(days=1)), ["area", "part"]
    points = spark.createDataFrame([(DAY, 60.0, 50.0)] * 3 + [(DAY, 5350.0, 50.0)], "date date, x double, y double")
    grid = zone_grid(zones, keys, params)
    for name, some in (("one", points), ("two", points.limit(0)), ("three", points.where("x > 100")), ("four", points)):
        grid = add_zone_counts(grid, {name: some}, zones, keys, params)
    got = {(r["area"], r["date"].day): tuple(r)[3:] for r in grid.collect()}
    assert got == {("a", 1): (6, 0, 0, 6), ("a", 2): (0, 0, 0, 0), ("b", 1): (0, 0, 0, 0), ("b", 2): (0, 0, 0, 0)}
    with pytest.raises(ValueError, match="one"):
        add_zone_counts(grid, {"one": points}, zones, keys, params)


def test_nearest_polygon_of_every_point(spark):
    """Near-equal distances go to the smallest number; points near none stay, also without coordinates."""
    shapes = spark.createDataFrame([(7, square(0.0, 0.0)), (3, square(200.0 - 5e-7, 0.0)), (9, square(150.0, 900.0))],
                                   f"no int, parts {PARTS}")
    points = spark.createDataFrame([(1, 150.0, 50.0), (2, 140.0, 50.0), (3, 150.0, 850.0), (4, 9e6, 0.0), (5, None, 1.0), (6, 150.0, 50.0)],
                                   "id int, x double, y double")
    got = {r["id"]: (r["no"], r["distance"]) for r in nearest_join(points, shapes, 200.0, "no").collect()}
    assert {k: v[0] for k, v in got.items()} == {1: 3, 2: 7, 3: 9, 4: None, 5: None, 6: 3}
    assert got[2][1] == pytest.approx(40) and got[4][1] is None


@pytest.mark.parametrize("ends", [["geojson"] * 3, ["geojsonl"] * 3, ["geojsonl", "geojson", "geojsonl"], ["geojsonl"]])
def test_positions_run_through_all_files(spark, scratch, ends):
    features = [{"type": "Feature", "properties": {"n": k, "text": "x" * (k % 50)}, "geometry": None} for k in range(900)]
    size = -(-len(features) // len(ends))
    for i, end in enumerate(ends):
        part = features[i * size:(i + 1) * size]
        with open(os.path.join(scratch, f"{i}.{end}"), "w") as f:
            if end == "geojson":
                json.dump({"type": "FeatureCollection", "features": part}, f, indent=1)
            else:
                f.writelines(json.dumps(feature) + "\n" for feature in part)
    small = {"spark.sql.files.maxPartitionBytes": "9000", "spark.sql.files.openCostInBytes": "100"}
    before = {k: spark.conf.get(k) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        got = {r["position"]: int(r["properties"]["n"]) for r in import_features(spark, scratch).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == {k: k for k in range(900)}


def test_unusable_pages_and_records(spark):
    """Made-up pages with one fault each."""
    good = {"eventid": "1", "startdatetime": "2023-08-01T07:00:00.000", "enddatetime": "2023-08-01T09:00:00.000", "parkingheld": "A"}
    records = [good, 5, {**good, "eventid": " "}, {**good, "enddatetime": "2023-02-30T07:00:00.000"}, {**good, "startdatetime": "2023-08-01"},
               {**good, "enddatetime": "2023-07-31T07:00:00.000"}, {**good, "parkingheld": None}, {"parkingheld": "A"}, None,
               {**good, "enddatetime": "2023-08-01T05:00:00.000"}]
    body = json.dumps(records)
    bodies = [body, body[:-30], "[]", "", json.dumps(good), "[] []", "[1]]", json.dumps([good])]
    pages = spark.createDataFrame([(k, 9, dt.datetime(2023, 8, 1), b) for k, b in enumerate(bodies)],
                                  "page_offset long, page_limit int, fetched_at timestamp_ntz, body string")
    got = {(r["page_offset"], r["position"]): (r["eventid"], r["reason"]) for r in permit_feed_rejects(pages).collect()}
    assert got == {(k, None): (None, "unreadable_page") for k in (1, 3, 4, 5, 6)} | {
        (0, 1): (None, "not_a_record"), (0, 2): (None, "no_eventid"), (0, 3): ("1", "bad_time"), (0, 4): ("1", "bad_time"),
        (0, 5): ("1", "ends_early"), (0, 6): ("1", "no_parking"), (0, 7): (None, "no_eventid"), (0, 8): (None, "not_a_record")}
