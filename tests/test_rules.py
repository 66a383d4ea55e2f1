"""Hand-built cases for the rules that decide the numbers."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from geopanel.config import PanelParams
from geopanel.operators.relational import ordered_pairs
from geopanel.plans import blocks, network, panel, permits
from geopanel.plans.geocode import geocode_segments, single_segment_permits
from geopanel.plans.permits import parse_parking_segments, prepare_permits

SQUARE = [[[[0.0, 0.0], [100.0, 0.0], [100.0, 100.0], [0.0, 100.0], [0.0, 0.0]]]]


def staged(spark, rows):
    cols = "eventid string, eventtype string, startdatetime string, enddatetime string, enteredon string, " \
           "eventagency string, parkingheld string, borough string, category string, subcategoryname string"
    full = [(r[0], None, r[1], r[2], None, None, r[3], "Manhattan", None, None) for r in rows]
    return spark.createDataFrame(full, cols)


def test_segment_grammar(spark):
    text = ("A between GRAND ST and B, A between Grand St and B,, C between D and E,"
            "\tX  between Y and Z ,")
    df = prepare_permits(staged(spark, [("1", "2023-08-02T00:00:00.000", "2023-08-02T01:00:00.000", text)]))
    assert df.first()["segments"] == ["A between GRAND ST and B", "A between Grand St and B", "",
                                      "C between D and E", "X between Y and Z", ""]
    got = {r["seg_no"]: (r["main_street"], r["from_street"], r["to_street"], r["ok"])
           for r in parse_parking_segments(df).collect()}
    assert got[0] == ("A", "GRAND ST", "B", True)
    assert got[1] == (None, None, None, False)   # 'Grand' contains 'and'
    assert got[2] == (None, None, None, False)   # empty item
    assert got[3] == ("C", "D", "E", True)
    assert got[4] == ("X", "Y", "Z", True)
    assert got[5][3] is False


def test_min_segments_and_null_text(spark):
    df = prepare_permits(staged(spark, [("1", "2023-08-02T00:00:00.000", "2023-08-02T01:00:00.000", "A between B and C"),
                                        ("2", "2023-08-02T00:00:00.000", "2023-08-02T01:00:00.000", None)]))
    assert parse_parking_segments(df).count() == 0
    assert parse_parking_segments(df, min_segments=1).count() == 1


def test_permit_days_and_window(spark):
    rows = [("1", "2024-01-05T22:00:00.000", "2024-01-06T00:00:00.000", "x"),
            ("2", "2024-01-07T00:00:00.000", "2024-01-05T00:00:00.000", "x")]
    days = permits.permit_days(prepare_permits(staged(spark, rows))).collect()
    assert sorted((r["eventid"], r["date"]) for r in days) == [("1", dt.date(2024, 1, 5)), ("1", dt.date(2024, 1, 6))]
    page = json.dumps([{"eventid": "9", "startdatetime": "2023-07-31T23:00:00.000", "enddatetime": "2023-08-02T01:00:00.000"},
                       {"eventid": "10", "startdatetime": "2023-08-01T00:00:00.000", "enddatetime": "2023-10-31T23:00:00.000"}])
    pages = spark.createDataFrame([(0, 1000, dt.datetime(2023, 11, 1), page), (0, 1000, dt.datetime(2023, 11, 2), page)],
                                  "page_offset long, page_limit int, fetched_at timestamp_ntz, body string")
    assert [r["eventid"] for r in permits.stage_permits_window(pages).collect()] == ["10"]
    excluded = permits.permit_window_exclusions(pages).collect()
    assert [(r["eventid"], r["reason"]) for r in excluded] == [("9", "starts_before")]


def test_intersection_rules(spark):
    df = spark.createDataFrame([(1, ["A", "B", "CITY BNDY"], 0.0, 0.0), (2, ["A"], 0.0, 0.0),
                                (3, ["A", "A"], 0.0, 0.0), (4, ["A", "A", "B"], 1.0, 1.0)],
                               "nodeid long, streets array<string>, x double, y double")
    kept = sorted(r["nodeid"] for r in network.street_intersections(df).collect())
    assert kept == [3, 4]
    reasons = {r["nodeid"]: (r["reason"], r["excluded_name"]) for r in network.intersection_exclusions(df).collect()}
    assert reasons == {1: ("excluded_name", "CITY BNDY"), 2: ("single_name", None)}
    pairs = network.gazetteer(network.street_intersections(df)).where("nodeid = 4").collect()
    assert len(pairs) == 6
    assert sorted((r["street_a"], r["street_b"]) for r in pairs).count(("A", "A")) == 2


def test_first_match_lookup(spark):
    gaz = spark.createDataFrame([("MAIN", "ONE", 9, 90.0, 0.0), ("MAIN", "ONE", 3, 30.0, 0.0),
                                 ("MAIN", "TWO", 5, 50.0, 10.0)],
                                "street_a string, street_b string, nodeid long, x double, y double")
    parsed = spark.createDataFrame([("e", 0, "MAIN between ONE and TWO", "MAIN", "ONE", "TWO", True),
                                    ("e", 1, "MAIN between ONE and main", "MAIN", "ONE", "main", True)],
                                   "eventid string, seg_no int, segment string, main_street string, "
                                   "from_street string, to_street string, ok boolean")
    got = {r["seg_no"]: r for r in geocode_segments(parsed, network.pair_lookup(gaz)).collect()}
    assert (got[0]["from_nodeid"], got[0]["x"], got[0]["y"]) == (3, 40.0, 5.0)
    assert got[1]["x"] is None and got[1]["to_nodeid"] is None


def test_single_segment_permits(spark):
    gaz = spark.createDataFrame([("MAIN", "ONE", 3, 30.0, 0.0), ("MAIN", "TWO", 5, 50.0, 10.0)],
                                "street_a string, street_b string, nodeid long, x double, y double")
    rows = [("1", "2023-08-02T00:00:00.000", "2023-08-03T01:00:00.000", "MAIN between ONE and TWO")]
    got = single_segment_permits(prepare_permits(staged(spark, rows)), network.pair_lookup(gaz)).first()
    assert (got["located"], got["days"]) == (True, 2)


def test_first_district_in_file_order(spark):
    tb = spark.createDataFrame([(0, 1, 1, None), (1, 1, 1, 105), (2, 1, 1, 107), (3, 1, 2, None)],
                               "feature_no long, boro int, block int, boro_cd int")
    got = [(r["block"], r["boro_cd"], r["n_features"]) for r in blocks.block_districts(tb).collect()]
    assert got == [(1, 105, 3)]


def test_panel_counts_pairs_and_zeros(spark):
    params = PanelParams(start=dt.date(2023, 8, 1), end=dt.date(2023, 8, 3))
    square2 = [[[[10.0, 10.0], [90.0, 10.0], [90.0, 90.0], [10.0, 90.0], [10.0, 10.0]]]]
    features = spark.createDataFrame([(0, 1, 1, SQUARE), (1, 1, 1, square2), (2, 1, 2, SQUARE)],
                                     "feature_no long, boro int, block int, parts array<array<array<array<double>>>>")
    districts = spark.createDataFrame([(1, 1, 101), (1, 2, 102), (1, 3, 103)], "boro int, block int, boro_cd int")
    cases = spark.createDataFrame([("c1", dt.date(2023, 8, 1), 150.0, 50.0), ("c2", dt.date(2023, 8, 9), 50.0, 50.0)],
                                  "unique_key string, date date, x double, y double")
    locs = spark.createDataFrame([("p", 0, dt.date(2023, 8, 2), 50.0, 150.0), ("p", 1, dt.date(2023, 8, 2), 60.0, 150.0)],
                                 "eventid string, seg_no int, date date, x double, y double")
    out = {(r["block"], r["date"].day): (r["permits"], r["cases_311"])
           for r in panel.activity_panel(cases, locs, features, districts, params).collect()}
    assert len(out) == 9                              # three blocks times three days
    assert out[(1, 1)] == (0, 2)                      # one case near two features of one block
    assert out[(1, 2)] == (4, 0)                      # two segments near two features
    assert out[(2, 2)] == (2, 0)
    assert out[(3, 1)] == (0, 0) and out[(3, 3)] == (0, 0)


def test_ordered_pairs_expression(spark):
    df = spark.createDataFrame([(["A", "A", "B"],), (["A"],), ([],)], "s array<string>")
    got = [len(r[0] or []) for r in df.select(ordered_pairs(F.col("s"))).collect()]
    assert got == [6, 0, 0]


def test_coordinates_with_a_type_suffix_are_not_numbers(spark):
    from geopanel.plans.cases import _coordinates

    df = spark.createDataFrame([("980000", "1.5e5"), ("980000d", "2F "), ("x", None)],
                               "x_coordinate_state_plane string, y_coordinate_state_plane string")
    assert [(r.x, r.y) for r in _coordinates(df).collect()] == [(980000.0, 150000.0), (None, None), (None, None)]
