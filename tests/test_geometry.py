"""Point-to-polygon distance and buffer tests on hand-built shapes, and a
check of the distance against the JTS geometry library on random points."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from geopanel.functions import geometry as G
from geopanel.operators.spatial import buffer_join, distance_join, nearest_distance

SQUARE = [[[[0.0, 0.0], [100.0, 0.0], [100.0, 100.0], [0.0, 100.0], [0.0, 0.0]]]]
# A 1000 x 1000 square with a 600 x 600 hole in the middle.
HOLED = [[[[0.0, 0.0], [1000.0, 0.0], [1000.0, 1000.0], [0.0, 1000.0], [0.0, 0.0]],
          [[200.0, 200.0], [200.0, 800.0], [800.0, 800.0], [800.0, 200.0], [200.0, 200.0]]]]
# Two parts at negative coordinates.
TWO_PARTS = [[[[-1000.0, -1000.0], [-900.0, -1000.0], [-900.0, -900.0], [-1000.0, -900.0], [-1000.0, -1000.0]]],
             [[[-700.0, -1000.0], [-600.0, -1000.0], [-600.0, -900.0], [-700.0, -900.0], [-700.0, -1000.0]]]]


def polygons(spark, shapes):
    return spark.createDataFrame([(i, p) for i, p in enumerate(shapes)],
                                 "feature_no long, parts array<array<array<array<double>>>>")


def points(spark, xy):
    return spark.createDataFrame([(f"p{i}", float(x), float(y)) for i, (x, y) in enumerate(xy)],
                                 "pid string, x double, y double")


def pairs(df):
    return sorted((r["pid"], r["feature_no"]) for r in df.collect())


def test_square_edges(spark):
    pts = points(spark, [(50, 50), (300, 50), (301, 50), (220, 260)])
    got = {(r["pid"]): r["distance"] for r in distance_join(pts, polygons(spark, [SQUARE]), 200).collect()}
    assert got["p0"] == 0.0
    assert got["p1"] == pytest.approx(200.0)
    assert "p2" not in got
    # (220, 260) is exactly 200 feet from the corner (100, 100).
    assert got["p3"] == pytest.approx(200.0)


def test_buffer_semantics(spark):
    pts = points(spark, [(50, 50), (300, 50), (301, 50), (220, 260)])
    got = pairs(buffer_join(pts, polygons(spark, [SQUARE]), 200))
    # The 64-gon has a vertex due east, so (300, 50) touches the square;
    # (220, 260) lies in the gap between the buffer and the circle.
    assert got == [("p0", 0), ("p1", 0)]


def test_hole_and_parts(spark):
    pts = points(spark, [(500, 500), (250, 500), (-800, -950), (-1200, -950)])
    got = {r["pid"]: (r["feature_no"], r["distance"])
           for r in distance_join(pts, polygons(spark, [HOLED, TWO_PARTS]), 200).collect()}
    assert "p0" not in got                      # in the hole, 300 from its rim
    assert got["p1"] == (0, pytest.approx(50.0))  # in the hole, 50 from its rim
    assert got["p2"] == (1, pytest.approx(100.0))  # between the two parts: one pair
    assert got["p3"] == (1, pytest.approx(200.0))


@pytest.mark.parametrize("cell", [137.0, 400.0, 1000.0])
def test_cell_size_does_not_change_pairs(spark, cell):
    rnd = random.Random(7)
    xy = [(rnd.uniform(-1300, 1300), rnd.uniform(-1300, 1300)) for _ in range(400)]
    pts = points(spark, xy)
    polys = polygons(spark, [SQUARE, HOLED, TWO_PARTS])
    assert pairs(distance_join(pts, polys, 200, cell)) == pairs(distance_join(pts, polys, 200, 400.0))


def test_distance_matches_jts(spark):
    """Distances to a concave polygon with a hole agree with JTS."""
    concave = [[[[0.0, 0.0], [600.0, 0.0], [600.0, 600.0], [300.0, 250.0], [0.0, 600.0], [0.0, 0.0]],
                [[100.0, 100.0], [200.0, 100.0], [200.0, 200.0], [100.0, 200.0], [100.0, 100.0]]]]
    rnd = random.Random(11)
    xy = [(rnd.uniform(-300, 900), rnd.uniform(-300, 900)) for _ in range(2000)]
    got = {r["pid"]: r["distance"] for r in distance_join(points(spark, xy), polygons(spark, [concave]), 200).collect()}
    jvm = spark.sparkContext._jvm
    wkt = jvm.org.locationtech.jts.io.WKTReader()
    rings = ["(" + ", ".join(f"{x} {y}" for x, y in ring) + ")" for ring in concave[0]]
    poly = wkt.read("POLYGON (" + ", ".join(rings) + ")")
    for i, (x, y) in enumerate(xy):
        d = poly.distance(wkt.read(f"POINT ({x} {y})"))
        if d <= 199.999:
            assert got[f"p{i}"] == pytest.approx(d, abs=1e-6)
        elif d > 200.001:
            assert f"p{i}" not in got


def test_parse_and_validate(spark):
    texts = [json.dumps({"type": "Polygon", "coordinates": SQUARE[0]}),
             json.dumps({"type": "MultiPolygon", "coordinates": TWO_PARTS}),
             json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [0, 0]]]}),
             json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1]]]}),
             json.dumps({"type": "Point", "coordinates": [0, 0]}),
             "not json", None]
    df = spark.createDataFrame([(t,) for t in texts], "g string")
    out = df.select(G.parse_polygon_json(F.col("g")).alias("p")).select(
        G.polygon_is_valid("p").alias("ok"), G.vertex_count("p").alias("n"), G.polygon_area("p").alias("a"))
    rows = out.collect()
    assert [r["ok"] for r in rows] == [True, True, False, False, False, False, False]
    assert rows[0]["n"] == 5 and rows[1]["n"] == 10
    assert rows[0]["a"] == pytest.approx(10000.0) and rows[1]["a"] == pytest.approx(20000.0)


def test_holed_area(spark):
    df = polygons(spark, [HOLED])
    assert df.select(G.polygon_area("parts")).first()[0] == pytest.approx(1e6 - 360000.0)


def test_nearest_distance(spark):
    pts = points(spark, [(50, 50), (1100, 50), (5000, 50)])
    got = {r["pid"]: r["nearest_distance"]
           for r in nearest_distance(pts, polygons(spark, [SQUARE]), "pid", 400).collect()}
    assert got["p0"] == 0.0
    assert got["p1"] == pytest.approx(1000.0)
    assert got["p2"] == pytest.approx(4900.0)


def test_nearest_distance_at_any_range(spark):
    """Against every polygon in turn, for repeated, near, far and very far points."""
    rng = np.random.default_rng(4)
    corners = rng.integers(-20000, 20000, (60, 2)).astype(float).tolist()
    squares = [[[[[a, b], [a + 90, b], [a + 90, b + 60], [a, b + 60], [a, b]]]] for a, b in corners]
    places = [*rng.uniform(-30000, 30000, (80, 2)).tolist(), [1e11, 0.0], [0.0, -3e8], [5.0, 5.0], [5.0, 5.0]]
    got = {r["pid"]: r["nearest_distance"]
           for r in nearest_distance(points(spark, places), polygons(spark, squares), "pid", 400).collect()}
    for k, (x, y) in enumerate(places):
        want = min(np.hypot(max(a - x, x - a - 90, 0), max(b - y, y - b - 60, 0)) for a, b in corners)
        assert got[f"p{k}"] == pytest.approx(want, rel=1e-9)


def test_nearest_distance_without_polygons(spark):
    got = nearest_distance(points(spark, [(1, 1)]), polygons(spark, [SQUARE]).where("false"), "pid", 400).collect()
    assert [tuple(r) for r in got] == [("p0", None)]
