"""The general polygon intersection join, buffer polygons, GeoJSON files and
reference-system labels."""

from __future__ import annotations

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from geopanel.functions import geometry as G
from geopanel.operators.spatial import buffer_join, intersects_join, with_srid
from geopanel.sources.geojson import read_feature_collections, read_feature_lines

SQUARE = [[[[0.0, 0.0], [100.0, 0.0], [100.0, 100.0], [0.0, 100.0], [0.0, 0.0]]]]
HOLED = [[[[0.0, 0.0], [1000.0, 0.0], [1000.0, 1000.0], [0.0, 1000.0], [0.0, 0.0]],
          [[200.0, 200.0], [200.0, 800.0], [800.0, 800.0], [800.0, 200.0], [200.0, 200.0]]]]


def blocks(spark):
    return spark.createDataFrame([(0, SQUARE), (1, HOLED)],
                                 "feature_no long, parts array<array<array<array<double>>>>")


def test_buffers_as_polygons_match_buffer_join(spark):
    rnd = random.Random(3)
    xy = [(rnd.uniform(-400, 1400), rnd.uniform(-400, 1400)) for _ in range(600)]
    xy += [(300.0, 50.0), (220.0, 260.0), (500.0, 500.0)]
    pts = spark.createDataFrame([(f"p{i}", x, y) for i, (x, y) in enumerate(xy)], "pid string, x double, y double")
    expected = sorted((r["pid"], r["feature_no"]) for r in buffer_join(pts, blocks(spark), 200).collect())
    buffers = pts.select("pid", G.buffer_polygon(F.col("x"), F.col("y"), 200.0).alias("other_parts"))
    got = sorted((r["pid"], r["feature_no"]) for r in intersects_join(blocks(spark), buffers, 300.0).collect())
    assert got == expected


def test_left_join_keeps_unmatched_once(spark):
    far_square = [[[[5000.0 + x, y] for x, y in ring] for ring in part] for part in SQUARE]
    left = spark.createDataFrame([(0, far_square), (1, HOLED)],
                                 "feature_no long, parts array<array<array<array<double>>>>")
    right = spark.createDataFrame([("in_hole", 500.0, 500.0), ("at_edge", 1050.0, 500.0)],
                                  "pid string, x double, y double")
    right = right.select("pid", G.buffer_polygon(F.col("x"), F.col("y"), 60.0).alias("other_parts"))
    out = intersects_join(left, right, 100.0, how="left", left_key="feature_no").collect()
    assert sorted((r["feature_no"], r["pid"] or "") for r in out) == [(0, ""), (1, "at_edge")]


def test_conflicting_reference_systems_are_refused(spark):
    pts = with_srid(spark.createDataFrame([(1.0, 2.0)], "x double, y double"), "x", 4326)
    polys = with_srid(blocks(spark), "parts", 2263)
    with pytest.raises(ValueError):
        buffer_join(pts, polys, 200)


def test_read_geojson_files(spark, scratch):
    feature = {"type": "Feature", "properties": {"BORO": 1}, "geometry": {"type": "Polygon", "coordinates": SQUARE[0]}}
    os.makedirs(os.path.join(scratch, "fc"))
    with open(os.path.join(scratch, "fc", "a.geojson"), "w") as f:
        json.dump({"type": "FeatureCollection", "features": [feature, feature]}, f, indent=2)
    with open(os.path.join(scratch, "lines.json"), "w") as f:
        f.write(json.dumps(feature) + "\n" + json.dumps(feature) + "\n")
    fc = read_feature_collections(spark, os.path.join(scratch, "fc"))
    assert sorted(r["feature_no"] for r in fc.collect()) == [0, 1]
    parsed = fc.select(G.parse_polygon_json(F.col("geometry")).alias("p")).first()["p"]
    assert parsed == SQUARE
    lines = read_feature_lines(spark, os.path.join(scratch, "lines.json")).collect()
    assert len(lines) == 2 and lines[0]["properties"]["BORO"] == "1"


def test_polygon_panel_matches_general_intersection(spark, data_root):
    """The buffer panel equals buffers built as polygons and paired by the
    general intersection join, counted and densified the same way."""
    from compare import diff_rows
    from geopanel import queries as Q
    from geopanel.plans import blocks as B
    from geopanel.plans.panel import densify

    folder = os.path.join(data_root, "sf0.001")
    s = Q.Study(spark, folder)
    pts = (s.cases.select("date", "x", "y").unionByName(s.locations.select("date", "x", "y").withColumn("_p", F.lit(1)),
                                                        allowMissingColumns=True))
    shapes = pts.select("date", F.col("_p").isNotNull().alias("is_permit"),
                        G.buffer_polygon(F.col("x"), F.col("y"), 200.0).alias("other_parts"))
    pairs = intersects_join(s.features.select("feature_no", "boro", "block", "parts"), shapes, 400.0)
    counts = pairs.groupBy("boro", "block", "date").agg(
        F.count(F.when(F.col("is_permit"), 1)).alias("permits"),
        F.count(F.when(~F.col("is_permit"), 1)).alias("cases_311"))
    want = densify(B.zone_day_grid(s.districts, s.params), counts, ["permits", "cases_311"]).collect()
    got = Q.activity_panel_polygon(spark, folder).collect()
    assert diff_rows(got, want)[:2] == (0, 0)


@pytest.mark.parametrize("far_first", [False, True])
def test_any_part_may_lie_inside_the_other_polygon(spark, far_first):
    def square(x, y, size):
        return [[[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]]

    parts = [square(9000.0, 9000.0, 10.0), square(40.0, 40.0, 10.0)]
    kind = "array<array<array<array<double>>>>"
    left = spark.createDataFrame([(1, parts if far_first else parts[::-1])], f"a int, parts {kind}")
    right = spark.createDataFrame([(2, [square(0.0, 0.0, 100.0)])], f"b int, other_parts {kind}")
    assert [(r["a"], r["b"]) for r in intersects_join(left, right, 500.0).collect()] == [(1, 2)]
    swapped = intersects_join(right, left, 500.0, "other_parts", "parts").collect()
    assert [(r["a"], r["b"]) for r in swapped] == [(1, 2)]
