"""Map files: one document per district, and a later export replaces the former."""

from __future__ import annotations

import datetime as dt
import json
import os

from geopanel.plans.maps import district_maps, export_district_maps
from geopanel.sources.storage import Snapshots

RING = [[0.0, 0.0], [1.5, 0.0], [1.5, 0.1], [0.0, 0.0]]


def test_a_later_export_replaces_the_former(spark, scratch):
    day = dt.date(2023, 8, 1)
    panel = spark.createDataFrame([(1, 1, day, 101, 2, 3), (1, 2, day, 101, 0, 0), (2, 1, day, 201, 0, 5)],
                                  "boro int, block int, date date, boro_cd int, permits long, cases_311 long")
    features = spark.createDataFrame([(4, 1, 1, [[RING]]), (2, 1, 1, [[RING, RING]]), (5, 2, 1, [[RING]])],
                                     "feature_no long, boro int, block int, parts array<array<array<array<double>>>>")
    districts = panel.select("boro", "block", "boro_cd")
    for kept in (districts, districts.where("boro = 1")):
        back = export_district_maps(spark, district_maps(panel, features, kept), scratch)
    assert sorted(map(tuple, back.collect())) == [(101, 1, 1, 2, 3, [[RING, RING], [RING]]), (101, 1, 2, 0, 0, None)]
    folder = Snapshots(spark, scratch).current().removeprefix("file:")
    files = [os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.startswith("part-")]
    assert len(files) == 1
    with open(files[0]) as f:
        assert [x["geometry"] is None for x in json.load(f)["features"]] == [False, True]
