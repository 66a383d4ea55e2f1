"""Sources and sinks: the paged feed reader, stage-once outputs, CSV,
date-partitioned tables and GeoJSON."""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import pathlib

import pytest
from pyspark.sql import functions as F

from geopanel.plans.jobs import write_geocode_outputs
from geopanel.plans.permits import union_feed_pages
from geopanel.sources import sinks
from geopanel.sources.extract import extract_feed
from geopanel.sources.feed import apply_hook, load_fetcher, query_params, read_feed_pages
from geopanel.sources.storage import Snapshots, inputs_key, materialize

REPLAY = "recorded_feed:replay_fetch"


@pytest.fixture(scope="module", autouse=True)
def recorded_feed(spark):
    """Let the executors read recorded feeds."""
    spark.sparkContext.addPyFile(os.path.join(os.path.dirname(os.path.abspath(__file__)), "recorded_feed.py"))


def feed_file(folder, n):
    path = os.path.join(folder, f"feed-{n}.json")
    with open(path, "w") as f:
        json.dump([{"eventid": str(i), "borough": "Queens"} for i in range(n)], f)
    return path


def record_ids(df):
    return sorted(int(r["eventid"]) for r in union_feed_pages(df).collect())


def test_page_bound_counts_skipped_pages(spark, scratch):
    pages = read_feed_pages(spark, feed_file(scratch, 25), fetcher=REPLAY, page_size=10,
                            start_offset=10, max_pages=2)
    assert record_ids(pages) == list(range(10, 20))


@pytest.mark.parametrize("n", [0, 20, 25])
def test_reads_to_the_end(spark, scratch, n):
    pages = read_feed_pages(spark, feed_file(scratch, n), fetcher=REPLAY, page_size=10, pages_per_partition=1)
    assert record_ids(pages) == list(range(n))


def test_failing_page_fails_the_job(spark, scratch):
    pages = read_feed_pages(spark, os.path.join(scratch, "missing.json"), fetcher=REPLAY, page_size=10,
                            max_pages=1, retries=1)
    with pytest.raises(Exception):
        pages.collect()


def test_extract_resumes_and_refreshes(spark, scratch):
    """Every record is staged once, though pages are retried and the feed fails midway."""
    feed, staged = os.path.join(scratch, "feed.json"), os.path.join(scratch, "staged")
    with open(feed, "w") as f:
        json.dump([{"k": str(i), "v": "1"} if i % 3 else {"k": str(i)} for i in range(95)], f)
    with open(f"{feed}.down", "w") as f:
        f.write("60")

    def extract(token="made-up", **more):
        return extract_feed(spark, feed, staged, ["k", "v"], page_size=10, pages_per_step=3, where="v > 0", retries=1,
                            headers={"X-App-Token": token}, fetcher="recorded_feed:guarded_fetch", **more)

    with pytest.raises(Exception, match="401"):
        extract("wrong")
    with pytest.raises(Exception, match="503"):
        extract()
    assert spark.read.parquet(*[str(p) for p in pathlib.Path(staged).glob("*/_version-*")]).count() == 60
    os.remove(f"{feed}.down")
    got = extract()
    assert got.columns == ["page_offset", "k", "v"]
    want = [(i // 10 * 10, str(i), "1" if i % 3 else None) for i in range(95)]
    assert sorted(map(tuple, got.collect()), key=lambda r: int(r[1])) == want
    with open(feed, "w") as f:
        json.dump([{"k": str(i), "v": "2"} for i in range(30)], f)
    assert extract().count() == 95  # complete, so nothing is asked for
    assert sorted(int(r["k"]) for r in extract(refresh=True).collect()) == list(range(30))
    assert extract(hook=lambda df: df.where("v = '3'"), refresh=True).count() == 0


def test_paging_overrides_are_refused():
    with pytest.raises(ValueError):
        query_params({"$offset": "10"})
    assert query_params({"where": "borough = 'Queens'"}) == {"$where": "borough = 'Queens'"}


def test_field_only_on_later_page(spark):
    pages = spark.createDataFrame(
        [(0, 1, dt.datetime(2023, 1, 1), json.dumps([{"eventid": "1"}])),
         (1, 1, dt.datetime(2023, 1, 1), json.dumps([{"eventid": "2", "policeprecinct_s": "19"}]))],
        "page_offset long, page_limit int, fetched_at timestamp_ntz, body string")
    got = {r["eventid"]: r["policeprecinct_s"] for r in union_feed_pages(pages).collect()}
    assert got == {"1": None, "2": "19"}


def test_hook_runs_per_batch(spark):
    df = spark.createDataFrame([(" a ",), ("b",)], "v string")
    out = apply_hook(df, lambda pdf: pdf.assign(v=pdf["v"].str.strip()), pandas=True)
    assert sorted(r["v"] for r in out.collect()) == ["a", "b"]


def test_materialize_reuses_complete_and_ignores_partial(spark, scratch):
    path = os.path.join(scratch, "stage")
    # A partial version left by a stopped run: no completion marker.
    os.makedirs(os.path.join(path, "_version-00000001-abcdef"))
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    assert materialize(spark, build, path).count() == 5
    assert materialize(spark, build, path).count() == 5
    assert len(calls) == 1
    assert materialize(spark, build, path, refresh=True).count() == 5
    assert len(calls) == 2
    assert os.path.isdir(os.path.join(path, "_version-00000001-abcdef"))


def test_snapshots_skip_partial(spark, scratch):
    snaps = Snapshots(spark, os.path.join(scratch, "t"))
    snaps.write(spark.range(2), 1)
    os.makedirs(os.path.join(scratch, "t", "_version-00000002-0123ab"))
    assert snaps.latest() == 1 and snaps.read().count() == 2
    snaps.write(spark.range(3), 2)
    assert snaps.latest() == 2 and snaps.read().count() == 3


def test_csv_replace_keeps_one_current_copy(spark, scratch):
    schema = "boro int, block int, date date, boro_cd int, permits bigint, cases_311 bigint"
    df = spark.createDataFrame([(1, 2, dt.date(2023, 8, 1), 101, 0, 3)], schema)
    path = os.path.join(scratch, "csv")
    sinks.replace_csv(spark, df, path, schema)
    back = sinks.replace_csv(spark, df, path, schema)
    assert back.collect() == df.collect()
    current = sinks.csv_table(spark, path, schema).folder(2)
    text = "".join(open(os.path.join(current, f)).read() for f in os.listdir(current) if f.endswith(".csv"))
    assert text.startswith("boro,block,date") and "2023-08-01" in text
    with pytest.raises(Exception):
        sinks.write_csv(df, current)


@pytest.mark.parametrize("days", [[], ["date"]])
def test_plain_reads_never_mix_versions(spark, scratch, days):
    df = spark.createDataFrame([(1, dt.date(2023, 8, 1)), (2, dt.date(2023, 8, 2))], "v int, date date")
    table = Snapshots(spark, os.path.join(scratch, "t"), partition_by=days)
    table.replace(df)
    table.replace(df)
    plain = spark.read.parquet(table.current())
    assert plain.columns == ["v", "date"] and sorted(plain.collect()) == sorted(df.collect())
    assert spark.read.schema(df.schema).parquet(table.path).count() == 0


def test_changed_inputs_rebuild_a_stage(spark, scratch):
    given, path = os.path.join(scratch, "given"), os.path.join(scratch, "stage")

    def stage():
        return materialize(spark, lambda: spark.read.parquet(given), path, source=inputs_key(spark, [given], "window"))

    spark.range(5).write.parquet(given)
    assert stage().count() == 5 and stage().count() == 5
    assert Snapshots(spark, path).complete() == [1]
    spark.range(3).write.mode("append").parquet(given)
    assert stage().count() == 8
    assert inputs_key(spark, [given], "window") != inputs_key(spark, [given], "other window")


def test_strict_geocoding_writes_the_rejects_then_fails(spark, scratch):
    path = os.path.join(scratch, "geocode")
    with pytest.raises(ValueError, match="2 parking segments"):
        write_geocode_outputs(spark.range(3), spark.range(2), path, strict=True)
    assert spark.read.parquet(f"{path}/rejects").count() == 2 and spark.read.parquet(f"{path}/located").count() == 3
    assert write_geocode_outputs(spark.range(3), spark.range(0), f"{path}-2", strict=True).count() == 0


def test_partitioned_by_date(spark, scratch):
    df = spark.createDataFrame([(1, dt.date(2023, 8, 1)), (2, dt.date(2023, 8, 2))], "v int, date date")
    path = os.path.join(scratch, "bydate")
    sinks.write_partitioned_by_date(df, path)
    assert sorted(os.path.basename(p) for p in os.listdir(path) if p.startswith("date=")) == \
        ["date=2023-08-01", "date=2023-08-02"]
    assert spark.read.parquet(os.path.join(path, "date=2023-08-02")).collect()[0]["v"] == 2


def test_unknown_format_is_an_error(spark, scratch):
    with pytest.raises(ValueError):
        sinks.write_table(spark.range(1), os.path.join(scratch, "x"), fmt="sqlite")


def test_geojson_lines_and_collections(spark, scratch):
    from geopanel.plans.network import intersections_geojson

    nodes = spark.createDataFrame([(1, ["A", "B"], 1.5, 2.5), (2, ["C", None], None, 3.0)],
                                  "nodeid long, streets array<string>, x double, y double")
    feats = intersections_geojson(nodes)
    parsed = sorted((json.loads(r["feature"]) for r in feats.collect()), key=lambda f: f["properties"]["nodeid"])
    assert parsed[0]["geometry"] == {"type": "Point", "coordinates": [1.5, 2.5]}
    assert parsed[1]["geometry"] is None and parsed[1]["properties"]["streets"] == ["C", None]
    path = os.path.join(scratch, "fc")
    many = spark.range(100).select(F.format_string('{"type":"Feature","id":%d}', "id").alias("feature"))
    sinks.write_feature_collections(feats.unionByName(many), path, shards=8)
    docs = [json.loads(open(os.path.join(path, name)).read()) for name in os.listdir(path) if name.endswith(".txt")]
    assert len(docs) == 8 and all(d["type"] == "FeatureCollection" for d in docs)
    assert sum(len(d["features"]) for d in docs) == 102


def test_catalog_name_follows_the_current_version(spark, scratch):
    path = os.path.join(scratch, "t")
    for n in (3, 5):
        sinks.write_table(spark.range(n), path, "table", "latest_points")
        assert spark.table("latest_points").count() == n


def test_request_headers_reach_the_service(monkeypatch):
    seen = []

    def answer(request, timeout):
        seen.append(request.get_header("X-app-name"))
        return io.BytesIO(b"[]")

    monkeypatch.setattr("urllib.request.urlopen", answer)
    fetch = load_fetcher({"headers": '{"X-App-Name": "panel"}'})
    assert fetch("https://example.org/feed.json", {"$limit": 1}, 5) == "[]" and seen == ["panel"]
