"""Merges in batches and streams must end where one batch computation ends,
whatever the split, and reruns must change nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from geopanel import queries as Q
from geopanel.plans import cases, incremental, panel
from geopanel.plans.cases import latest_versions
from geopanel.sources.storage import Snapshots

COLUMNS = ("unique_key string, created_date string, status string, fetched_at timestamp_ntz")


def rows(spark):
    t = dt.datetime(2023, 8, 1)
    data = [("1", "2023-08-01T00:00:00.000", "Open", t),
            ("1", "2023-08-01T00:00:00.000", "Open", t),                       # exact copy
            ("1", "2023-08-01T00:00:00.000", "Closed", t + dt.timedelta(days=3)),  # later version
            ("2", "2023-08-02T00:00:00.000", "Open", t + dt.timedelta(days=1)),
            ("3", "2023-08-02T00:00:00.000", "Open", t + dt.timedelta(days=5)),
            ("2", "2023-08-02T00:00:00.000", "Closed", t + dt.timedelta(days=6))]
    return spark.createDataFrame(data, COLUMNS)


def test_upsert_any_split_and_rerun(spark, scratch):
    df = rows(spark)
    expected = latest_versions(df).select(*df.columns).collect()
    for batches in (1, 2, 5):
        path = os.path.join(scratch, f"t{batches}")
        got = incremental.upsert_staged_cases(spark, df, path, batches)
        assert diff_rows(got.collect(), expected)[:2] == (0, 0)
        again = incremental.upsert_staged_cases(spark, df, path, batches)
        assert diff_rows(again.collect(), expected)[:2] == (0, 0)


def test_incremental_panel_equals_batch_panel(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = Q.incremental_panel_update(spark, folder).collect()
    want = Q.activity_panel(spark, folder).collect()
    assert diff_rows(got, want)[:2] == (0, 0)


def test_panel_job_reuses_stages(spark, data_root, scratch):
    from geopanel.plans.jobs import activity_panel_job
    from geopanel.sources.storage import Snapshots

    folder = os.path.join(data_root, "sf0.001")
    stage = Snapshots(spark, os.path.join(scratch, "staged_cases"))
    output = Snapshots(spark, os.path.join(scratch, "points_by_block"))
    first = activity_panel_job(spark, folder, work=scratch).collect()
    assert stage.complete() == [1]
    second = activity_panel_job(spark, folder, work=scratch).collect()
    assert stage.complete() == output.complete() == [1]
    assert diff_rows(first, second)[:2] == (0, 0)
    third = activity_panel_job(spark, folder, work=scratch, refresh=True).collect()
    assert stage.complete() == [1, 2]
    assert diff_rows(first, third)[:2] == (0, 0)


def test_late_rows_are_merged(spark, scratch):
    df = rows(spark)
    split = "fetched_at < timestamp_ntz'2023-08-03 00:00:00'"
    incremental.upsert_staged_cases(spark, df.where(f"not {split}"), scratch, 1)
    got = incremental.upsert_staged_cases(spark, df.where(split), scratch, 1)
    expected = latest_versions(df).select(*df.columns).collect()
    assert diff_rows(got.collect(), expected)[:2] == (0, 0)


def test_panel_restart_between_its_two_writes(spark, data_root, scratch, monkeypatch):
    """A complaint state whose panel was never written must not be counted."""
    folder = os.path.join(data_root, "sf0.001")
    s = Q.Study(spark, folder)
    write = incremental.Snapshots.write

    def stop(self, df, seq):
        if self.path.endswith("/panel") and seq == 1:
            raise InterruptedError
        return write(self, df, seq)

    def update(requests):
        return incremental.incremental_panel_update(spark, requests, s.locations, s.tax_blocks, scratch, s.params, 1)

    late = "fetched_at >= timestamp_ntz'2023-09-15 00:00:00'"
    monkeypatch.setattr(incremental.Snapshots, "write", stop)
    with pytest.raises(InterruptedError):
        update(s.requests.where(late))
    monkeypatch.undo()
    update(s.requests.where(late))
    got = update(s.requests.where(f"not {late}"))
    assert diff_rows(got.collect(), Q.activity_panel(spark, folder).collect())[:2] == (0, 0)


def test_panel_update_keeps_only_the_columns_it_counts_by(spark, data_root, scratch):
    s = Q.Study(spark, os.path.join(data_root, "sf0.001"))
    incremental.incremental_panel_update(spark, s.requests, s.locations, s.tax_blocks, scratch, s.params, 1)
    kept = Snapshots(spark, f"{scratch}/current_cases").read()
    assert set(kept.columns) == {*incremental.VERSION_COLUMNS, "changed", "replaced"}
    assert kept.count() == s.requests.select("unique_key").distinct().count()


def test_panel_update_adds_only_what_a_batch_brings(spark, data_root, scratch):
    """Five requests are fetched again, two of them at another place."""
    folder = os.path.join(data_root, "sf0.001")
    s = Q.Study(spark, folder)
    located = cases.prepare_cases(cases.stage_cases_window(s.requests)).orderBy("unique_key").limit(5)
    keys = [r["unique_key"] for r in located.collect()]
    again = (latest_versions(s.requests.where(F.col("unique_key").isin(keys))).select(*s.requests.columns)
             .withColumn("fetched_at", F.lit(dt.datetime(2030, 1, 1)).cast("timestamp_ntz"))
             .withColumn("x_coordinate_state_plane", F.when(F.col("unique_key").isin(keys[:2]), "0")  # made up
                         .otherwise(F.col("x_coordinate_state_plane"))))
    for batch in (s.requests, again):
        got = incremental.incremental_panel_update(spark, batch, s.locations, s.tax_blocks, scratch, s.params, 1)
    added = Snapshots(spark, f"{scratch}/current_cases").read()
    assert added.count() == 5 and added.where("changed").count() == 2
    current = cases.prepare_cases(cases.stage_cases_window(s.requests.unionByName(again)))
    want = panel.activity_panel(current, s.locations, s.features, s.districts, s.params)
    assert diff_rows(got.collect(), want.collect())[:2] == (0, 0)
