"""Streaming ingest of permit feed pages into the staged permit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.config import DEFAULT, PERMIT_COLUMNS, PanelParams
from geopanel.plans.permits import STAGED_PERMITS_CTE, stage_permits_window
from geopanel.sources.storage import Snapshots
from geopanel.streaming.cases import _base, _run, read_landing


def permit_ingest_stream(spark: SparkSession, landing: str, schema, table: str, checkpoint: str,
                         params: PanelParams = DEFAULT, files_per_batch: int = 1) -> DataFrame:
    """Stage permits from feed pages as they land.

    Each micro-batch parses its pages with the declared record schema, keeps
    the permits inside the window and adds those whose ``eventid`` is not
    staged yet, so a page fetched again adds nothing.  Returns the table.
    """
    snaps = Snapshots(spark, table)

    def merge(batch: DataFrame, epoch: int) -> None:
        fresh = stage_permits_window(batch, params)
        base = _base(snaps, epoch)
        if base is not None:
            fresh = base.unionByName(fresh.join(base.select("eventid"), "eventid", "left_anti"))
        snaps.write(fresh.select(*PERMIT_COLUMNS), epoch + 1)

    _run(read_landing(spark, landing, schema, files_per_batch), merge, checkpoint)
    return snaps.read()


# DuckDB SQL stating the staged table once every landed page is read.

STREAM_PERMIT_INGEST_SQL = ("WITH" + STAGED_PERMITS_CTE
                            + "\nSELECT eventid, startdatetime, enddatetime, parkingheld, borough FROM staged_permits")
