"""Pulling a paged feed into a staged table.

Pages are fetched in steps.  The pages of a step are read side by side, and
their records become one part of the staged table, complete or absent as a
whole.  With each part goes a record of its pages, from which a job that was
stopped knows where to go on.  So every record is staged once, whatever was
retried or restarted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopanel.sources.feed import apply_hook, read_feed_pages
from geopanel.sources.storage import Snapshots, list_children

_RUN = re.compile(r"_extract-(\d+)")


def _next_offset(pages: DataFrame) -> int | None:
    """Where to go on after the last step's ``pages``; None at the feed's end,
    which is the first page that is not full."""
    last = pages.groupBy().agg(F.max_by("records", "page_offset").alias("records"), F.max("page_offset").alias("offset"),
                               F.max("page_limit").alias("limit"), F.max("expected").alias("expected"),
                               F.count("*").alias("pages")).first()
    full = last["pages"] == last["expected"] and last["records"] == last["limit"]
    return last["offset"] + last["limit"] if full else None


def extract_feed(spark: SparkSession, url: str, path: str, columns: list[str], page_size: int = 1000,
                 pages_per_step: int = 1000, refresh: bool = False, hook: Callable | None = None,
                 headers: dict[str, str] | None = None, **options) -> DataFrame:
    """Stage all records of the feed at ``url`` under ``path`` and return them:
    ``page_offset``, the offset of the page that brought a record, and
    ``columns`` as text, null where a record lacks one.

    A complete extract is returned as it is, without a request; ``refresh``
    pulls the feed anew, and the new extract replaces the former one.  The
    column list, ``headers`` and the options of the page reader (such as
    ``where``, ``timeout`` and ``retries``) go with every request; credentials
    come from the executors' environment.  A page that cannot be had or read
    fails the job.  ``hook`` is applied to each step's records before they are
    staged.
    """
    path = path.rstrip("/")
    runs = sorted(int(m[1]) for name in list_children(spark, path) if (m := _RUN.fullmatch(name)))
    run = f"{path}/_extract-{(runs[-1] if runs else 0) + (refresh or not runs):06d}"
    records, pages = Snapshots(spark, run), Snapshots(spark, f"{run}/_pages")
    record = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in columns]))
    if headers:
        options["headers"] = json.dumps(headers)

    step = pages.latest() or 0
    offset = _next_offset(pages.read(step)) if step else 0
    while offset is not None:
        step += 1
        fetched = read_feed_pages(spark, url, page_size=page_size, start_offset=offset, select=",".join(columns),
                                  max_pages=offset // page_size + pages_per_step, **options)
        bodies = Snapshots(spark, f"{run}/_bodies").write(fetched, step).withColumn("records", F.from_json("body", record))
        rows = bodies.select("page_offset", F.explode("records").alias("r")).select("page_offset", "r.*")
        records.write(apply_hook(rows, hook), step)
        # Written last: without it the step counts as not done and is read again, under the same number.
        pages.write(bodies.select("page_offset", "page_limit", F.size("records").alias("records"),
                                  F.lit(pages_per_step).alias("expected")), step)
        offset = _next_offset(pages.read(step))
    return records.read_each()
