"""A paged JSON feed as a Spark data source, and staging hooks.

``FeedPagesSource`` reads a feed that serves records by ``$limit`` and
``$offset`` in a stable row order.  The Spark driver only plans page ranges;
executors fetch the pages, one partition per range, so many pages are in
flight at once.  Rows have the shape of the recorded page table:
``page_offset, page_limit, fetched_at, body``, with ``body`` the page's JSON
array text, so every downstream job reads live and recorded pages alike.

Options (all strings):

* ``url``: the feed address, e.g. ``https://host/resource/abcd-1234.json``;
* ``page_size`` (default 1000), ``start_offset`` (default 0);
* ``max_pages``: the absolute page bound (``offset / page_size <
  max_pages``, so skipped pages count); without it, ``total_rows`` or a
  count request sizes the plan, and the last range reads on until a short
  page;
* ``pages_per_partition`` (default 8);
* ``select``, ``where``: passed to the service as ``$select``/``$where``;
  paging parameters (``$limit``, ``$offset``, ``$order``) are refused;
* ``timeout`` seconds (default 60) and ``retries`` (default 3) per page;
  a page that still fails fails the job;
* ``headers``: a JSON object of further HTTP request headers, such as an
  application's name;
* ``fetcher``: ``module:function`` taking ``(url, params, timeout)``, and
  ``headers`` if there are any, and returning the page's JSON text, to read
  from somewhere other than HTTP.

Credentials come from the executors' environment (``FEED_USER`` and
``FEED_PASSWORD``), never from options, so they stay out of plans and logs.
"""

from __future__ import annotations

import base64
import datetime as dt
import importlib
import json
import os
import time
import urllib.parse
import urllib.request
from functools import partial
from typing import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

PAGE_SCHEMA = "page_offset bigint, page_limit int, fetched_at timestamp_ntz, body string"
PAGING_PARAMETERS = ("$limit", "$offset", "$order")


def http_fetch(url: str, params: dict, timeout: float, headers: dict | None = None) -> str:
    """GET ``url`` with ``params``; basic auth from the environment if set."""
    req = urllib.request.Request(f"{url}?{urllib.parse.urlencode(params)}", headers=headers or {})
    user, password = os.environ.get("FEED_USER"), os.environ.get("FEED_PASSWORD")
    if user and password:
        token = base64.b64encode(f"{user}:{password}".encode()).decode()
        req.add_header("Authorization", f"Basic {token}")
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        return resp.read().decode("utf-8")


def load_fetcher(options: dict) -> Callable[[str, dict, float], str]:
    module, _, name = (options.get("fetcher") or f"{__name__}:http_fetch").partition(":")
    fetch = getattr(importlib.import_module(module), name)
    headers = json.loads(options.get("headers") or "{}")
    return partial(fetch, headers=headers) if headers else fetch


def query_params(options: dict) -> dict:
    """Caller filters for the service; paging overrides are refused because
    they would break the page plan (an ``$offset`` could loop forever)."""
    params = {}
    for key, value in options.items():
        if key.startswith("$"):
            if key in PAGING_PARAMETERS:
                raise ValueError(f"{key} is set by the reader and cannot be passed as a filter")
            params[key] = value
    if options.get("select"):
        params["$select"] = options["select"]
    if options.get("where"):
        params["$where"] = options["where"]
    return params


def fetch_with_retry(fetch, url: str, params: dict, timeout: float, retries: int) -> str:
    for attempt in range(retries + 1):
        try:
            return fetch(url, params, timeout)
        except Exception:
            if attempt == retries:
                raise
            time.sleep(min(2 ** attempt, 30))
    raise RuntimeError("unreachable")


class PageRange(InputPartition):
    def __init__(self, first: int, count: int | None):
        super().__init__((first, count))
        self.first, self.count = first, count


class FeedPagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.url = options["url"]
        self.page_size = int(options.get("page_size", 1000))
        self.start = int(options.get("start_offset", 0))
        self.per_partition = int(options.get("pages_per_partition", 8))
        self.timeout = float(options.get("timeout", 60))
        self.retries = int(options.get("retries", 3))
        self.params = query_params(options)
        self.max_pages = int(options["max_pages"]) if options.get("max_pages") else None

    def _page_count(self) -> int | None:
        if self.options.get("total_rows"):
            rows = int(self.options["total_rows"])
        else:
            fetch = load_fetcher(self.options)
            params = dict(self.params, **{"$select": "count(*) AS n"})
            body = json.loads(fetch_with_retry(fetch, self.url, params, self.timeout, self.retries))
            rows = int(body[0]["n"]) if body else 0
        return -(-max(rows - self.start, 0) // self.page_size)

    def partitions(self):
        first_page = self.start // self.page_size
        if self.max_pages is not None:
            pages = max(self.max_pages - first_page, 0)
            bounded = True
        else:
            pages = max(self._page_count() or 0, 1)
            bounded = False
        out = []
        for i in range(0, pages, self.per_partition):
            n = min(self.per_partition, pages - i)
            last = i + n >= pages
            out.append(PageRange(i, None if (last and not bounded) else n))
        return out or [PageRange(0, 0)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        fetch = load_fetcher(self.options)
        k = partition.first
        while partition.count is None or k < partition.first + partition.count:
            offset = self.start + k * self.page_size
            if self.max_pages is not None and offset / self.page_size >= self.max_pages:
                return
            params = dict(self.params, **{"$limit": self.page_size, "$offset": offset, "$order": ":id"})
            body = fetch_with_retry(fetch, self.url, params, self.timeout, self.retries)
            records = json.loads(body)
            if not records:
                return
            yield (offset, self.page_size, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), body)
            if len(records) < self.page_size:
                return
            k += 1


class FeedPagesSource(DataSource):
    """``spark.read.format("feed_pages")``: pages of a paged JSON feed."""

    @classmethod
    def name(cls) -> str:
        return "feed_pages"

    def schema(self) -> StructType | str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FeedPagesReader(dict(self.options))


def read_feed_pages(spark, url: str, **options) -> DataFrame:
    """Register the source and read ``url``'s pages with ``options``."""
    spark.dataSource.register(FeedPagesSource)
    reader = spark.read.format("feed_pages").option("url", url)
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()


def apply_hook(records: DataFrame, hook: Callable | None, pandas: bool = False) -> DataFrame:
    """Apply a caller's table-to-table function to fetched records before
    staging: a DataFrame function directly, or a pandas function batch by
    batch through ``mapInPandas`` (its output must keep the schema)."""
    if hook is None:
        return records
    if not pandas:
        return hook(records)
    schema = records.schema
    return records.mapInPandas(lambda batches: (hook(pdf) for pdf in batches), schema)
