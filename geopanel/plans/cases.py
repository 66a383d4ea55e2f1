"""Complaint feed: staging, validation and feed-level reports.

The complaint feed delivers every field as text.  A request can be fetched
several times: as exact copies, or as newer versions (first open, later
closed) with a later ``fetched_at``.  The current state of a request is its
row with the greatest ``fetched_at``; every job below starts from that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopanel.config import CASE_COLUMNS, DEFAULT, PanelParams
from geopanel.functions.geometry import finite
from geopanel.functions.time import hours_between, parse_ts, text_day
from geopanel.operators.quantiles import exact_quantiles
from geopanel.operators.relational import latest_per_key

# Form of a feed timestamp.
FEED_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$"


def latest_versions(requests: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``unique_key``: its latest fetched version."""
    return latest_per_key(requests, "unique_key", "fetched_at", columns)


def in_window(day, params: PanelParams):
    return day.between(F.lit(params.start), F.lit(params.end))


# Staged columns the located-complaint jobs read.
LOCATED_COLUMNS = ("unique_key", "created_date", "agency", "complaint_type",
                   "x_coordinate_state_plane", "y_coordinate_state_plane")


def _kept(params: PanelParams) -> Column:
    # NOT IN drops a null complaint type under SQL null rules; say so explicitly.
    return (in_window(text_day(F.col("created_date")), params)
            & F.col("agency").isin(list(params.agencies))
            & F.col("complaint_type").isNotNull()
            & ~F.col("complaint_type").isin(list(params.excluded_types)))


def stage_cases_window(requests: DataFrame, params: PanelParams = DEFAULT,
                       columns: tuple[str, ...] = CASE_COLUMNS) -> DataFrame:
    """The extract step for complaints: the current version of each request,
    created inside the window, from the kept agencies, with a complaint type
    that is present and not excluded.  The staged feed columns (by default
    all twelve) are returned unchanged as text.  Coordinates are not checked
    here.

    Only ``columns`` travel through the shuffle that picks each request's
    latest version, so jobs that need a few columns pass just those.
    """
    needed = list(dict.fromkeys(list(columns) + ["created_date", "agency", "complaint_type"]))
    current = latest_versions(requests, needed + ["fetched_at"])
    return current.where(_kept(params)).select(*columns)


def _coordinates(df: DataFrame) -> DataFrame:
    """Casting alone would take a number followed by the letter d or f."""
    def number(name: str) -> Column:
        return F.when(~F.col(name).rlike(r"[dDfF]\s*$"), F.col(name).try_cast("double"))

    return (df.withColumn("x", number("x_coordinate_state_plane"))
            .withColumn("y", number("y_coordinate_state_plane")))


def prepare_cases(staged: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Dated, located complaints: ``date`` is the created day, and ``x``/``y``
    parse the state-plane coordinates; rows whose coordinates are missing,
    not numbers or not finite are dropped (see ``invalid_case_locations``).
    ``extra`` staged columns are carried along."""
    df = _coordinates(staged)
    return (df.where(finite(F.col("x")) & finite(F.col("y")))
            .select("unique_key", text_day(F.col("created_date")).alias("date"),
                    "agency", "complaint_type", "x", "y", *extra))


def counted_places(requests: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    """Every fetched row with the ``date``, ``x`` and ``y`` at which the panel
    counts it, or nulls if it does not count (see ``stage_cases_window`` and
    ``prepare_cases``).  Versions are not compared here."""
    df = _coordinates(requests)
    counts = _kept(params) & finite(F.col("x")) & finite(F.col("y"))
    place = {"date": text_day(F.col("created_date")), "x": F.col("x"), "y": F.col("y")}
    return df.select("unique_key", "fetched_at", *(F.when(counts, value).alias(name) for name, value in place.items()))


def invalid_case_locations(staged: DataFrame) -> DataFrame:
    """Staged complaints that cannot be placed on the map, with the reason:
    ``missing`` when a coordinate is null, else ``not_numeric``."""
    df = _coordinates(staged)
    missing = F.col("x_coordinate_state_plane").isNull() | F.col("y_coordinate_state_plane").isNull()
    bad = ~(finite(F.col("x")) & finite(F.col("y")))
    return (df.where(missing | bad)
            .select("unique_key", "x_coordinate_state_plane", "y_coordinate_state_plane",
                    F.when(missing, "missing").otherwise("not_numeric").alias("reason")))


def latest_case_versions(requests: DataFrame) -> DataFrame:
    """Current state of every request, with the number of distinct fetches."""
    packed = F.max(F.struct("fetched_at", "status", "closed_date")).alias("_row")
    out = requests.groupBy("unique_key").agg(packed, F.countDistinct("fetched_at").alias("n_versions"))
    return out.select("unique_key", F.col("_row.status").alias("status"),
                      F.col("_row.closed_date").alias("closed_date"),
                      F.col("_row.fetched_at").alias("fetched_at"), "n_versions")


def staged_feed_audit(requests: DataFrame) -> DataFrame:
    """Per fetch day: rows, exact repeats, distinct keys, rows that are newer
    versions of a key seen earlier, rows without coordinates and rows whose
    created time is not a valid feed timestamp."""
    first_fetch = requests.groupBy("unique_key").agg(F.min("fetched_at").alias("_first"))
    df = requests.join(first_fetch, "unique_key").withColumn("fetch_day", F.to_date("fetched_at"))
    bad_created = ~F.coalesce(F.col("created_date").rlike(FEED_TS_PATTERN)
                              & parse_ts(F.col("created_date")).isNotNull(), F.lit(False))
    per_day = df.groupBy("fetch_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("unique_key").alias("keys"),
        F.count(F.when(F.col("fetched_at") > F.col("_first"), 1)).alias("new_versions"),
        F.count(F.when(F.col("x_coordinate_state_plane").isNull()
                       | F.col("y_coordinate_state_plane").isNull(), 1)).alias("no_coordinates"),
        F.count(F.when(bad_created, 1)).alias("bad_created"))
    # Rows that agree on (unique_key, fetched_at) are copies of each other, so
    # counting distinct key pairs counts distinct rows without shuffling the
    # free-text columns.
    distinct_rows = (requests.select("unique_key", "fetched_at").distinct()
                     .groupBy(F.to_date("fetched_at").alias("fetch_day"))
                     .agg(F.count(F.lit(1)).alias("_distinct")))
    return (per_day.join(distinct_rows, "fetch_day")
            .select("fetch_day", "rows", (F.col("rows") - F.col("_distinct")).alias("exact_repeats"),
                    "keys", "new_versions", "no_coordinates", "bad_created"))


def late_arrival_report(requests: DataFrame) -> DataFrame:
    """Per created day: keys created, how many were first fetched more than
    one and more than seven days after creation, and the largest lag."""
    first = (requests.groupBy("unique_key")
             .agg(F.min(F.struct("fetched_at", "created_date")).alias("_first"))
             .select("unique_key", F.col("_first.fetched_at").alias("first_seen"),
                     F.col("_first.created_date").alias("created_date")))
    lag = first.withColumn("created_ts", parse_ts(F.col("created_date"))) \
        .withColumn("lag", hours_between(F.col("first_seen"), F.col("created_ts")))
    return (lag.where(F.col("created_ts").isNotNull())
            .groupBy(F.to_date("created_ts").alias("created_day"))
            .agg(F.count(F.lit(1)).alias("keys"),
                 F.count(F.when(F.col("lag") > 24, 1)).alias("late_1d"),
                 F.count(F.when(F.col("lag") > 168, 1)).alias("late_7d"),
                 F.max("lag").alias("max_lag_hours")))


def daily_cases_by_agency_type(staged: DataFrame) -> DataFrame:
    """Staged complaints per created day, agency and complaint type."""
    return (staged.groupBy(text_day(F.col("created_date")).alias("date"), "agency", "complaint_type")
            .agg(F.count(F.lit(1)).alias("cases")))


def resolution_hours(requests: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    """Hours to close for each current request created in the window and
    closed no earlier than it was created."""
    current = latest_versions(requests, ["created_date", "closed_date", "agency", "complaint_type",
                                         "fetched_at"])
    created, closed = parse_ts(F.col("created_date")), parse_ts(F.col("closed_date"))
    return (current.where(in_window(text_day(F.col("created_date")), params))
            .withColumn("_created", created).withColumn("_closed", closed)
            .where(F.col("_closed").isNotNull() & F.col("_created").isNotNull()
                   & (F.col("_closed") >= F.col("_created")))
            .select("unique_key", "agency", "complaint_type",
                    hours_between(F.col("_closed"), F.col("_created")).alias("hours")))


def case_resolution_hours(requests: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    """Exact median and 90th percentile of hours to close per agency and type.

    The exact percentile is the smallest value whose cumulative share reaches
    the level.  A busy agency and type can hold a large share of all
    requests, so the values are never gathered per group: a quantile sketch
    brackets each answer and an exact count inside the bracket settles it
    (see ``geopanel.operators.quantiles``).
    """
    hours = resolution_hours(requests, params)
    return exact_quantiles(hours, ["agency", "complaint_type"], "hours", {"p50": 0.5, "p90": 0.9})


def approx_resolution_quantiles(requests: DataFrame, params: PanelParams = DEFAULT,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of hours to close per agency.

    ``percentile_approx`` keeps a mergeable quantile sketch per group whose
    rank error is at most ``1 / accuracy`` of the count, so the memory per
    group is fixed however many requests an agency has.
    """
    hours = resolution_hours(requests, params)
    return hours.groupBy("agency").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("hours", 0.5, accuracy).alias("p50"),
        F.percentile_approx("hours", 0.9, accuracy).alias("p90"))


def top_complaint_addresses(requests: DataFrame, params: PanelParams = DEFAULT,
                            top: int = 50) -> DataFrame:
    """The ``top`` addresses with the most current requests created in the
    window, with the number of distinct complaint types there."""
    current = latest_versions(requests, ["created_date", "incident_address", "complaint_type",
                                         "fetched_at"])
    per_address = (current.where(in_window(text_day(F.col("created_date")), params)
                                 & F.col("incident_address").isNotNull())
                   .groupBy("incident_address")
                   .agg(F.count(F.lit(1)).alias("cases"),
                        F.countDistinct("complaint_type").alias("types")))
    return ranked(per_address, [F.desc("cases"), F.asc("incident_address")], top) \
        .select("rank", "incident_address", "cases", "types")


def ranked(df: DataFrame, order: list, top: int) -> DataFrame:
    """The first ``top`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one small
    merge, so only ``top`` rows per partition move; the rank is numbered on
    those few rows.
    """
    head = df.orderBy(*order).limit(top)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def case_page_slice(staged: DataFrame, offset: int = 1000, limit: int = 1000) -> DataFrame:
    """A stable page of staged complaints ordered by request number."""
    ordered = staged.orderBy(F.col("unique_key").try_cast("decimal(38,0)").asc_nulls_last(),
                             F.col("unique_key"))
    return ordered.offset(offset).limit(limit).select("unique_key", "created_date", "agency",
                                                      "complaint_type")


# DuckDB SQL stating the results of the jobs above over the raw tables, with
# the default window and lists; the tests compare each job with it.

LATEST_CASES_CTE = """
latest_cases AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY fetched_at DESC) AS rn
    FROM service_requests) WHERE rn = 1
)"""

STAGED_CASES_CTE = LATEST_CASES_CTE + """,
staged_cases AS (
  SELECT unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor,
         location_type, x_coordinate_state_plane, y_coordinate_state_plane, latitude, longitude
  FROM latest_cases
  WHERE TRY_CAST(substr(created_date, 1, 10) AS DATE) BETWEEN DATE '2023-08-01' AND DATE '2023-10-31'
    AND agency IN ('NYPD', 'DOT', 'DSNY')
    AND complaint_type IS NOT NULL
    AND complaint_type NOT IN ('Encampment', 'Panhandling', 'Bike/Roller/Skate Chronic',
                               'Snow or Ice', 'Drug Activity')
)"""

PREPARED_CASES_CTE = STAGED_CASES_CTE + """,
prepared_cases AS (
  SELECT unique_key, TRY_CAST(substr(created_date, 1, 10) AS DATE) AS date, agency, complaint_type,
         TRY_CAST(x_coordinate_state_plane AS DOUBLE) AS x, TRY_CAST(y_coordinate_state_plane AS DOUBLE) AS y
  FROM staged_cases
  WHERE isfinite(TRY_CAST(x_coordinate_state_plane AS DOUBLE))
    AND isfinite(TRY_CAST(y_coordinate_state_plane AS DOUBLE))
)"""

STAGE_CASES_WINDOW_SQL = "WITH" + STAGED_CASES_CTE + "\nSELECT * FROM staged_cases"

PREPARE_CASES_SQL = "WITH" + PREPARED_CASES_CTE + "\nSELECT * FROM prepared_cases"

INVALID_CASE_LOCATIONS_SQL = "WITH" + STAGED_CASES_CTE + """
SELECT unique_key, x_coordinate_state_plane, y_coordinate_state_plane,
       CASE WHEN x_coordinate_state_plane IS NULL OR y_coordinate_state_plane IS NULL THEN 'missing'
            ELSE 'not_numeric' END AS reason
FROM staged_cases
WHERE NOT coalesce(isfinite(TRY_CAST(x_coordinate_state_plane AS DOUBLE))
                   AND isfinite(TRY_CAST(y_coordinate_state_plane AS DOUBLE)), false)"""

LATEST_CASE_VERSIONS_SQL = "WITH" + LATEST_CASES_CTE + """
SELECT l.unique_key, l.status, l.closed_date, l.fetched_at, v.n_versions
FROM latest_cases l
JOIN (SELECT unique_key, count(DISTINCT fetched_at) AS n_versions FROM service_requests GROUP BY 1) v
  USING (unique_key)"""

DAILY_CASES_BY_AGENCY_TYPE_SQL = "WITH" + STAGED_CASES_CTE + """
SELECT CAST(substr(created_date, 1, 10) AS DATE) AS date, agency, complaint_type, count(*) AS cases
FROM staged_cases GROUP BY ALL"""

CASE_RESOLUTION_HOURS_SQL = "WITH" + LATEST_CASES_CTE + """,
hours AS (
  SELECT agency, complaint_type,
         epoch_us(TRY_CAST(closed_date AS TIMESTAMP) - TRY_CAST(created_date AS TIMESTAMP)) / 3.6e9 AS hours
  FROM latest_cases
  WHERE TRY_CAST(substr(created_date, 1, 10) AS DATE) BETWEEN DATE '2023-08-01' AND DATE '2023-10-31'
    AND TRY_CAST(closed_date AS TIMESTAMP) >= TRY_CAST(created_date AS TIMESTAMP)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY agency, complaint_type ORDER BY hours) AS i,
         count(*) OVER (PARTITION BY agency, complaint_type) AS n
  FROM hours
)
SELECT agency, complaint_type, any_value(n) AS n,
       min(hours) FILTER (WHERE i >= 0.5 * n) AS p50,
       min(hours) FILTER (WHERE i >= 0.9 * n) AS p90
FROM ranked GROUP BY agency, complaint_type"""

TOP_COMPLAINT_ADDRESSES_SQL = "WITH" + LATEST_CASES_CTE + """,
per_address AS (
  SELECT incident_address, count(*) AS cases, count(DISTINCT complaint_type) AS types
  FROM latest_cases
  WHERE TRY_CAST(substr(created_date, 1, 10) AS DATE) BETWEEN DATE '2023-08-01' AND DATE '2023-10-31'
    AND incident_address IS NOT NULL
  GROUP BY incident_address
)
SELECT CAST(row_number() OVER (ORDER BY cases DESC, incident_address) AS INTEGER) AS rank,
       incident_address, cases, types
FROM per_address ORDER BY cases DESC, incident_address LIMIT 50"""

CASE_PAGE_SLICE_SQL = "WITH" + STAGED_CASES_CTE + """
SELECT unique_key, created_date, agency, complaint_type FROM staged_cases
ORDER BY TRY_CAST(unique_key AS DECIMAL(38, 0)) NULLS LAST, unique_key LIMIT 1000 OFFSET 1000"""

LATE_ARRIVAL_REPORT_SQL = """
WITH first AS (
  SELECT unique_key, arg_min(created_date, fetched_at) AS created_date, min(fetched_at) AS first_seen
  FROM service_requests GROUP BY unique_key
),
lag AS (
  SELECT CAST(TRY_CAST(created_date AS TIMESTAMP) AS DATE) AS created_day,
         epoch_us(first_seen - TRY_CAST(created_date AS TIMESTAMP)) / 3.6e9 AS lag
  FROM first WHERE TRY_CAST(created_date AS TIMESTAMP) IS NOT NULL
)
SELECT created_day, count(*) AS keys, count(*) FILTER (WHERE lag > 24) AS late_1d,
       count(*) FILTER (WHERE lag > 168) AS late_7d, max(lag) AS max_lag_hours
FROM lag GROUP BY created_day"""

STAGED_FEED_AUDIT_SQL = """
WITH first AS (SELECT unique_key, min(fetched_at) AS first_fetch FROM service_requests GROUP BY 1),
per_day AS (
  SELECT CAST(fetched_at AS DATE) AS fetch_day, count(*) AS rows, count(DISTINCT unique_key) AS keys,
         count(*) FILTER (WHERE fetched_at > first_fetch) AS new_versions,
         count(*) FILTER (WHERE x_coordinate_state_plane IS NULL OR y_coordinate_state_plane IS NULL)
           AS no_coordinates,
         count(*) FILTER (WHERE NOT coalesce(regexp_full_match(created_date,
           '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{3}')
           AND TRY_CAST(created_date AS TIMESTAMP) IS NOT NULL, false)) AS bad_created
  FROM service_requests JOIN first USING (unique_key) GROUP BY 1
),
distinct_rows AS (
  SELECT CAST(fetched_at AS DATE) AS fetch_day, count(*) AS n
  FROM (SELECT DISTINCT * FROM service_requests) GROUP BY 1
)
SELECT fetch_day, rows, rows - n AS exact_repeats, keys, new_versions, no_coordinates, bad_created
FROM per_day JOIN distinct_rows USING (fetch_day)"""
