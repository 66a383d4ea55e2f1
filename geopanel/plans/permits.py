"""Film-permit feed: page parsing, staging, typing and segment parsing.

The permit feed arrives as pages: one row per fetched page, whose ``body`` is
a JSON array of records with every value a string.  A page fetched twice
after a restart repeats the same body.  Records are parsed with a declared
schema, so a field that is absent from a record, or from a whole page, is
simply null, and extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopanel.config import DEFAULT, PERMIT_COLUMNS, PERMIT_RECORD_FIELDS, PanelParams
from geopanel.functions.text import collapse_whitespace, count_substring, split_trim
from geopanel.functions.time import parse_ts, text_day
from geopanel.operators.relational import explode_days

RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in PERMIT_RECORD_FIELDS])


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per page offset: repeated fetches of an offset carry the same
    body, and the earliest fetch is kept."""
    first = F.min(F.struct("fetched_at", "page_limit", "body")).alias("_p")
    return (pages.groupBy("page_offset").agg(first)
            .select("page_offset", F.col("_p.page_limit").alias("page_limit"),
                    F.col("_p.fetched_at").alias("fetched_at"), F.col("_p.body").alias("body")))


def page_records(pages: DataFrame, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """One row per record of each page: ``page_offset``, its 0-based
    ``position`` within the page and the record's fields by the schema."""
    parsed = pages.select("page_offset", F.posexplode(F.from_json("body", T.ArrayType(schema))))
    return parsed.select("page_offset", F.col("pos").cast("int").alias("position"), "col.*")


def union_feed_pages(pages: DataFrame) -> DataFrame:
    """All records of all distinct pages stacked by field name; a field a
    record lacks is null, whether or not other pages carry it."""
    return page_records(distinct_pages(pages)).select("page_offset", *PERMIT_RECORD_FIELDS)


def permit_feed_rejects(pages: DataFrame) -> DataFrame:
    """Fetched pages and records that cannot be used, with the first reason
    that applies and their text (``rejected``).

    ``unreadable_page``: the body is not one complete JSON array, as after a
    cut in transfer; its records are not reported singly.  For each element of
    a readable page: ``not_a_record``, ``no_eventid``, ``bad_time`` (start or
    end missing or not a real time in the feed's form), ``ends_early`` (on a day
    before the start) or ``no_parking``.  Text of white space only is missing.
    """
    # Parsing stops at the end of a value, so a second one shows that nothing else follows the first.
    closed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "body", F.lit(",0]"))), "$", "array<variant>")
    records = F.when(F.size(closed) == 2, F.try_variant_get(F.get(closed, F.lit(0)), "$", "array<variant>"))
    page = pages.select("page_offset", "fetched_at", "body", records.alias("records"))

    def text(name: str) -> Column:
        value = F.try_variant_get("record", f"$.{name}", "string")
        return F.when(value.rlike(r"\S"), value)

    def time(name: str) -> Column:
        return F.when(text(name).rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$"), parse_ts(text(name)))

    start, end = time("startdatetime"), time("enddatetime")
    reason = (F.when(~F.schema_of_variant("record").startswith("OBJECT"), "not_a_record")
              .when(text("eventid").isNull(), "no_eventid")
              .when(start.isNull() | end.isNull(), "bad_time")
              .when(F.to_date(end) < F.to_date(start), "ends_early")
              .when(text("parkingheld").isNull(), "no_parking"))
    single = (page.select("page_offset", "fetched_at", F.posexplode("records").alias("position", "record"))
              .select("page_offset", "fetched_at", "position", text("eventid").alias("eventid"), reason.alias("reason"),
                      F.to_json("record").alias("rejected")).where("reason is not null"))
    whole = page.where("records is null").select(
        "page_offset", "fetched_at", F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("eventid"),
        F.lit("unreadable_page").alias("reason"), F.col("body").alias("rejected"))
    return whole.unionByName(single)


def unique_permits(pages: DataFrame) -> DataFrame:
    """Each permit record once: a re-fetched page repeats identical records,
    and the copy on the lowest page offset and position is kept."""
    return unique_records(page_records(pages))


def unique_records(recs: DataFrame) -> DataFrame:
    """Each permit once among parsed records (lowest page offset and position)."""
    first = F.min(F.struct("page_offset", "position", *PERMIT_COLUMNS[1:])).alias("_r")
    return (recs.where(F.col("eventid").isNotNull()).groupBy("eventid").agg(first)
            .select("eventid", *[F.col(f"_r.{c}").alias(c) for c in PERMIT_COLUMNS[1:]]))


def _inside(params: PanelParams):
    start, end = text_day(F.col("startdatetime")), text_day(F.col("enddatetime"))
    return (start >= F.lit(params.start)) & (end <= F.lit(params.end))


def stage_permits_window(pages: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    """The extract step for permits: permits wholly inside the window (start
    day on or after its first day, end day on or before its last), as text.
    A permit crossing either edge is excluded entirely."""
    permits = unique_permits(pages)
    return permits.where(F.coalesce(_inside(params), F.lit(False))).select(*PERMIT_COLUMNS)


def newly_inside(staged: DataFrame, former: PanelParams) -> DataFrame:
    """Staged permits that an earlier window left out."""
    return staged.where(~F.coalesce(_inside(former), F.lit(False)))


def stage_records(records: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    """Stage parsed records: each permit once, wholly inside the window."""
    permits = unique_records(records)
    return permits.where(F.coalesce(_inside(params), F.lit(False))).select(*PERMIT_COLUMNS)


def permit_window_exclusions(pages: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    """Permits that overlap the window but cross one of its edges, with the
    edge they cross; a check of the containment rule."""
    permits = unique_permits(pages)
    start, end = text_day(F.col("startdatetime")), text_day(F.col("enddatetime"))
    df = permits.select("eventid", start.alias("start_day"), end.alias("end_day"))
    overlaps = (F.col("start_day") <= F.lit(params.end)) & (F.col("end_day") >= F.lit(params.start))
    inside = (F.col("start_day") >= F.lit(params.start)) & (F.col("end_day") <= F.lit(params.end))
    return (df.where(overlaps & ~inside)
            .withColumn("reason", F.when(F.col("start_day") < F.lit(params.start), "starts_before")
                        .otherwise("ends_after")))


def prepare_permits(staged: DataFrame) -> DataFrame:
    """Typed permits: timestamps without zone and the parking segments as a
    cleaned list (white space collapsed, split on commas, items trimmed,
    empty items kept)."""
    return staged.select(
        "eventid",
        parse_ts(F.col("startdatetime")).alias("start_ts"),
        parse_ts(F.col("enddatetime")).alias("end_ts"),
        "borough",
        split_trim(collapse_whitespace(F.col("parkingheld"))).alias("segments"))


def permit_days(permits: DataFrame) -> DataFrame:
    """One row per permit and calendar day from the start day to the end day,
    both inclusive; an end before the start gives no rows."""
    return explode_days(permits, F.to_date("start_ts"), F.to_date("end_ts")).select("eventid", "date")


def parse_segment(seg) -> dict:
    """Columns of the ``MAIN between FROM and TO`` grammar.

    ``between`` must occur exactly once, and ``and`` exactly once after it;
    both are matched lowercase and case-sensitively, so ``Highland`` breaks a
    segment and ``HIGHLAND`` does not.  Names are trimmed of spaces.
    """
    after = F.substring_index(seg, "between", -1)
    ok = F.coalesce((count_substring(seg, "between") == 1) & (count_substring(after, "and") == 1),
                    F.lit(False))
    return {
        "ok": ok,
        "main_street": F.when(ok, F.trim(F.substring_index(seg, "between", 1))),
        "from_street": F.when(ok, F.trim(F.substring_index(after, "and", 1))),
        "to_street": F.when(ok, F.trim(F.substring_index(after, "and", -1))),
    }


def explode_segments(permits: DataFrame, min_segments: int = 2) -> DataFrame:
    """One row per parking segment of permits with at least ``min_segments``
    segments, with its 0-based ``seg_no``."""
    return (permits.where(F.size("segments") >= min_segments)
            .select("eventid", "borough", F.posexplode("segments").alias("seg_no", "segment"))
            .withColumn("seg_no", F.col("seg_no").cast("int")))


def parse_parking_segments(permits: DataFrame, min_segments: int = 2) -> DataFrame:
    """Split each segment into its three street names; ``ok`` is false, with
    null names, where the grammar cannot read it."""
    segs = explode_segments(permits, min_segments)
    p = parse_segment(F.col("segment"))
    return segs.select("eventid", "seg_no", "segment", p["main_street"].alias("main_street"),
                       p["from_street"].alias("from_street"), p["to_street"].alias("to_street"),
                       p["ok"].alias("ok"))


def permit_days_by_category(staged: DataFrame, permits: DataFrame) -> DataFrame:
    """Per category and borough: permits with at least one day, and permit-days."""
    days = permit_days(permits)
    cats = staged.select("eventid", "category")
    joined = days.join(permits.select("eventid", "borough"), "eventid").join(cats, "eventid")
    return joined.groupBy("category", "borough").agg(
        F.countDistinct("eventid").alias("permits"), F.count(F.lit(1)).alias("permit_days"))


def feed_page_walk(pages: DataFrame, page_size: int = 1000, start_offset: int = 0,
                   max_pages: int | None = None) -> DataFrame:
    """The records a paged client reads: offsets ``start``, ``start +
    page_size``, ... until an offset has no page, or after a page with no or
    fewer than ``page_size`` records, or at the absolute page bound
    ``offset / page_size < max_pages``.

    The walk is sequential, but where it stops is a set computation over the
    page offsets: the first missing step and the first short page, each found
    by an aggregate.  Only those two numbers reach the driver; the records
    never do.
    """
    spark = pages.sparkSession
    pg = distinct_pages(pages).where(
        (F.col("page_offset") >= start_offset) & ((F.col("page_offset") - start_offset) % page_size == 0))
    if max_pages is not None:
        pg = pg.where(F.col("page_offset") / F.lit(float(page_size)) < F.lit(float(max_pages)))
    texts = pg.select("page_offset", F.posexplode(F.from_json("body", "array<string>")))
    sizes = pg.select("page_offset", F.coalesce(F.size(F.from_json("body", "array<string>")), F.lit(0))
                      .alias("n"))
    steps = sizes.select(((F.col("page_offset") - start_offset) / page_size).cast("long").alias("k"), "n")
    nxt = steps.select((F.col("k") + 1).alias("k"))
    missing = nxt.join(steps.select("k"), "k", "left_anti").select("k")
    bounds = steps.agg(
        F.min(F.when(F.col("n") < page_size, F.col("k"))).alias("short"),
        F.max(F.when(F.col("k") == 0, 1)).alias("has_first")).first()
    first_missing = missing.agg(F.min("k")).first()[0]
    if not bounds["has_first"]:
        return spark.createDataFrame([], "page_offset bigint, position int, record string")
    stops = [bounds["short"]] if bounds["short"] is not None else []
    if first_missing is not None:
        stops.append(first_missing - 1)
    last = min(stops) if stops else None
    out = texts.withColumn("_k", ((F.col("page_offset") - start_offset) / page_size).cast("long"))
    if last is not None:
        out = out.where(F.col("_k") <= last)
    return out.select(F.col("page_offset").cast("long"), F.col("pos").cast("int").alias("position"),
                      F.col("col").alias("record"))


# DuckDB SQL stating the results of the jobs above over the raw tables, with
# the default window; the tests compare each job with it.

PERMIT_RECORDS_CTE = """
permit_records AS (
  SELECT page_offset, unnest(from_json(body, '[{"eventid":"VARCHAR","eventtype":"VARCHAR",
    "startdatetime":"VARCHAR","enddatetime":"VARCHAR","enteredon":"VARCHAR","eventagency":"VARCHAR",
    "parkingheld":"VARCHAR","borough":"VARCHAR","category":"VARCHAR","subcategoryname":"VARCHAR",
    "policeprecinct_s":"VARCHAR"}]'), recursive := true)
  FROM (SELECT DISTINCT page_offset, body FROM permit_pages)
)"""

STAGED_PERMITS_CTE = PERMIT_RECORDS_CTE + """,
unique_permits AS (
  SELECT DISTINCT eventid, eventtype, startdatetime, enddatetime, enteredon, eventagency, parkingheld,
         borough, category, subcategoryname
  FROM permit_records WHERE eventid IS NOT NULL
),
staged_permits AS (
  SELECT * FROM unique_permits
  WHERE TRY_CAST(substr(startdatetime, 1, 10) AS DATE) >= DATE '2023-08-01'
    AND TRY_CAST(substr(enddatetime, 1, 10) AS DATE) <= DATE '2023-10-31'
)"""

PREPARED_PERMITS_CTE = STAGED_PERMITS_CTE + """,
prepared_permits AS (
  SELECT eventid, TRY_CAST(startdatetime AS TIMESTAMP) AS start_ts, TRY_CAST(enddatetime AS TIMESTAMP) AS end_ts,
         borough,
         list_transform(string_split(regexp_replace(parkingheld, '[\\s\\p{Z}\\x{85}]+', ' ', 'g'), ','),
                        lambda s: trim(s)) AS segments
  FROM staged_permits
),
permit_day_rows AS (
  SELECT eventid, CAST(unnest(generate_series(CAST(start_ts AS DATE), CAST(end_ts AS DATE), INTERVAL 1 DAY))
                       AS DATE) AS date
  FROM prepared_permits WHERE CAST(start_ts AS DATE) <= CAST(end_ts AS DATE)
),
segment_rows AS (
  SELECT eventid, borough, CAST(generate_subscripts(segments, 1) - 1 AS INTEGER) AS seg_no,
         unnest(segments) AS segment
  FROM prepared_permits WHERE len(segments) >= 2
),
parsed_segments AS (
  SELECT eventid, seg_no, segment,
         CASE WHEN ok THEN trim(string_split(segment, 'between')[1]) END AS main_street,
         CASE WHEN ok THEN trim(string_split(string_split(segment, 'between')[2], 'and')[1]) END AS from_street,
         CASE WHEN ok THEN trim(string_split(string_split(segment, 'between')[2], 'and')[2]) END AS to_street,
         ok
  FROM (SELECT *, coalesce(len(string_split(segment, 'between')) = 2
                           AND len(string_split(string_split(segment, 'between')[2], 'and')) = 2, false) AS ok
        FROM segment_rows)
)"""

UNION_FEED_PAGES_SQL = "WITH" + PERMIT_RECORDS_CTE + "\nSELECT * FROM permit_records"

STAGE_PERMITS_WINDOW_SQL = "WITH" + STAGED_PERMITS_CTE + "\nSELECT * FROM staged_permits"

PERMIT_WINDOW_EXCLUSIONS_SQL = "WITH" + STAGED_PERMITS_CTE + """
SELECT eventid, start_day, end_day,
       CASE WHEN start_day < DATE '2023-08-01' THEN 'starts_before' ELSE 'ends_after' END AS reason
FROM (SELECT eventid, TRY_CAST(substr(startdatetime, 1, 10) AS DATE) AS start_day,
             TRY_CAST(substr(enddatetime, 1, 10) AS DATE) AS end_day FROM unique_permits)
WHERE start_day <= DATE '2023-10-31' AND end_day >= DATE '2023-08-01'
  AND NOT (start_day >= DATE '2023-08-01' AND end_day <= DATE '2023-10-31')"""

PREPARE_PERMITS_SQL = "WITH" + PREPARED_PERMITS_CTE + "\nSELECT * FROM prepared_permits"

PERMIT_DAYS_SQL = "WITH" + PREPARED_PERMITS_CTE + "\nSELECT * FROM permit_day_rows"

PARSE_PARKING_SEGMENTS_SQL = "WITH" + PREPARED_PERMITS_CTE + "\nSELECT * FROM parsed_segments"

PERMIT_DAYS_BY_CATEGORY_SQL = "WITH" + PREPARED_PERMITS_CTE + """
SELECT s.category, p.borough, count(DISTINCT d.eventid) AS permits, count(*) AS permit_days
FROM permit_day_rows d JOIN prepared_permits p USING (eventid) JOIN staged_permits s USING (eventid)
GROUP BY ALL"""

FEED_PAGE_WALK_SQL = """
WITH pages AS (SELECT DISTINCT page_offset, body FROM permit_pages WHERE page_offset % 1000 = 0),
sized AS (SELECT page_offset, page_offset // 1000 AS k, coalesce(json_array_length(body), 0) AS n FROM pages),
stops AS (
  SELECT (SELECT min(k) FROM sized WHERE n < 1000) AS short_k,
         (SELECT min(s.k + 1) FROM sized s WHERE NOT EXISTS (SELECT 1 FROM sized t WHERE t.k = s.k + 1)) AS gap_k,
         EXISTS (SELECT 1 FROM sized WHERE k = 0) AS has_first
),
visited AS (
  SELECT s.page_offset, p.body FROM sized s JOIN pages p USING (page_offset), stops
  WHERE has_first AND (short_k IS NULL OR s.k <= short_k) AND (gap_k IS NULL OR s.k < gap_k)
)
SELECT page_offset, CAST(generate_subscripts(CAST(json_extract(body, '$[*]') AS VARCHAR[]), 1) - 1 AS INTEGER)
       AS position, unnest(CAST(json_extract(body, '$[*]') AS VARCHAR[])) AS record
FROM visited"""
