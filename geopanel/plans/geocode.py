"""Geocoding permit parking segments with the street-pair gazetteer.

A segment ``MAIN between FROM and TO`` is located at the midpoint of the
intersections (MAIN, FROM) and (MAIN, TO).  Each end is an equi-join with the
pair lookup (one row per ordered street pair, smallest node id), so Catalyst
plans it as a hash or sort-merge join; nothing scans the gazetteer per
segment.  Segments that cannot be parsed or located are reported with a
reason instead of disappearing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.config import BOROUGH_CODES, DEFAULT, PanelParams
from geopanel.operators.spatial import distance_join
from geopanel.plans.network import NETWORK_CTE, pair_lookup
from geopanel.plans.permits import PREPARED_PERMITS_CTE, parse_segment, permit_days


def locate_ends(parsed: DataFrame, lookup: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Add the from and to intersections of parsed segments (left joins, so a
    miss leaves nulls).  Segment and intersection must agree on ``keys``."""
    frm = lookup.select(*keys, F.col("street_a").alias("main_street"), F.col("street_b").alias("from_street"),
                        F.col("nodeid").alias("from_nodeid"), F.col("x").alias("_fx"),
                        F.col("y").alias("_fy"))
    to = lookup.select(*keys, F.col("street_a").alias("main_street"), F.col("street_b").alias("to_street"),
                       F.col("nodeid").alias("to_nodeid"), F.col("x").alias("_tx"), F.col("y").alias("_ty"))
    return (parsed.join(frm, ["main_street", "from_street", *keys], "left")
            .join(to, ["main_street", "to_street", *keys], "left"))


def _midpoint(df: DataFrame) -> DataFrame:
    both = F.col("from_nodeid").isNotNull() & F.col("to_nodeid").isNotNull()
    return (df.withColumn("x", F.when(both, (F.col("_fx") + F.col("_tx")) / 2))
            .withColumn("y", F.when(both, (F.col("_fy") + F.col("_ty")) / 2)))


def geocode_segments(parsed: DataFrame, lookup: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Each parsed segment at the midpoint of its two end intersections;
    both coordinates are null if either end misses.  With ``keys``, columns of
    both tables, only intersections that agree with the segment on them count."""
    located = _midpoint(locate_ends(parsed.where("ok"), lookup, keys))
    return located.select("eventid", "seg_no", "from_nodeid", "to_nodeid", "x", "y")


def gazetteer_by_borough(gaz: DataFrame, features: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    """The gazetteer with ``boro``: one row for each borough that has a block
    within the radius of the intersection."""
    nodes = distance_join(gaz.select("nodeid", "x", "y").distinct(), features.select("boro", "parts"),
                          params.radius, params.cell_size).select("nodeid", "boro").distinct()
    return gaz.join(nodes, "nodeid")


def geocode_in_borough(parsed: DataFrame, permits: DataFrame, gaz: DataFrame, features: DataFrame,
                       params: PanelParams = DEFAULT) -> DataFrame:
    """Segments located by intersections in the permit's own borough only;
    ``changed`` says whether an end differs from the lookup in all boroughs.  A
    permit without a known borough has no intersections."""
    own = parsed.join(permits.select("eventid", borough_code(F.col("borough")).alias("boro")), "eventid")
    inside = geocode_segments(own, pair_lookup(gazetteer_by_borough(gaz, features, params), ("boro",)), ("boro",))
    anywhere = geocode_segments(parsed, pair_lookup(gaz)).select(
        "eventid", "seg_no", F.col("from_nodeid").alias("_from"), F.col("to_nodeid").alias("_to"))
    same = F.col("from_nodeid").eqNullSafe(F.col("_from")) & F.col("to_nodeid").eqNullSafe(F.col("_to"))
    return inside.join(anywhere, ["eventid", "seg_no"]).select(*inside.columns, (~same).alias("changed"))


def geocode_rejects(parsed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Segments that could not be located: ``parse`` when the grammar failed,
    else which end lookups missed."""
    located = locate_ends(parsed.where("ok"), lookup)
    miss_from, miss_to = F.col("from_nodeid").isNull(), F.col("to_nodeid").isNull()
    reason = (F.when(miss_from & miss_to, "both_missing").when(miss_from, "from_missing")
              .when(miss_to, "to_missing"))
    misses = (located.select("eventid", "seg_no", "segment", reason.alias("reason"))
              .where(F.col("reason").isNotNull()))
    unparsed = parsed.where(~F.col("ok")).select("eventid", "seg_no", "segment",
                                                  F.lit("parse").alias("reason"))
    return unparsed.unionByName(misses)


def permit_day_locations(geocoded: DataFrame, days: DataFrame) -> DataFrame:
    """One located closure per geocoded segment and permit day."""
    pts = geocoded.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select("eventid", "seg_no", "x", "y")
    return pts.join(days, "eventid").select("eventid", "seg_no", "date", "x", "y")


def geocode_coverage_by_borough(permits: DataFrame, parsed: DataFrame, geocoded: DataFrame,
                                params: PanelParams = DEFAULT) -> DataFrame:
    """Per stated borough: segments, parsed segments, located segments and the
    located share, over permits with at least ``min_segments`` segments."""
    boroughs = permits.select("eventid", "borough")
    located = geocoded.where(F.col("x").isNotNull()).select("eventid", "seg_no", F.lit(1).alias("_loc"))
    df = parsed.join(boroughs, "eventid").join(located, ["eventid", "seg_no"], "left")
    out = df.groupBy("borough").agg(
        F.count(F.lit(1)).alias("segments"),
        F.count(F.when(F.col("ok"), 1)).alias("parsed"),
        F.count("_loc").alias("located"))
    return out.withColumn("located_share", F.col("located") / F.col("segments"))


def single_segment_permits(permits: DataFrame, lookup: DataFrame) -> DataFrame:
    """Permits with exactly one segment, which the two-segment rule skips:
    whether that segment would be located, and how many days it spans."""
    one = (permits.where(F.size("segments") == 1)
           .select("eventid", "start_ts", "end_ts", F.get(F.col("segments"), 0).alias("segment")))
    p = parse_segment(F.col("segment"))
    parsed = one.select("eventid", "segment", F.lit(0).alias("seg_no"),
                        p["main_street"].alias("main_street"), p["from_street"].alias("from_street"),
                        p["to_street"].alias("to_street"), p["ok"].alias("ok"))
    located = _midpoint(locate_ends(parsed, lookup))
    days = permit_days(one).groupBy("eventid").agg(F.count(F.lit(1)).alias("days"))
    return (located.join(days, "eventid", "left")
            .select("eventid", "segment", F.coalesce(F.col("ok") & F.col("x").isNotNull(), F.lit(False))
                    .alias("located"), F.coalesce(F.col("days"), F.lit(0)).cast("long").alias("days")))


def borough_code(name):
    """Borough code of a permit's borough name; null for any other text."""
    m = F.create_map(*[item for k, v in BOROUGH_CODES.items() for item in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, name)


def wrong_borough_geocodes(geocoded: DataFrame, permits: DataFrame, near_blocks: DataFrame) -> DataFrame:
    """Segments whose point lies near blocks of other boroughs only.

    ``near_blocks`` pairs each located segment (eventid, seg_no) with the
    block features within the radius (column ``boro``).
    """
    located_boros = (near_blocks.groupBy("eventid", "seg_no")
                     .agg(F.sort_array(F.collect_set("boro")).alias("located_boros")))
    df = (located_boros.join(permits.select("eventid", "borough"), "eventid")
          .withColumn("_code", borough_code(F.col("borough"))))
    wrong = ~F.coalesce(F.array_contains("located_boros", F.col("_code")), F.lit(False))
    return df.where((F.size("located_boros") > 0) & wrong) \
        .select("eventid", "seg_no", "borough", F.col("located_boros").cast("array<int>"))


# DuckDB SQL stating the results of the jobs above over the raw tables; the
# tests compare each job with it.

GEOCODED_CTE = PREPARED_PERMITS_CTE + "," + NETWORK_CTE + """,
located_segments AS (
  SELECT s.eventid, s.seg_no, s.segment, f.nodeid AS from_nodeid, t.nodeid AS to_nodeid,
         CASE WHEN f.nodeid IS NOT NULL AND t.nodeid IS NOT NULL THEN (f.x + t.x) / 2 END AS x,
         CASE WHEN f.nodeid IS NOT NULL AND t.nodeid IS NOT NULL THEN (f.y + t.y) / 2 END AS y
  FROM parsed_segments s
  LEFT JOIN pair_lookup_rows f ON f.street_a = s.main_street AND f.street_b = s.from_street
  LEFT JOIN pair_lookup_rows t ON t.street_a = s.main_street AND t.street_b = s.to_street
  WHERE s.ok
),
location_rows AS (
  SELECT g.eventid, g.seg_no, d.date, g.x, g.y
  FROM located_segments g JOIN permit_day_rows d USING (eventid)
  WHERE g.x IS NOT NULL AND g.y IS NOT NULL
)"""

GEOCODE_SEGMENTS_SQL = "WITH" + GEOCODED_CTE + """
SELECT eventid, seg_no, from_nodeid, to_nodeid, x, y FROM located_segments"""

PERMIT_DAY_LOCATIONS_SQL = "WITH" + GEOCODED_CTE + "\nSELECT * FROM location_rows"

GEOCODE_REJECTS_SQL = "WITH" + GEOCODED_CTE + """
SELECT eventid, seg_no, segment, 'parse' AS reason FROM parsed_segments WHERE NOT ok
UNION ALL
SELECT eventid, seg_no, segment,
       CASE WHEN from_nodeid IS NULL AND to_nodeid IS NULL THEN 'both_missing'
            WHEN from_nodeid IS NULL THEN 'from_missing' ELSE 'to_missing' END
FROM located_segments WHERE from_nodeid IS NULL OR to_nodeid IS NULL"""

GEOCODE_COVERAGE_BY_BOROUGH_SQL = "WITH" + GEOCODED_CTE + """
SELECT p.borough, count(*) AS segments, count(*) FILTER (WHERE s.ok) AS parsed,
       count(*) FILTER (WHERE g.x IS NOT NULL) AS located,
       count(*) FILTER (WHERE g.x IS NOT NULL) / count(*) AS located_share
FROM parsed_segments s JOIN prepared_permits p USING (eventid)
LEFT JOIN located_segments g USING (eventid, seg_no)
GROUP BY p.borough"""

SINGLE_SEGMENT_PERMITS_SQL = "WITH" + GEOCODED_CTE + """,
single AS (
  SELECT eventid, segments[1] AS segment,
         coalesce(len(string_split(segments[1], 'between')) = 2
                  AND len(string_split(string_split(segments[1], 'between')[2], 'and')) = 2, false) AS ok
  FROM prepared_permits WHERE len(segments) = 1
),
parts AS (
  SELECT *, trim(string_split(segment, 'between')[1]) AS m,
         trim(string_split(string_split(segment, 'between')[2], 'and')[1]) AS a,
         trim(string_split(string_split(segment, 'between')[2], 'and')[2]) AS b
  FROM single
)
SELECT p.eventid, p.segment,
       coalesce(p.ok AND f.nodeid IS NOT NULL AND t.nodeid IS NOT NULL, false) AS located,
       (SELECT count(*) FROM permit_day_rows d WHERE d.eventid = p.eventid) AS days
FROM parts p
LEFT JOIN pair_lookup_rows f ON p.ok AND f.street_a = p.m AND f.street_b = p.a
LEFT JOIN pair_lookup_rows t ON p.ok AND t.street_a = p.m AND t.street_b = p.b"""
