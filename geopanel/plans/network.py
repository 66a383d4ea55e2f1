"""Street network to intersections and the street-pair gazetteer.

The network stores short street names per node (``node_street_names``) and
name parts with the full street name (``street_altnames``).  Short names are
mapped to full names, collected per node, and nodes where two or more streets
meet become intersections.  Every ordered pair of names at an intersection is
a gazetteer entry that locates ``MAIN between FROM and TO`` segment ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.config import DEFAULT, PanelParams
from geopanel.functions.geometry import finite
from geopanel.functions.text import ends_with_any, join_name_parts
from geopanel.operators.relational import ordered_pairs


def street_aliases(altnames: DataFrame) -> DataFrame:
    """Distinct (short name, full name) pairs; the short name joins prefix,
    name, type and suffix with single spaces, skipping null parts."""
    short = join_name_parts(F.col("pdir"), F.col("sname"), F.col("stype"), F.col("sdir"))
    return altnames.select(short.alias("shortstreet"), F.col("street").alias("full_stname")).distinct()


def node_streets(nodes: DataFrame, names: DataFrame, altnames: DataFrame) -> DataFrame:
    """Each network node with all full street names found for it (sorted,
    duplicates kept) and its point.

    Node ids in the name table are zero-padded text; they are read as integers
    to meet the node table.  Stored short names carry padding spaces, which
    are trimmed before the case-sensitive alias lookup.
    """
    aliases = street_aliases(altnames)
    named = (names.select(F.col("nodeid").try_cast("long").alias("nodeid"),
                          F.trim(F.col("stname")).alias("shortstreet"))
             .join(aliases, "shortstreet"))
    per_node = named.groupBy("nodeid").agg(F.sort_array(F.collect_list("full_stname")).alias("streets"))
    located = nodes.select("nodeid", F.col("shape.x").alias("x"), F.col("shape.y").alias("y"))
    return per_node.join(located, "nodeid").select("nodeid", "streets", "x", "y")


def _excluded(params: PanelParams):
    return F.exists("streets", lambda s: ends_with_any(s, params.excluded_suffixes))


def street_intersections(streets: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    """Nodes that are real intersections: more than one name (duplicates
    count) and no boundary, shoreline or footbridge name."""
    keep = (F.size("streets") > 1) & ~F.coalesce(_excluded(params), F.lit(False))
    return streets.where(keep)


def intersection_exclusions(streets: DataFrame, params: PanelParams = DEFAULT) -> DataFrame:
    """Nodes the intersection filter drops, with the reason and, for excluded
    names, the smallest such name."""
    bad = F.filter("streets", lambda s: ends_with_any(s, params.excluded_suffixes))
    df = streets.withColumn("_bad", bad)
    dropped = df.where((F.size("_bad") > 0) | (F.size("streets") <= 1))
    return dropped.select(
        "nodeid",
        F.when(F.size("_bad") > 0, "excluded_name").otherwise("single_name").alias("reason"),
        F.when(F.size("_bad") > 0, F.array_min("_bad")).alias("excluded_name"),
        "streets")


def gazetteer(intersections: DataFrame) -> DataFrame:
    """Every ordered pair of names at each located intersection with its
    point; n names give n(n - 1) rows."""
    located = intersections.where(finite(F.col("x")) & finite(F.col("y")))
    pairs = located.select("nodeid", "x", "y", F.explode(ordered_pairs(F.col("streets"))).alias("p"))
    return pairs.select(F.col("p.a").alias("street_a"), F.col("p.b").alias("street_b"), "nodeid", "x", "y")


def pair_lookup(gaz: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per ordered street pair, and per value of further ``keys``: the
    entry with the smallest node id, the rule segment ends are located by."""
    first = F.min(F.struct("nodeid", "x", "y")).alias("_n")
    return (gaz.groupBy("street_a", "street_b", *keys).agg(first)
            .select("street_a", "street_b", *keys, F.col("_n.nodeid").alias("nodeid"),
                    F.col("_n.x").alias("x"), F.col("_n.y").alias("y")))


def ambiguous_street_pairs(gaz: DataFrame) -> DataFrame:
    """Street pairs listed more than once, with the node the lookup picks and
    the largest distance between any two of the pair's points.

    The largest distance between points is reached between two vertices of
    their convex hull, and with few points per pair the exact farthest pair is
    found among the collected points of the group; a pair's entries are
    bounded by the nodes where two streets meet, not by the data volume.
    """
    grouped = gaz.groupBy("street_a", "street_b").agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.min("nodeid").alias("chosen_nodeid"),
        F.array_distinct(F.collect_list(F.struct("x", "y"))).alias("_pts"))
    far = F.expr("array_max(transform(_pts, a -> array_max(transform(_pts, b -> "
                 "sqrt(power(a.x - b.x, 2) + power(a.y - b.y, 2))))))")
    return (grouped.where(F.col("n_nodes") > 1)
            .select("street_a", "street_b", "n_nodes", "chosen_nodeid", far.alias("max_distance")))


def intersections_geojson(intersections: DataFrame) -> DataFrame:
    """Each intersection as the text of one GeoJSON point Feature, with the
    node id and its street names as properties."""
    geometry = F.when(F.col("x").isNotNull() & F.col("y").isNotNull(),
                      F.struct(F.lit("Point").alias("type"), F.array("x", "y").alias("coordinates")))
    feature = F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"),
                       F.struct("nodeid", "streets").alias("properties"))
    return intersections.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


# DuckDB SQL stating the results of the jobs above over the raw tables; the
# tests compare each job with it.

NETWORK_CTE = """
street_alias_rows AS (
  SELECT DISTINCT concat_ws(' ', pdir, sname, stype, sdir) AS shortstreet, street AS full_stname
  FROM street_altnames
),
node_street_rows AS (
  SELECT n.nodeid, list(a.full_stname ORDER BY a.full_stname) AS streets, any_value(n.shape.x) AS x,
         any_value(n.shape.y) AS y
  FROM node_street_names s
  JOIN street_alias_rows a ON trim(s.stname) = a.shortstreet
  JOIN street_nodes n ON n.nodeid = TRY_CAST(s.nodeid AS BIGINT)
  GROUP BY n.nodeid
),
intersection_rows AS (
  SELECT * FROM node_street_rows
  WHERE len(streets) > 1 AND NOT list_bool_or(list_transform(streets, lambda s: s LIKE '%BOUNDARY'
        OR s LIKE '%BNDY' OR s LIKE '%SHORELINE' OR s LIKE '%FOOTBRIDGE'))
),
gazetteer_rows AS (
  SELECT streets[i] AS street_a, streets[j] AS street_b, nodeid, x, y
  FROM (SELECT *, unnest(generate_series(1, len(streets))) AS i FROM intersection_rows
        WHERE isfinite(x) AND isfinite(y)) a,
       LATERAL (SELECT unnest(generate_series(1, len(a.streets))) AS j) b
  WHERE i <> j
),
pair_lookup_rows AS (
  SELECT street_a, street_b, min(nodeid) AS nodeid, arg_min(x, nodeid) AS x, arg_min(y, nodeid) AS y
  FROM gazetteer_rows GROUP BY street_a, street_b
)"""

STREET_ALIASES_SQL = "WITH" + NETWORK_CTE + "\nSELECT * FROM street_alias_rows"

NODE_STREETS_SQL = "WITH" + NETWORK_CTE + "\nSELECT * FROM node_street_rows"

STREET_INTERSECTIONS_SQL = "WITH" + NETWORK_CTE + "\nSELECT * FROM intersection_rows"

GAZETTEER_BUILD_SQL = "WITH" + NETWORK_CTE + "\nSELECT * FROM gazetteer_rows"

INTERSECTION_EXCLUSIONS_SQL = "WITH" + NETWORK_CTE + """
SELECT nodeid, CASE WHEN len(bad) > 0 THEN 'excluded_name' ELSE 'single_name' END AS reason,
       list_min(bad) AS excluded_name, streets
FROM (SELECT *, list_filter(streets, lambda s: s LIKE '%BOUNDARY' OR s LIKE '%BNDY' OR s LIKE '%SHORELINE'
                                     OR s LIKE '%FOOTBRIDGE') AS bad FROM node_street_rows)
WHERE len(bad) > 0 OR len(streets) <= 1"""

AMBIGUOUS_STREET_PAIRS_SQL = "WITH" + NETWORK_CTE + """,
counted AS (SELECT street_a, street_b, count(*) AS n_nodes, min(nodeid) AS chosen_nodeid
            FROM gazetteer_rows GROUP BY 1, 2 HAVING count(*) > 1),
far AS (SELECT a.street_a, a.street_b, max(sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2)) AS max_distance
        FROM gazetteer_rows a JOIN gazetteer_rows b USING (street_a, street_b) GROUP BY 1, 2)
SELECT street_a, street_b, n_nodes, chosen_nodeid, max_distance FROM counted JOIN far USING (street_a, street_b)"""

INTERSECTIONS_GEOJSON_SQL = "WITH" + NETWORK_CTE + """
SELECT CAST(json_object('type', 'Feature',
                        'geometry', CASE WHEN x IS NOT NULL AND y IS NOT NULL
                                         THEN json_object('type', 'Point', 'coordinates', [x, y]) END,
                        'properties', json_object('nodeid', nodeid, 'streets', streets)) AS VARCHAR) AS feature
FROM intersection_rows"""
