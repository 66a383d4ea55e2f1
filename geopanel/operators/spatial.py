"""Spatial joins of points to polygons on a regular grid.

Spark has no spatial index, and a bare distance predicate would plan a
nested-loop join.  Instead both sides get grid cells and meet in an ordinary
equi-join on the cell:

* each polygon is replicated to every cell its bounding box, grown by the
  radius, touches (a fan-out bounded by the polygon's size, not the data);
* each point lands in exactly one cell, so a (point, polygon) pair meets at
  most once and no de-duplication is needed;
* the exact test (bounding box first, then the distance to the polygon area)
  runs as a residual filter on the joined pairs.

Catalyst picks the join strategy from the sizes it sees: a broadcast hash join
when the polygon cells are small, else a sort-merge join on the cell, with
AQE splitting skewed cells.  Callers that only count pairs should aggregate
identical points first (``pre-aggregate``), which turns a hot location into a
handful of rows before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopanel.functions import geometry as G
from geopanel.session import shared_dir

SRID_KEY = "srid"


def with_srid(df: DataFrame, column: str, srid: int) -> DataFrame:
    """Label a coordinate or polygon column with its spatial reference id."""
    return df.withMetadata(column, {**df.schema[column].metadata, SRID_KEY: int(srid)})


def srid_of(df: DataFrame, column: str) -> int | None:
    return df.schema[column].metadata.get(SRID_KEY)


def check_same_srid(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> None:
    """Refuse to join coordinates labelled with different reference systems;
    unlabelled columns are taken as they are."""
    a, b = srid_of(left, left_col), srid_of(right, right_col)
    if a is not None and b is not None and a != b:
        raise ValueError(f"spatial join of SRID {a} with SRID {b}; reproject one side first")


def polygon_index(features: DataFrame, parts_col: str = "parts") -> DataFrame:
    """Add the columns the joins read: the edge list, the number of parts, a
    vertex of each part and the bounding box.  Rows whose polygon is null are dropped."""
    minx, miny, maxx, maxy = G.bbox(parts_col)
    keep = [c for c in features.columns if c != parts_col]
    return (features.where(F.col(parts_col).isNotNull())
            .select(*keep, G.edge_list(parts_col).alias("_edges"), F.size(parts_col).alias("_nparts"),
                    F.transform(parts_col, lambda part: part[0][0]).alias("_corners"),
                    minx.alias("_minx"), miny.alias("_miny"), maxx.alias("_maxx"), maxy.alias("_maxy")))


def _cells(lo: Column, hi: Column, size: float) -> Column:
    return F.sequence(F.floor(lo / F.lit(size)), F.floor(hi / F.lit(size)))


def polygon_cells(indexed: DataFrame, radius: float, cell_size: float) -> DataFrame:
    """One row per polygon and grid cell that its radius-grown box touches."""
    r = F.lit(float(radius))
    return (indexed
            .withColumn("_cx", F.explode(_cells(F.col("_minx") - r, F.col("_maxx") + r, cell_size)))
            .withColumn("_cy", F.explode(_cells(F.col("_miny") - r, F.col("_maxy") + r, cell_size))))


def point_cells(points: DataFrame, x: str, y: str, cell_size: float) -> DataFrame:
    return points.select("*", F.floor(F.col(x) / F.lit(cell_size)).alias("_cx"),
                         F.floor(F.col(y) / F.lit(cell_size)).alias("_cy"))


def _internal(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("_")]


def distance_join(points: DataFrame, polygons: DataFrame, radius: float,
                  cell_size: float | None = None, x: str = "x", y: str = "y",
                  parts_col: str = "parts", distance_col: str = "distance") -> DataFrame:
    """Pair each point with every polygon whose area lies within ``radius``.

    The distance is from the point to the polygon area: 0 inside, holes are
    outside, every part of a multipart polygon counts.  Output: the point's
    columns, the polygon's columns (without the geometry) and the distance.
    Column names of the two sides must not overlap.
    """
    check_same_srid(points, x, polygons, parts_col)
    cell = float(cell_size or 2 * radius)
    cells = polygon_cells(polygon_index(polygons, parts_col), radius, cell)
    pts = point_cells(points, x, y, cell)
    r = float(radius)
    px, py = F.col(x), F.col(y)
    near_box = ((px >= F.col("_minx") - r) & (px <= F.col("_maxx") + r)
                & (py >= F.col("_miny") - r) & (py <= F.col("_maxy") + r))
    joined = pts.join(cells, ["_cx", "_cy"]).where(near_box)
    # The cheap edge test settles most candidates; the ray test runs only for
    # points farther than the radius from every edge.  The distance itself is
    # computed for matched pairs only, and not at all when a caller drops it.
    within = ((G.edge_distance_sq("_edges", x, y) <= F.lit(r * r))
              | G.point_inside("_edges", "_nparts", x, y))
    out = joined.where(within).withColumn(distance_col, G.point_polygon_distance("_edges", "_nparts", x, y))
    return out.drop(*_internal(out))


def buffer_join(points: DataFrame, polygons: DataFrame, radius: float,
                cell_size: float | None = None, x: str = "x", y: str = "y",
                parts_col: str = "parts", distance_col: str = "distance") -> DataFrame:
    """Pair each point with every polygon that intersects (touching counts)
    the 64-sided buffer of ``radius`` around the point.

    The buffer's vertices lie at distance ``radius`` at angles ``k * 360/64``
    degrees, so it is slightly smaller than the circle: pairs closer than the
    buffer's inradius always match, pairs farther than ``radius`` never do,
    and only the thin band in between is tested edge by edge.
    """
    check_same_srid(points, x, polygons, parts_col)
    cell = float(cell_size or 2 * radius)
    cells = polygon_cells(polygon_index(polygons, parts_col), radius, cell)
    pts = point_cells(points, x, y, cell)
    r = float(radius)
    px, py = F.col(x), F.col(y)
    near_box = ((px >= F.col("_minx") - r) & (px <= F.col("_maxx") + r)
                & (py >= F.col("_miny") - r) & (py <= F.col("_maxy") + r))
    joined = pts.join(cells, ["_cx", "_cy"]).where(near_box)
    within = ((G.edge_distance_sq("_edges", x, y) <= F.lit(r * r))
              | G.point_inside("_edges", "_nparts", x, y))
    # The buffer test reads the distance three times; computing it inside a
    # one-element generator keeps the filter from inlining it three times.
    distance = F.explode(F.array(G.point_polygon_distance("_edges", "_nparts", x, y))).alias(distance_col)
    with_d = joined.where(within).select("*", distance)
    out = with_d.where(G.buffer_intersects("_edges", distance_col, x, y, r))
    return out.drop(*_internal(out))


def nearest_join(points: DataFrame, polygons: DataFrame, radius: float, order: str, cell_size: float | None = None,
                 tolerance: float = 1e-6, x: str = "x", y: str = "y", parts_col: str = "parts",
                 distance_col: str = "distance") -> DataFrame:
    """Every point with its one nearest polygon within ``radius``, or with nulls.

    Polygons no farther than ``tolerance`` beyond the nearest one are tied, and
    the smallest value of their column ``order`` wins.  Each distinct location
    is matched once; the few polygons near one location are compared as an
    array.  Columns as in ``distance_join``.
    """
    near = distance_join(points.select(x, y).where(G.finite(F.col(x)) & G.finite(F.col(y))).distinct(), polygons, radius,
                         cell_size, x, y, parts_col, distance_col)
    found = [order, *(c for c in near.columns if c not in (x, y, order))]
    per_place = near.groupBy(x, y).agg(F.min(distance_col).alias("_least"), F.collect_list(F.struct(*found)).alias("_near"))
    tied = F.filter("_near", lambda n: n[distance_col] <= F.col("_least") + F.lit(tolerance))
    return points.join(per_place.select(x, y, F.array_min(tied).alias("_home")), [x, y], "left").select(
        *points.columns, *(F.col(f"_home.{c}").alias(c) for c in found))


def _may_be_nearest(pairs: DataFrame, place: list[str], box: list[str], tolerance: float) -> DataFrame:
    """Of each place's boxes, those that begin no farther away than some other
    one ends, give or take ``tolerance``; ``box`` names the edges of the place's own box."""
    west, south, east, north = (F.col(c) for c in box)
    begins = F.hypot(F.greatest(F.col("_minx") - east, west - F.col("_maxx"), F.lit(0.0)),
                     F.greatest(F.col("_miny") - north, south - F.col("_maxy"), F.lit(0.0)))
    ends = F.hypot(F.greatest(F.abs(east - F.col("_minx")), F.abs(west - F.col("_maxx"))),
                   F.greatest(F.abs(north - F.col("_miny")), F.abs(south - F.col("_maxy"))))
    margin = 1 + 1e-12  # rounding of the two distances
    return (pairs.withColumn("_reach", F.min(ends).over(Window.partitionBy(*place)))
            .where(begins <= F.col("_reach") * margin + tolerance).drop("_reach"))


def _numbered_index(polygons: DataFrame, parts_col: str, cell_size: float) -> DataFrame:
    """The polygon index, checkpointed, with a number and the grid cell of the middle of each box."""
    shared_dir(polygons.sparkSession)
    size = F.lit(float(cell_size))
    return (polygon_index(polygons, parts_col)
            .withColumn("_cx", F.floor((F.col("_minx") / 2 + F.col("_maxx") / 2) / size))
            .withColumn("_cy", F.floor((F.col("_miny") / 2 + F.col("_maxy") / 2) / size))
            .withColumn("_polygon", F.monotonically_increasing_id()).checkpoint())


def _nearest_candidates(places: DataFrame, index: DataFrame, place: list[str], box: list[str],
                        keys: list[str] | None = None, tolerance: float = 0.0) -> DataFrame:
    """Rows of ``places`` with the ``_polygon`` of each indexed polygon that may
    be the nearest one with the same ``keys``.

    Polygons are sorted into grid cells by the centre of their box, and cells
    into ever larger ones, each with the box around its polygons.  Each place
    starts at the one cell that holds everything and goes down level by level,
    keeping only the cells that may hold its nearest polygon.  So a place meets
    few cells of each level and few polygons, and the number of levels grows
    with the logarithm of the polygons' extent.
    """
    keys, kept = keys or [], places.columns
    west, east, south, north = index.agg(F.min("_cx"), F.max("_cx"), F.min("_cy"), F.max("_cy")).first()
    if west is None:
        return places.select("*", F.lit(0).cast("long").alias("_polygon")).where(F.lit(False))

    corners = ["_minx", "_miny", "_maxx", "_maxy"]
    boxes = index.select(*keys, "_polygon", *corners, (F.col("_cx") - west).alias("_cx"), (F.col("_cy") - south).alias("_cy"))
    levels = (max(east - west, north - south).bit_length() + 1) // 2  # a cell covers 4 x 4 of the level below
    near = places.select("*", F.lit(0).cast("long").alias("_px"), F.lit(0).cast("long").alias("_py"))
    for level in reversed(range(levels)):
        cells = (boxes.groupBy(*keys, F.shiftright("_cx", 2 * level).alias("_nx"), F.shiftright("_cy", 2 * level).alias("_ny"))
                 .agg(*(F.min(c).alias(c) for c in corners[:2]), *(F.max(c).alias(c) for c in corners[2:]))
                 .select("*", F.shiftright("_nx", 2).alias("_px"), F.shiftright("_ny", 2).alias("_py")))
        if not keys and levels - level <= 4:  # at most 16 ** 4 cells
            cells = F.broadcast(cells)
        near = _may_be_nearest(near.join(cells, [*keys, "_px", "_py"]), place, box, tolerance).select(
            *kept, F.col("_nx").alias("_px"), F.col("_ny").alias("_py"))
    boxes = boxes.withColumnsRenamed({"_cx": "_px", "_cy": "_py"})
    return _may_be_nearest(near.join(boxes, [*keys, "_px", "_py"]), place, box, tolerance).select(*kept, "_polygon")


def nearest_distance(points: DataFrame, polygons: DataFrame, key: str, cell_size: float,
                     x: str = "x", y: str = "y", parts_col: str = "parts") -> DataFrame:
    """Distance from each point to its nearest polygon, however far away.

    Each distinct location is compared only with the few polygons that may be
    its nearest.  Output: ``key`` and ``nearest_distance`` of every point with
    finite coordinates; the distance is null only if there is no polygon.
    """
    index = _numbered_index(polygons, parts_col, cell_size)
    points = points.select(key, x, y).where(G.finite(F.col(x)) & G.finite(F.col(y)))
    near = _nearest_candidates(points.select(x, y).distinct(), index, [x, y], [x, y, x, y])
    best = (near.join(index.select("_polygon", "_edges", "_nparts"), "_polygon")
            .groupBy(x, y).agg(F.min(G.point_polygon_distance("_edges", "_nparts", x, y)).alias("nearest_distance")))
    return points.join(best, [x, y], "left").select(key, "nearest_distance")


def nearest_polygon(shapes: DataFrame, polygons: DataFrame, by: list[str], order: str, cell_size: float,
                    keys: list[str] | None = None, tolerance: float = 1e-6, parts_col: str = "parts",
                    distance_col: str = "distance") -> DataFrame:
    """For each group of ``shapes`` that agree on ``by``, the one polygon nearest
    to any of them, however far away, among those with the same ``keys`` (some
    of ``by``).

    The distance is between the polygon areas, 0 where they touch or overlap.
    Polygons no farther than ``tolerance`` beyond the nearest one are tied, and
    the smallest value of their column ``order`` wins.  Output: ``by``, the
    polygon's columns without its geometry, and the distance.  Groups without a
    shape or a polygon to compare are absent.
    """
    keys = keys or []
    index = _numbered_index(polygons, parts_col, cell_size)
    own = polygon_index(shapes.select(*by, parts_col), parts_col)
    own = (own.withColumnsRenamed({c: f"_own{c}" for c in _internal(own)})
           .withColumn("_shape", F.monotonically_increasing_id()).checkpoint())
    box = [f"_own{c}" for c in ("_minx", "_miny", "_maxx", "_maxy")]
    near = _nearest_candidates(own.select("_shape", *by, *box), index, by, box, keys, tolerance).select("_shape", "_polygon")
    found = [order, distance_col, *(c for c in polygons.columns if c not in (order, parts_col, *keys))]
    pairs = (near.join(own, "_shape").join(index.drop(*keys), "_polygon")
             .withColumn(distance_col, G.polygon_distance("_own_edges", "_own_nparts", "_own_corners", "_edges", "_nparts", "_corners"))
             .withColumn("_least", F.min(distance_col).over(Window.partitionBy(*by))))
    return (pairs.where(F.col(distance_col) <= F.col("_least") + F.lit(tolerance))
            .groupBy(*by).agg(F.min(F.struct(*found)).alias("_home")).select(*by, "_home.*"))


def point_distance_join(left: DataFrame, right: DataFrame, radius: float, keys: list[str] | None = None,
                        x: str = "x", y: str = "y", right_x: str = "rx", right_y: str = "ry",
                        distance_col: str = "distance") -> DataFrame:
    """Pair points of ``left`` with points of ``right`` within ``radius``
    (inclusive) that agree on ``keys``.

    The grid cell equals the radius, so a partner lies in one of the 3 x 3
    cells around a point.  ``right`` (the smaller side) is replicated into
    those nine cells and ``left`` keeps its own cell; the equi-join on
    (keys, cell) meets each pair once.  ``right`` must name its coordinates
    ``right_x`` / ``right_y``.
    """
    keys = keys or []
    cell = float(radius)
    lp = point_cells(left, x, y, cell)
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    rp = (right.withColumn("_cx", F.explode(F.transform(offsets, lambda d: F.floor(F.col(right_x) / cell) + d)))
          .withColumn("_cy", F.explode(F.transform(offsets, lambda d: F.floor(F.col(right_y) / cell) + d))))
    joined = lp.join(rp, keys + ["_cx", "_cy"])
    d = F.sqrt(F.pow(F.col(x) - F.col(right_x), 2) + F.pow(F.col(y) - F.col(right_y), 2))
    out = joined.withColumn(distance_col, d).where(F.col(distance_col) <= F.lit(float(radius)))
    return out.drop(*_internal(out))


def _side(df: DataFrame, parts_col: str, tag: str) -> DataFrame:
    """Edge list, part count, a vertex of each part and bounding box of each polygon,
    in columns prefixed ``_{tag}``."""
    minx, miny, maxx, maxy = G.bbox(parts_col)
    p = F.col(parts_col)
    return (df.where(p.isNotNull())
            .select("*", G.edge_list(parts_col).alias(f"_{tag}edges"), F.size(p).alias(f"_{tag}np"),
                    F.transform(p, lambda part: part[0][0]).alias(f"_{tag}corners"),
                    minx.alias(f"_{tag}minx"), miny.alias(f"_{tag}miny"),
                    maxx.alias(f"_{tag}maxx"), maxy.alias(f"_{tag}maxy")))


def _box_cells(df: DataFrame, tag: str, cell: float) -> DataFrame:
    return (df.withColumn("_cx", F.explode(_cells(F.col(f"_{tag}minx"), F.col(f"_{tag}maxx"), cell)))
            .withColumn("_cy", F.explode(_cells(F.col(f"_{tag}miny"), F.col(f"_{tag}maxy"), cell))))


def _polygon_pairs(left: DataFrame, right: DataFrame, cell: float, left_parts: str, right_parts: str,
                   meet: Column, margin: float = 0.0) -> DataFrame:
    """Pairs of polygons that pass the test ``meet`` and whose boxes overlap once
    the right one has grown by ``margin``.

    Both sides are replicated to the grid cells their boxes touch; a pair whose
    boxes overlap meets in several cells and is kept only in the cell holding
    the lower-left corner of the overlap, so it appears once.
    """
    check_same_srid(left, left_parts, right, right_parts)
    grown = _side(right, right_parts, "r").withColumns(
        {f"_r{c}": F.col(f"_r{c}") + F.lit(by) for c, by in
         (("minx", -margin), ("miny", -margin), ("maxx", margin), ("maxy", margin))})
    lc, rc = _box_cells(_side(left, left_parts, "l"), "l", cell), _box_cells(grown, "r", cell)
    overlap = ((F.greatest("_lminx", "_rminx") <= F.least("_lmaxx", "_rmaxx"))
               & (F.greatest("_lminy", "_rminy") <= F.least("_lmaxy", "_rmaxy")))
    home = ((F.col("_cx") == F.floor(F.greatest("_lminx", "_rminx") / F.lit(cell)))
            & (F.col("_cy") == F.floor(F.greatest("_lminy", "_rminy") / F.lit(cell))))
    # The conditional keeps the costly test behind the cheap ones.
    pairs = lc.join(rc, ["_cx", "_cy"]).where(F.when(overlap & home, meet))
    return pairs.drop(*_internal(pairs))


_BOTH = ("_ledges", "_lnp", "_lcorners", "_redges", "_rnp", "_rcorners")


def near_polygons_join(left: DataFrame, right: DataFrame, radius: float, cell_size: float, left_parts: str = "parts",
                       right_parts: str = "other_parts") -> DataFrame:
    """Pair polygons of ``left`` and ``right`` whose areas lie within ``radius``
    of each other, one row per pair.  Column names of the two sides must not overlap."""
    near = (G.boundary_distance_sq("_ledges", "_redges") <= F.lit(float(radius) ** 2)) | G.polygons_intersect(*_BOTH)
    return _polygon_pairs(left, right, float(cell_size), left_parts, right_parts, near, float(radius))


def intersects_join(left: DataFrame, right: DataFrame, cell_size: float, left_parts: str = "parts",
                    right_parts: str = "other_parts", how: str = "inner", left_key: str | None = None) -> DataFrame:
    """Pair polygons of ``left`` and ``right`` whose areas intersect
    (touching counts), one row per pair.

    With ``how="left"`` every left row appears, with nulls where nothing
    intersects; the matches are joined back by ``left_key`` so no false
    null rows come from cells without a partner.  Column names of the two
    sides must not overlap.
    """
    hits = _polygon_pairs(left, right, float(cell_size), left_parts, right_parts, G.polygons_intersect(*_BOTH))
    if how == "inner":
        return hits
    if how != "left" or left_key is None:
        raise ValueError("how must be 'inner', or 'left' with a left_key")
    right_cols = [c for c in hits.columns if c not in left.columns]
    return left.join(hits.select(left_key, *right_cols), left_key, "left")
