"""Planar geometry as Spark column expressions.

Coordinates are feet in one state-plane system, so plain Euclidean geometry
is exact enough.  A polygon is ``array<array<array<array<double>>>>``: parts,
then rings (outer ring first, then holes), then ``[x, y]`` vertices with the
closing vertex repeated, as GeoJSON writes them.

For joins a polygon is also flattened into an *edge list*,
``array<struct<p, ax, ay, bx, by, dx, dy, l2>>``: ``p`` is the part index,
``(ax, ay)`` to ``(bx, by)`` the edge, ``(dx, dy)`` its direction and ``l2``
its squared length.  Edge lists are built once per polygon on the small side
of a join, and the per-pair tests below only read them.

All expressions use Spark's higher-order functions (``transform``,
``aggregate``, ``exists``) so they run in the JVM; there is no Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

POLYGON_JSON = "struct<type:string,coordinates:array<array<array<double>>>>"
MULTIPOLYGON_JSON = "struct<type:string,coordinates:array<array<array<array<double>>>>>"

# Number of vertices of a buffer polygon around a point.
BUFFER_VERTICES = 64

# Margin in feet within which a polygon touching a buffer counts as touching.
TOUCH_TOLERANCE = 1e-7


def parse_polygon_json(c: Column) -> Column:
    """GeoJSON Polygon or MultiPolygon text to parts; null for any other type
    or text that does not parse.  Validity is checked by ``polygon_is_valid``."""
    poly = F.from_json(c, POLYGON_JSON)
    multi = F.from_json(c, MULTIPOLYGON_JSON)
    return (F.when(poly["type"] == "Polygon", F.array(poly["coordinates"]))
            .when(poly["type"] == "MultiPolygon", multi["coordinates"]))


def _valid_vertex(v: str) -> str:
    return (f"({v} IS NOT NULL AND size({v}) >= 2 AND {v}[0] IS NOT NULL AND {v}[1] IS NOT NULL"
            f" AND NOT isnan({v}[0]) AND NOT isnan({v}[1]))")


def polygon_is_valid(parts: str) -> Column:
    """True when every part has an outer ring and every ring has at least four
    usable vertices and is closed."""
    ring_ok = (f"r IS NOT NULL AND size(r) >= 4 AND forall(r, v -> {_valid_vertex('v')})"
               " AND r[0][0] = r[size(r) - 1][0] AND r[0][1] = r[size(r) - 1][1]")
    expr = (f"{parts} IS NOT NULL AND size({parts}) > 0 AND forall({parts}, p -> p IS NOT NULL"
            f" AND size(p) > 0 AND forall(p, r -> {ring_ok}))")
    return F.coalesce(F.expr(expr), F.lit(False))


def vertex_count(parts: str) -> Column:
    """Number of vertices over all rings, closing vertices included."""
    return F.expr(f"aggregate({parts}, 0, (a, p) -> a + aggregate(p, 0, (b, r) -> b + size(r)))")


def edge_list(parts: str) -> Column:
    """Flatten a polygon into its edge list (see the module docstring)."""
    edge = ("named_struct('p', pi, 'ax', r[i][0], 'ay', r[i][1], 'bx', r[i + 1][0], 'by', r[i + 1][1],"
            " 'dx', r[i + 1][0] - r[i][0], 'dy', r[i + 1][1] - r[i][1],"
            " 'l2', (r[i + 1][0] - r[i][0]) * (r[i + 1][0] - r[i][0])"
            " + (r[i + 1][1] - r[i][1]) * (r[i + 1][1] - r[i][1]))")
    return F.expr(f"flatten(transform({parts}, (p, pi) -> flatten(transform(p, r ->"
                  f" transform(sequence(0, size(r) - 2), i -> {edge})))))")


def _coords(parts: str, k: int) -> str:
    return f"flatten(flatten(transform({parts}, p -> transform(p, r -> transform(r, v -> v[{k}])))))"


def bbox(parts: str) -> list[Column]:
    """``[minx, miny, maxx, maxy]`` of all vertices."""
    return [F.expr(f"array_min({_coords(parts, 0)})"), F.expr(f"array_min({_coords(parts, 1)})"),
            F.expr(f"array_max({_coords(parts, 0)})"), F.expr(f"array_max({_coords(parts, 1)})")]


def _ring_area(r: str) -> str:
    # Shoelace formula on coordinates relative to the first vertex, which
    # keeps the products small for large state-plane coordinates.
    return (f"abs(0.5D * aggregate(sequence(0, size({r}) - 2), 0D, (s, i) -> s"
            f" + ({r}[i][0] - {r}[0][0]) * ({r}[i + 1][1] - {r}[0][1])"
            f" - ({r}[i + 1][0] - {r}[0][0]) * ({r}[i][1] - {r}[0][1])))")


def polygon_area(parts: str) -> Column:
    """Area: per part, the outer ring's area minus its holes' areas, whatever
    the ring orientation."""
    return F.expr(f"aggregate({parts}, 0D, (acc, p) -> acc + {_ring_area('p[0]')}"
                  f" - aggregate(slice(p, 2, size(p) - 1), 0D, (h, q) -> h + {_ring_area('q')}))")


def _edge_d2(e: str, px: str, py: str) -> str:
    """Squared distance from (px, py) to edge ``e``."""
    rx, ry = f"({px} - {e}.ax)", f"({py} - {e}.ay)"
    t = (f"(CASE WHEN {e}.l2 = 0 THEN 0D ELSE greatest(0D, least(1D,"
         f" ({rx} * {e}.dx + {ry} * {e}.dy) / {e}.l2)) END)")
    return f"(power({t} * {e}.dx - {rx}, 2) + power({t} * {e}.dy - {ry}, 2))"


def edge_distance_sq(edges: str, px: str, py: str) -> Column:
    """Smallest squared distance from a point to any edge of the polygon."""
    return F.expr(f"array_min(transform({edges}, e -> {_edge_d2('e', px, py)}))")


def _inside(edges: str, n_parts: str, px: str, py: str) -> str:
    crosses = (f"e.p = k AND ((e.ay > {py}) <> (e.by > {py}))"
               f" AND {px} < e.ax + ({py} - e.ay) * e.dx / e.dy")
    return f"exists(sequence(0, {n_parts} - 1), k -> size(filter({edges}, e -> {crosses})) % 2 = 1)"


def point_inside(edges: str, n_parts: str, px: str, py: str) -> Column:
    """Even-odd ray crossing per part: inside a part's outer ring and outside
    its holes.  Points on the boundary are caught by the edge distance."""
    return F.expr(_inside(edges, n_parts, px, py))


def point_polygon_distance(edges: str, n_parts: str, px: str, py: str) -> Column:
    """Distance from a point to the polygon area: 0 inside, else to the
    nearest edge.  Points in a hole are outside."""
    return (F.when(point_inside(edges, n_parts, px, py), F.lit(0.0))
            .otherwise(F.sqrt(edge_distance_sq(edges, px, py))))


def buffer_normals(n: int = BUFFER_VERTICES) -> str:
    """Outward unit normals of the edges of a regular ``n``-gon whose vertices
    lie at angles ``k * 360 / n`` degrees from due east, as a SQL literal."""
    items = []
    for k in range(n):
        phi = (2 * k + 1) * math.pi / n
        items.append(f"named_struct('c', {math.cos(phi)!r}D, 's', {math.sin(phi)!r}D)")
    return "array(" + ", ".join(items) + ")"


def buffer_intersects(edges: str, distance: str, px: str, py: str, radius: float,
                      n: int = BUFFER_VERTICES) -> Column:
    """Does the polygon intersect (touching counts) the ``n``-gon buffer of
    radius ``radius`` around (px, py)?

    ``distance`` is the point-to-polygon distance.  The buffer contains its
    inscribed circle and lies inside the full circle, so only distances
    between the two radii need the exact test: clip each polygon edge against
    the buffer's half-planes (Cyrus-Beck) and keep the pair if any edge keeps
    a piece.  Inside that band the point is outside the polygon, so an edge
    must meet the buffer for the two to intersect.
    """
    h = radius * math.cos(math.pi / n)
    normals = buffer_normals(n)
    # Touching counts: a polygon vertex exactly on a buffer edge must not be
    # lost to rounding in the normals, so the half-planes get a margin far
    # below any measurement precision.
    num = f"(nv.c * (e.ax - {px}) + nv.s * (e.ay - {py}) - {h + TOUCH_TOLERANCE!r}D)"
    den = "(nv.c * e.dx + nv.s * e.dy)"
    step = (f"CASE WHEN {den} = 0 THEN named_struct('t0', acc.t0, 't1', acc.t1, 'ok', acc.ok AND {num} <= 0)"
            f" WHEN {den} > 0 THEN named_struct('t0', acc.t0, 't1', least(acc.t1, -{num} / {den}), 'ok', acc.ok)"
            f" ELSE named_struct('t0', greatest(acc.t0, -{num} / {den}), 't1', acc.t1, 'ok', acc.ok) END")
    clip = (f"exists({edges}, e -> aggregate({normals}, named_struct('t0', 0D, 't1', 1D, 'ok', true),"
            f" (acc, nv) -> {step}, acc -> acc.ok AND acc.t0 <= acc.t1))")
    return F.expr(f"CASE WHEN {distance} <= {h!r}D THEN true WHEN {distance} > {float(radius)!r}D THEN false"
                  f" ELSE {clip} END")


def finite(c: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def buffer_polygon(x: Column, y: Column, radius: float, n: int = BUFFER_VERTICES) -> Column:
    """The ``n``-gon buffer of a point as a one-part polygon: vertices at
    distance ``radius`` at angles ``k * 360 / n`` degrees from due east,
    counter-clockwise, ring closed with the first vertex."""
    offsets = [(radius * math.cos(2 * math.pi * k / n), radius * math.sin(2 * math.pi * k / n))
               for k in range(n)]
    offsets.append(offsets[0])
    lit = F.array(*[F.array(F.lit(dx), F.lit(dy)) for dx, dy in offsets])
    ring = F.transform(lit, lambda o: F.array(x + o[0], y + o[1]))
    return F.array(F.array(ring))


def edges_cross(left_edges: str, right_edges: str) -> Column:
    """True when some edge of one edge list meets (touching counts) some edge
    of the other: both orientation tests straddle or touch and the edges'
    boxes overlap, which also settles collinear edges."""
    box = ("greatest(least(a.ax, a.bx), least(b.ax, b.bx)) <= least(greatest(a.ax, a.bx), greatest(b.ax, b.bx))"
           " AND greatest(least(a.ay, a.by), least(b.ay, b.by)) <= least(greatest(a.ay, a.by), greatest(b.ay, b.by))")
    d1 = "(b.dx * (a.ay - b.ay) - b.dy * (a.ax - b.ax))"
    d2 = "(b.dx * (a.by - b.ay) - b.dy * (a.bx - b.ax))"
    d3 = "(a.dx * (b.ay - a.ay) - a.dy * (b.ax - a.ax))"
    d4 = "(a.dx * (b.by - a.ay) - a.dy * (b.bx - a.ax))"
    cross = f"{box} AND {d1} * {d2} <= 0 AND {d3} * {d4} <= 0"
    return F.expr(f"exists({left_edges}, a -> exists({right_edges}, b -> {cross}))")


def polygons_intersect(left_edges: str, left_parts: str, left_corners: str,
                       right_edges: str, right_parts: str, right_corners: str) -> Column:
    """Two polygon areas intersect (touching counts) when their boundaries
    meet or one holds a part of the other; ``*_corners`` names an array with
    one vertex [x, y] of each part."""
    return (edges_cross(left_edges, right_edges)
            | F.expr(f"exists({left_corners}, v -> {_inside(right_edges, right_parts, 'v[0]', 'v[1]')})")
            | F.expr(f"exists({right_corners}, v -> {_inside(left_edges, left_parts, 'v[0]', 'v[1]')})"))


def boundary_distance_sq(left_edges: str, right_edges: str) -> Column:
    """Smallest squared distance between two boundaries that do not cross: it
    lies between a vertex of one and an edge of the other."""
    def nearest(vertices: str, edges: str) -> str:
        return f"array_min(transform({vertices}, v -> array_min(transform({edges}, e -> {_edge_d2('e', 'v.ax', 'v.ay')}))))"
    return F.expr(f"least({nearest(left_edges, right_edges)}, {nearest(right_edges, left_edges)})")


def polygon_distance(left_edges: str, left_parts: str, left_corners: str,
                     right_edges: str, right_parts: str, right_corners: str) -> Column:
    """Distance between two polygon areas, 0 where they touch or overlap; the
    arguments are those of ``polygons_intersect``."""
    meet = polygons_intersect(left_edges, left_parts, left_corners, right_edges, right_parts, right_corners)
    return F.when(meet, F.lit(0.0)).otherwise(F.sqrt(boundary_distance_sq(left_edges, right_edges)))
