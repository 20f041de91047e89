"""Planar region tests on (longitude, latitude) as built-in column expressions.

A region is a POLYGON or MULTIPOLYGON (holes allowed).  Two tests are used:

* strict containment of a point: for some polygon, a ray from the point
  crosses the polygon's rings an odd number of times and the point lies on
  none of its edges (so edges, vertices and holes are out);
* a path *meets* the closed region: its first vertex is inside or on the
  boundary, or one of its segments crosses or touches an edge.

Every primitive accepts plain floats or Columns for the edge coordinates.  A
region passed as a job argument becomes literal floats, so the test unrolls
into plain arithmetic inside whole-stage code generation; regions read from a
table stay columns and run through higher-order functions.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe.functions.binding import bind
from tripframe.functions.wkt import NUMBER_REGEX

EDGE_TYPE = T.StructType([T.StructField(n, T.DoubleType()) for n in ("x1", "y1", "x2", "y2")])
POLYGON_EDGES_TYPE = T.StructType([
    T.StructField("edges", T.ArrayType(EDGE_TYPE)),
    T.StructField("min_x", T.DoubleType()),
    T.StructField("min_y", T.DoubleType()),
    T.StructField("max_x", T.DoubleType()),
    T.StructField("max_y", T.DoubleType()),
])
REGION_EDGES_TYPE = T.ArrayType(POLYGON_EDGES_TYPE)

_WKT_TYPES = ("POINT", "LINESTRING", "POLYGON", "MULTIPOINT", "MULTILINESTRING", "MULTIPOLYGON",
              "GEOMETRYCOLLECTION")


def _lo(a, b):
    if isinstance(a, Column) or isinstance(b, Column):
        return F.least(F.lit(a) if not isinstance(a, Column) else a, F.lit(b) if not isinstance(b, Column) else b)
    return min(a, b)


def _hi(a, b):
    if isinstance(a, Column) or isinstance(b, Column):
        return F.greatest(F.lit(a) if not isinstance(a, Column) else a, F.lit(b) if not isinstance(b, Column) else b)
    return max(a, b)


def _cross(ax, ay, bx, by, cx, cy):
    """z of (b - a) x (c - a): > 0 when c is left of the directed line a->b."""
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def ray_crosses(px: Column, py: Column, x1, y1, x2, y2) -> Column:
    """Whether the ray from (px, py) towards +x crosses the edge (half-open in y)."""
    cross = _cross(x1, y1, x2, y2, px, py)
    if not isinstance(y1, Column) and not isinstance(y2, Column):
        if y1 < y2:
            return (py >= y1) & (py < y2) & (cross > 0)
        if y2 < y1:
            return (py >= y2) & (py < y1) & (cross < 0)
        return F.lit(False)
    up = (py >= y1) & (py < y2)
    down = (py >= y2) & (py < y1)
    return (up & (cross > 0)) | (down & (cross < 0))


def on_edge(px: Column, py: Column, x1, y1, x2, y2) -> Column:
    """Whether (px, py) lies on the closed edge (x1, y1)-(x2, y2)."""
    in_box = (px >= _lo(x1, x2)) & (px <= _hi(x1, x2)) & (py >= _lo(y1, y2)) & (py <= _hi(y1, y2))
    return in_box & (_cross(x1, y1, x2, y2, px, py) == 0)


def segments_meet(ax, ay, bx, by, cx, cy, dx, dy) -> Column:
    """Whether closed segments a-b and c-d share a point (touching and overlap count).

    The bounding boxes are compared first, so most far-apart pairs cost four
    comparisons; the orientation signs settle the rest, collinear cases included.
    """
    boxes = ((_hi(ax, bx) >= _lo(cx, dx)) & (_hi(cx, dx) >= _lo(ax, bx))
             & (_hi(ay, by) >= _lo(cy, dy)) & (_hi(cy, dy) >= _lo(ay, by)))
    o1 = F.signum(_as_col(_cross(ax, ay, bx, by, cx, cy)))
    o2 = F.signum(_as_col(_cross(ax, ay, bx, by, dx, dy)))
    o3 = F.signum(_as_col(_cross(cx, cy, dx, dy, ax, ay)))
    o4 = F.signum(_as_col(_cross(cx, cy, dx, dy, bx, by)))
    return boxes & (o1 * o2 <= 0) & (o3 * o4 <= 0)


def _as_col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


# ---------------------------------------------------------------------------
# Regions given as WKT text arguments (parsed once, on the caller's side).
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class Polygon:
    """One polygon: its edges over all rings, and its envelope."""

    edges: tuple[tuple[float, float, float, float], ...]
    min_x: float
    min_y: float
    max_x: float
    max_y: float


def _ring_points(text: str) -> list[tuple[float, float]]:
    points = []
    for pair in text.split(","):
        parts = pair.split()
        if len(parts) != 2 or not all(re.fullmatch(NUMBER_REGEX, p) for p in parts):
            raise ValueError(f"bad coordinate pair {pair!r}")
        points.append((float(parts[0]), float(parts[1])))
    return points


def _polygon_from_rings(rings: list[list[tuple[float, float]]]) -> Polygon:
    edges = []
    for ring in rings:
        if len(ring) < 4 or ring[0] != ring[-1]:
            raise ValueError("every ring needs at least 4 points and must be closed")
        edges.extend((a[0], a[1], b[0], b[1]) for a, b in zip(ring, ring[1:]))
    xs = [p[0] for r in rings for p in r]
    ys = [p[1] for r in rings for p in r]
    return Polygon(tuple(edges), min(xs), min(ys), max(xs), max(ys))


def parse_region_wkt(wkt: str) -> list[Polygon]:
    """Parse a POLYGON or MULTIPOLYGON argument into polygons with their edges."""
    m = re.fullmatch(r"\s*([A-Za-z]+)\s*(.*?)\s*", wkt, flags=re.S)
    if not m:
        raise ValueError("region is not WKT text")
    kind, body = m.group(1).upper(), re.sub(r"\s*([(),])\s*", r"\1", m.group(2))
    # Each polygon as the text between its outer parentheses: "x y,...),(x y,...".
    if kind == "POLYGON" and body.startswith("((") and body.endswith("))"):
        groups = [body[2:-2]]
    elif kind == "MULTIPOLYGON" and body.startswith("(((") and body.endswith(")))"):
        groups = body[3:-3].split(")),((")
    else:
        raise ValueError(f"region must be a non-empty POLYGON or MULTIPOLYGON, got {kind}")
    polygons = []
    for g in groups:
        rings_text = g.split("),(")
        if any("(" in r or ")" in r for r in rings_text):
            raise ValueError("malformed polygon text")
        polygons.append(_polygon_from_rings([_ring_points(r) for r in rings_text]))
    return polygons


def region_envelope(polygons: list[Polygon]) -> tuple[float, float, float, float]:
    return (min(p.min_x for p in polygons), min(p.min_y for p in polygons),
            max(p.max_x for p in polygons), max(p.max_y for p in polygons))


def literal_region(polygons: list[Polygon]) -> Column:
    """A region as one constant in the layout of ``parse_region_column``'s polygons.

    It is given as JSON text, which Spark reads once while planning, so a region of
    thousands of edges adds no expressions to the plan."""
    text = json.dumps([{"edges": [dict(zip(("x1", "y1", "x2", "y2"), e)) for e in p.edges], "min_x": p.min_x,
                        "min_y": p.min_y, "max_x": p.max_x, "max_y": p.max_y} for p in polygons])
    return F.from_json(F.lit(text), "array<struct<edges:array<struct<x1:double,y1:double,x2:double,y2:double>>,"
                                    "min_x:double,min_y:double,max_x:double,max_y:double>>")


def point_strictly_inside(lon: Column, lat: Column, polygons: list[Polygon]) -> Column:
    """Strict interior test of a point against a literal region; null positions are out."""
    return point_strictly_inside_col(lon, lat, literal_region(polygons))


def path_segments(path: Column) -> Column:
    """Consecutive vertex pairs of a path as ``struct<a, b>``; empty below two vertices."""
    n = F.size(path)
    return F.when(n >= 2, F.zip_with(
        F.slice(path, 1, F.greatest(n - 1, F.lit(1))),
        F.slice(path, 2, F.greatest(n - 1, F.lit(1))),
        lambda a, b: F.struct(a.alias("a"), b.alias("b")),
    )).otherwise(F.array().cast("array<struct<a:struct<lon:double,lat:double>,b:struct<lon:double,lat:double>>>"))


def path_meets(path: Column, polygons: list[Polygon]) -> Column:
    """Whether a path shares a point with the closed literal region."""
    return path_meets_col(path, literal_region(polygons))


# ---------------------------------------------------------------------------
# Regions held in a table column (array of polygons with edges).
# ---------------------------------------------------------------------------

def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _points(ring_text: Column) -> Column:
    pairs = F.split(ring_text, ",")
    ok = F.forall(pairs, lambda p: p.rlike(rf"^\s*{NUMBER_REGEX}\s+{NUMBER_REGEX}\s*$"))
    pts = F.transform(pairs, lambda p: F.struct(
        F.get(F.split(_strip(p), r"\s+"), 0).cast("double").alias("x"),
        F.get(F.split(_strip(p), r"\s+"), 1).cast("double").alias("y")))
    return F.when(ok, pts)


def parse_region_column(wkt: Column) -> Column:
    """Parse region WKT text into ``struct<reason, polygons>``.

    ``reason`` is null for a usable region, else the first of null_wkt,
    bad_text, not_polygon, empty, unclosed_ring.  ``polygons`` holds, per
    polygon, its edges over all rings and its envelope.
    """
    kind = F.upper(F.regexp_extract(wkt, r"^\s*([A-Za-z]+)", 1))
    head = F.regexp_extract(wkt, r"^\s*[A-Za-z]+", 0)
    body = _strip(F.substring(wkt, F.length(head) + 1, F.greatest(F.length(wkt) - F.length(head), F.lit(0))))
    norm = F.regexp_replace(body, r"\s*([(),])\s*", "$1")
    is_empty = F.upper(norm) == "EMPTY"
    # Each polygon as the text between its outer parentheses: "x y,...),(x y,...".
    poly_groups = (F.when((kind == "POLYGON") & norm.startswith("((") & norm.endswith("))"),
                          F.array(F.substring(norm, 3, F.greatest(F.length(norm) - 4, F.lit(0)))))
                   .when((kind == "MULTIPOLYGON") & norm.startswith("(((") & norm.endswith(")))"),
                         F.split(F.substring(norm, 4, F.greatest(F.length(norm) - 6, F.lit(0))), r"\)\),\(\(")))
    rings = F.transform(poly_groups, lambda g: F.transform(F.split(g, r"\),\("), lambda r: _points(r)))
    parsed_ok = poly_groups.isNotNull() & F.forall(rings, lambda rs: rs.isNotNull() & F.forall(rs, lambda r: r.isNotNull()))
    closed = F.forall(rings, lambda rs: F.forall(rs, lambda r: (F.size(r) >= 4) & (
        (F.get(r, 0)["x"] == F.get(r, F.size(r) - 1)["x"]) & (F.get(r, 0)["y"] == F.get(r, F.size(r) - 1)["y"]))))
    point = rf"{NUMBER_REGEX}(?:\s++{NUMBER_REGEX})++"
    points = rf"\(++{point}(?:\)*+,\(*+{point})*+\)++"
    parts = rf"\((?:,?[A-Za-z]++\s*+(?:EMPTY|{points}))++\)?"
    generic_ok = (F.coalesce(kind.isin(*_WKT_TYPES), F.lit(False))
                  & (is_empty | norm.rlike(rf"\A(?:{points}|{parts})\z")))
    reason = (F.when(wkt.isNull(), F.lit("null_wkt"))
              .when(~generic_ok, F.lit("bad_text"))
              .when(~kind.isin("POLYGON", "MULTIPOLYGON"), F.lit("not_polygon"))
              .when(is_empty, F.lit("empty"))
              .when(~parsed_ok, F.lit("bad_text"))
              .when(~closed, F.lit("unclosed_ring")))
    polygons = F.transform(rings, lambda rs: F.struct(
        F.flatten(F.transform(rs, lambda r: F.transform(
            F.slice(r, 1, F.greatest(F.size(r) - 1, F.lit(0))),
            lambda p, i: F.struct(p["x"].alias("x1"), p["y"].alias("y1"),
                                  F.get(r, i + 1)["x"].alias("x2"), F.get(r, i + 1)["y"].alias("y2"))))).alias("edges"),
        F.array_min(F.flatten(F.transform(rs, lambda r: F.transform(r, lambda p: p["x"])))).alias("min_x"),
        F.array_min(F.flatten(F.transform(rs, lambda r: F.transform(r, lambda p: p["y"])))).alias("min_y"),
        F.array_max(F.flatten(F.transform(rs, lambda r: F.transform(r, lambda p: p["x"])))).alias("max_x"),
        F.array_max(F.flatten(F.transform(rs, lambda r: F.transform(r, lambda p: p["y"])))).alias("max_y"),
    ))
    return F.struct(reason.alias("reason"), F.when(reason.isNull(), polygons).alias("polygons"))


def _edge_terms(e: Column) -> tuple[Column, Column, Column, Column]:
    return e["x1"], e["y1"], e["x2"], e["y2"]


def point_strictly_inside_col(lon: Column, lat: Column, polygons: Column) -> Column:
    """Strict interior test of a point against a region held in a column."""
    def inside(poly: Column) -> Column:
        box = (lon >= poly["min_x"]) & (lon <= poly["max_x"]) & (lat >= poly["min_y"]) & (lat <= poly["max_y"])
        crossings = F.aggregate(poly["edges"], F.lit(0),
                                lambda acc, e: acc + ray_crosses(lon, lat, *_edge_terms(e)).cast("int"))
        touching = F.exists(poly["edges"], lambda e: on_edge(lon, lat, *_edge_terms(e)))
        return box & (crossings % 2 == 1) & ~touching
    return F.coalesce(F.exists(polygons, inside) & ~F.isnan(lon) & ~F.isnan(lat), F.lit(False))


def path_meets_col(path: Column, polygons: Column) -> Column:
    """Whether a path shares a point with the closed region held in a column."""
    return bind(path, lambda p: _path_meets_col(p, polygons))


def _path_meets_col(path: Column, polygons: Column) -> Column:
    first = F.get(path, 0)
    segs = path_segments(path)

    def meets(poly: Column) -> Column:
        lons = F.transform(path, lambda p: p["lon"])
        lats = F.transform(path, lambda p: p["lat"])
        overlaps = ((F.array_max(lons) >= poly["min_x"]) & (F.array_min(lons) <= poly["max_x"])
                    & (F.array_max(lats) >= poly["min_y"]) & (F.array_min(lats) <= poly["max_y"]))
        fx, fy = first["lon"], first["lat"]
        crossings = F.aggregate(poly["edges"], F.lit(0),
                                lambda acc, e: acc + ray_crosses(fx, fy, *_edge_terms(e)).cast("int"))
        first_in = (crossings % 2 == 1) | F.exists(poly["edges"], lambda e: on_edge(fx, fy, *_edge_terms(e)))
        crossing = F.exists(segs, lambda s: F.exists(poly["edges"], lambda e: segments_meet(
            s["a"]["lon"], s["a"]["lat"], s["b"]["lon"], s["b"]["lat"], *_edge_terms(e))))
        return overlaps & (first_in | crossing)
    return F.coalesce((F.size(path) >= 1) & F.exists(polygons, meets), F.lit(False))
