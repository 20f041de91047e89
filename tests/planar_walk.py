"""Plain-Python planar tests used as an oracle for the region operators."""

from __future__ import annotations

import re

NUM = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def polygons(wkt):
    """Polygons as lists of rings of (x, y), or None when the text is not a usable region."""
    if wkt is None:
        return None
    m = re.fullmatch(r"\s*([A-Za-z]+)\s*(.*?)\s*", wkt, flags=re.S)
    kind, body = m.group(1).upper(), re.sub(r"\s+", " ", m.group(2))
    if kind not in ("POLYGON", "MULTIPOLYGON") or body.upper() == "EMPTY":
        return None
    depth, groups, cur = 0, [], ""
    for ch in body:
        if ch == "(":
            depth += 1
            if (kind == "POLYGON" and depth == 2) or (kind == "MULTIPOLYGON" and depth == 3):
                cur = ""
                continue
        if ch == ")":
            if (kind == "POLYGON" and depth == 2) or (kind == "MULTIPOLYGON" and depth == 3):
                groups.append((cur, depth))
            depth -= 1
            continue
        cur += ch
    rings = [[tuple(float(v) for v in p.split()) for p in g.split(",")] for g, _ in groups]
    if any(len(r) < 4 or r[0] != r[-1] for r in rings):
        return None
    if kind == "POLYGON":
        return [rings]
    # Rings of a multipolygon are grouped by the parentheses around each polygon.
    out, i = [], 0
    for poly in re.findall(r"\(\s*(\(.*?\))\s*\)", re.sub(r"\s+", "", body)[1:-1]):
        n = poly.count("(")
        out.append(rings[i:i + n])
        i += n
    return out


def coordinates(wkt):
    """Vertices of LINESTRING or POINT text, or None when it is neither."""
    m = re.fullmatch(r"\s*([A-Za-z]+)\s*(EMPTY|\(([^()]*)\))\s*", wkt or "", flags=re.S | re.I)
    if not m or m.group(1).upper() not in ("LINESTRING", "POINT"):
        return None
    if m.group(3) is None:
        return []
    pairs = m.group(3).split(",")
    if not all(re.fullmatch(rf"\s*{NUM}\s+{NUM}\s*", p) for p in pairs) or (m.group(1).upper() == "POINT" and len(pairs) > 1):
        return None
    return [tuple(float(v) for v in p.split()) for p in pairs]


def _cross(ax, ay, bx, by, cx, cy):
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _on_segment(px, py, a, b):
    return (_cross(a[0], a[1], b[0], b[1], px, py) == 0 and min(a[0], b[0]) <= px <= max(a[0], b[0])
            and min(a[1], b[1]) <= py <= max(a[1], b[1]))


def _parity(px, py, rings):
    inside = False
    for r in rings:
        for a, b in zip(r, r[1:]):
            if (a[1] > py) != (b[1] > py):
                x = a[0] + (py - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
                if px < x:
                    inside = not inside
    return inside


def strictly_inside(px, py, polys):
    for rings in polys:
        if any(_on_segment(px, py, a, b) for r in rings for a, b in zip(r, r[1:])):
            continue
        if _parity(px, py, rings):
            return True
    return False


def _seg_meet(p1, p2, q1, q2):
    def sgn(v):
        return (v > 0) - (v < 0)
    o1 = sgn(_cross(*p1, *p2, *q1))
    o2 = sgn(_cross(*p1, *p2, *q2))
    o3 = sgn(_cross(*q1, *q2, *p1))
    o4 = sgn(_cross(*q1, *q2, *p2))
    if o1 * o2 < 0 and o3 * o4 < 0:
        return True
    return (_on_segment(*q1, p1, p2) or _on_segment(*q2, p1, p2) or _on_segment(*p1, q1, q2)
            or _on_segment(*p2, q1, q2))


def path_meets(path, polys):
    if not path:
        return False
    for rings in polys:
        x, y = path[0]
        if _parity(x, y, rings) or any(_on_segment(x, y, a, b) for r in rings for a, b in zip(r, r[1:])):
            return True
        for p1, p2 in zip(path, path[1:]):
            if any(_seg_meet(p1, p2, a, b) for r in rings for a, b in zip(r, r[1:])):
                return True
    return False
