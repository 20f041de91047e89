"""Multi-region reports and stored-trip checks against plain-Python versions."""

import collections
import re

import duckdb
import pytest

from tests.planar_walk import path_meets, polygons, strictly_inside
from tests.walk import epoch, valid_pos, walk
from tripframe.plans import queries as q


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def regions(folder):
    rows = duckdb.sql(f"SELECT region_id, wkt FROM '{folder}/regions.parquet'").fetchall()
    return {rid: p for rid, p in ((rid, polygons(w)) for rid, w in rows) if p is not None}


@pytest.fixture(scope="module")
def journeys(folder):
    rows = duckdb.sql(f"SELECT journeyId, dataPointId, capturedTimestamp, location FROM "
                      f"'{folder}/gps_pings.parquet'").fetchall()
    groups = collections.defaultdict(list)
    for j, d, t, loc in rows:
        e = epoch(t)
        if e is not None and valid_pos(loc):
            groups[j].append((e, d, loc["longitude"], loc["latitude"]))
    return {j: sorted(p, key=lambda x: (x[0], x[1], x[2], x[3])) for j, p in groups.items()}


@pytest.fixture(scope="module")
def trips(journeys):
    return [(j, path, end, dist) for j, pts in journeys.items() for path, end, dist in walk(pts)[1]]


def test_trips_per_region_and_pairs(spark, folder, regions, trips):
    pairs = collections.Counter()
    per = {rid: [0, 0] for rid in regions}
    for j, path, end, dist in trips:
        for rid, polys in regions.items():
            if path_meets(path, polys):
                pairs[(rid, j, dist)] += 1
                per[rid][0] += 1
                per[rid][1] += dist
    got = {r["region_id"]: [r["trips"], r["distance_m"]] for r in q.trips_per_region(spark, folder).collect()}
    assert got == per
    got_pairs = collections.Counter((r["region_id"], r["journey_id"], r["distance_m"])
                                    for r in q.region_trip_pairs(spark, folder).collect())
    assert got_pairs == pairs


def test_region_entries(spark, folder, regions, journeys):
    want = collections.Counter()
    for j, pts in journeys.items():
        for rid, polys in regions.items():
            prev = False
            for e, d, x, y in pts:
                cur = strictly_inside(x, y, polys)
                if cur and not prev:
                    want[(rid, j)] += 1
                prev = cur
    got = {(r["region_id"], r["journey_id"]): r["entries"] for r in q.region_entries(spark, folder).collect()}
    assert got == dict(want)


def test_od_region_matrix(spark, folder, regions, trips):
    want = collections.Counter()
    for j, path, end, dist in trips:
        origins = [rid for rid, p in regions.items() if strictly_inside(*path[0], p)]
        dests = [rid for rid, p in regions.items() if strictly_inside(*path[-1], p)]
        for o in origins:
            for d in dests:
                want[(o, d)] += 1
    got = {(r["origin_region_id"], r["dest_region_id"]): r["trips"] for r in q.od_region_matrix(spark, folder).collect()}
    assert got == dict(want)


def test_region_scoped_trips(spark, folder, regions, journeys):
    want = collections.Counter()
    for rid, polys in regions.items():
        for j, pts in journeys.items():
            inside = [p for p in pts if strictly_inside(p[2], p[3], polys)]
            for path, end, dist in walk(inside)[1]:
                want[(rid, j, dist)] += 1
    got = collections.Counter((r["region_id"], r["journey_id"], r["distance_m"])
                              for r in q.region_scoped_trips(spark, folder).collect())
    assert got == want


_NUM = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _py_parse(text):
    if text is None:
        return None
    m = re.fullmatch(r"\s*([A-Za-z]+)\s*(.*?)\s*", text, flags=re.S)
    if not m:
        return None
    kind, body = m.group(1).upper(), m.group(2)
    if kind not in ("LINESTRING", "POINT"):
        return None
    if body.upper() == "EMPTY":
        return []
    if not (body.startswith("(") and body.endswith(")")) or "(" in body[1:-1] or ")" in body[1:-1]:
        return None
    pts = []
    for pair in body[1:-1].split(","):
        if not re.fullmatch(rf"\s*{_NUM}\s+{_NUM}\s*", pair):
            return None
        x, y = pair.split()
        pts.append((float(x), float(y)))
    if kind == "POINT" and len(pts) != 1:
        return None
    return pts


def test_long_trips_in_region(spark, folder, trips):
    polys = polygons(q.region_wkt(spark, folder))
    want = collections.Counter((j, dist) for j, path, end, dist in trips if dist > 1000 and path_meets(path, polys))
    got = collections.Counter((r["journey_id"], r["distance_m"]) for r in q.long_trips_in_region(spark, folder).collect())
    assert got == want
