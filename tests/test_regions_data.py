"""Region operators on the sample tables against a plain-Python planar oracle."""

import collections
import math

import duckdb

from tests.planar_walk import path_meets, polygons, strictly_inside
from tripframe.plans import queries as q


def _regions(folder):
    rows = duckdb.sql(f"SELECT region_id, name, wkt FROM '{folder}/regions.parquet'").fetchall()
    return {rid: (name, polygons(wkt)) for rid, name, wkt in rows}


def test_region_validation(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    expected = {rid: polys is not None for rid, (_, polys) in _regions(folder).items()}
    got = {r["region_id"]: r["usable"] for r in q.region_validation(spark, folder).collect()}
    assert got == expected


def test_pings_per_region(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    regions = {rid: p for rid, (_, p) in _regions(folder).items() if p is not None}
    pings = duckdb.sql(f"SELECT dataPointId, journeyId, location FROM '{folder}/gps_pings.parquet'").fetchall()
    ids, journeys = collections.defaultdict(set), collections.defaultdict(set)
    for dp, j, loc in pings:
        if loc is None or loc["longitude"] is None or loc["latitude"] is None:
            continue
        x, y = loc["longitude"], loc["latitude"]
        if math.isnan(x) or math.isnan(y):
            continue
        for rid, polys in regions.items():
            if strictly_inside(x, y, polys):
                ids[rid].add(dp)
                if j is not None:
                    journeys[rid].add(j)
    expected = {rid: (len(ids[rid]), len(journeys[rid])) for rid in regions}
    got = {r["region_id"]: (r["pings"], r["journeys"]) for r in q.pings_per_region(spark, folder).collect()}
    assert got == expected


def test_pings_within(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    polys = next(p for name, p in _regions(folder).values() if name == q.REGION_NAME)
    pings = duckdb.sql(f"SELECT dataPointId, location FROM '{folder}/gps_pings.parquet'").fetchall()
    expected = collections.Counter(
        dp for dp, loc in pings if loc is not None and loc["longitude"] is not None and loc["latitude"] is not None
        and not math.isnan(loc["longitude"]) and not math.isnan(loc["latitude"])
        and strictly_inside(loc["longitude"], loc["latitude"], polys))
    got = collections.Counter(r["dataPointId"] for r in q.pings_within(spark, folder).collect())
    assert got == expected


def test_trips_intersecting(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    polys = next(p for name, p in _regions(folder).values() if name == q.REGION_NAME)
    trips = q._trips(spark, folder).collect()
    expected = collections.Counter(
        (t["journey_id"], t["distance_m"]) for t in trips
        if path_meets([(v["lon"], v["lat"]) for v in t["path"]], polys))
    got = collections.Counter((r["journey_id"], r["distance_m"]) for r in q.trips_intersecting(spark, folder).collect())
    assert got == expected


def test_stop_dwells_by_region(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    regions = {rid: p for rid, (_, p) in _regions(folder).items() if p is not None}
    stops = q.stop_dwells(spark, folder).collect()
    expected = {}
    for rid, polys in regions.items():
        inside = [s for s in stops if strictly_inside(s["lon"], s["lat"], polys)]
        expected[rid] = (len(inside), len({s["journey_id"] for s in inside if s["journey_id"] is not None}),
                         sum(s["dwell_s"] for s in inside))
    got = {r["region_id"]: (r["stops"], r["journeys"], r["dwell_s"])
           for r in q.stop_dwells_by_region(spark, folder).collect()}
    assert got == expected
