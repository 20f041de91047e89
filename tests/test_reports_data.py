"""Approximate reports against their exact counts, and composite reports
against Python versions built from the same rows."""

import collections
import math
from decimal import Decimal

import duckdb

from tests.planar_walk import polygons, strictly_inside
from tests.walk import epoch, valid_pos, walk
from tripframe.plans import queries as q


def test_approx_journeys_per_cell(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {(r["cell_x"], r["cell_y"]): r["journeys"] for r in q.grid_ping_density(spark, folder).collect()}
    est = {(r["cell_x"], r["cell_y"]): r["est_journeys"] for r in q.approx_journeys_per_cell(spark, folder).collect()}
    assert est.keys() == exact.keys()
    for cell, n in exact.items():
        assert abs(est[cell] - n) <= 0.05 * n and (est[cell] == 0) == (n == 0)


def test_approx_distinct_journeys_per_day(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = dict(duckdb.sql(f"""
        SELECT strftime(to_timestamp(floor(epoch(try_strptime(capturedTimestamp, '%Y-%m-%dT%H:%M:%S.%g%z')))), '%Y-%m-%d'),
               count(DISTINCT journeyId)
        FROM '{folder}/gps_pings.parquet'
        WHERE journeyId IS NOT NULL AND regexp_full_match(capturedTimestamp,
              '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{3}}[+-][0-9]{{4}}')
          AND try_strptime(capturedTimestamp, '%Y-%m-%dT%H:%M:%S.%g%z') IS NOT NULL
          AND location.latitude IS NOT NULL AND location.longitude IS NOT NULL
          AND NOT isnan(location.latitude) AND NOT isnan(location.longitude)
          AND abs(location.latitude) <= 90 AND abs(location.longitude) <= 180
        GROUP BY 1""").fetchall())
    est = {r["day"]: r["est_journeys"] for r in q.approx_distinct_journeys_per_day(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - n) <= 0.02 * n for d, n in exact.items())


def test_approx_heavy_journeys(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    pings = q.flatten_pings(spark, folder).collect()
    counts = collections.Counter(p["journey_id"] for p in pings)
    total = len(pings)
    got = {r["journey_id"]: r["est_share"] for r in q.approx_heavy_journeys(spark, folder).collect()}
    for j, n in counts.items():
        if j is not None and n / total >= 0.01:
            assert j in got
    for j, share in got.items():
        assert counts[j] / total >= 0.009 and abs(share - counts[j] / total) <= 0.001


def test_approx_trip_length_quantiles(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    lengths = sorted(r["distance_m"] for r in q.make_trips(spark, folder).collect())
    n = len(lengths)
    for r in q.approx_trip_length_quantiles(spark, folder).collect():
        share = sum(1 for x in lengths if x <= r["distance_m"]) / n
        assert r["distance_m"] in lengths and abs(share - r["q"]) <= 0.01 + 1 / n


def test_make_trips_in_region(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    wkt = q.region_wkt(spark, folder)
    polys = polygons(wkt)
    rows = duckdb.sql(f"SELECT journeyId, dataPointId, capturedTimestamp, location FROM "
                      f"'{folder}/gps_pings.parquet'").fetchall()
    groups = collections.defaultdict(list)
    for j, d, t, loc in rows:
        e = epoch(t)
        if e is not None and valid_pos(loc) and strictly_inside(loc["longitude"], loc["latitude"], polys):
            groups[j].append((e, d, loc["longitude"], loc["latitude"]))
    want = collections.Counter()
    for j, pts in groups.items():
        for path, end, dist in walk(pts)[1]:
            want[(j, dist)] += 1
    got = collections.Counter((r["journey_id"], r["distance_m"]) for r in q.make_trips_in_region(spark, folder).collect())
    assert got == want


def _cell(v):
    return math.floor(Decimal(repr(v)) * 1000)


def test_stop_place_clusters(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    stops = q.stop_dwells(spark, folder).collect()
    cells = collections.Counter((_cell(s["lon"]), _cell(s["lat"])) for s in stops)
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for (x, y) in cells:
        for dx in (-1, 0, 1):
            for dy in (-1, 0, 1):
                n = (x + dx, y + dy)
                if n in parent:
                    a, b = find((x, y)), find(n)
                    if a != b:
                        parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for c in cells:
        groups[find(c)].append(c)
    want = {c: (cells[c], min(members)) for members in groups.values() for c in members}
    got = {(r["cell_x"], r["cell_y"]): (r["stops"], (r["place_x"], r["place_y"]))
           for r in q.stop_place_clusters(spark, folder).collect()}
    assert got == want
