"""Released parts of trips against a comparison of every vertex with every hidden place."""

import collections

import duckdb
import numpy as np
import pytest

from tests.planar_walk import coordinates
from tests.walk import R, ecef, epoch, flat_m, valid_pos, walk
from tripframe.operators.sharing import shareable_trips
from tripframe.plans import queries as q


def _expected(rows, radius=500.0):
    journeys, hidden, trips = collections.defaultdict(list), collections.defaultdict(set), []
    for j, *point in rows:
        journeys[j].append(tuple(point))
    for j, points in journeys.items():
        vehicle, points = None if j is None else j.strip(" ").lower(), sorted(points)
        path, run = [], 0
        found = []
        for i, role in enumerate(walk(points)[0]):
            if role == "start":
                path = []
                found.append(path)
            if role in ("start", "move"):
                path.append(points[i])
            if i and points[i][2:] != points[i - 1][2:]:
                run = i
            if points[i][0] - points[run][0] >= 300:
                hidden[vehicle].add(points[i][2:])
        for path in found:
            if len(path) > 1 and flat_m([p[2:] for p in path]) > 0:
                trips.append((vehicle, path))
                hidden[vehicle] |= {path[0][2:], path[-1][2:]}
    places = {v: np.array([ecef(lat, lon) for lon, lat in p]) for v, p in hidden.items()}
    out = []
    for vehicle, path in trips:
        part = []
        for p in [*path, None]:
            if p is not None:
                chord = np.sqrt(((places[vehicle] - np.array(ecef(p[3], p[2]))) ** 2).sum(axis=1)).min()
                if 2 * R * np.arcsin(min(1.0, chord / (2 * R))) >= radius:
                    part.append(p)
                    continue
            xy = [v[2:] for v in part]
            if len(part) > 1 and flat_m(xy) > 0:
                out.append((xy, part[-1][0] // 3600 * 3600, flat_m(xy)))
            part = []
    return sorted(out)


def _got(df):
    return sorted((coordinates(r.wkt), r.epoch, r.distance_m) for r in df.selectExpr("*", "unix_seconds(hour_start) AS epoch").collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parts_of_the_sample_trips(spark, data_dir, scale):
    rows = duckdb.sql(f"SELECT journeyId, capturedTimestamp, dataPointId, location FROM '{data_dir}/{scale}/gps_pings.parquet'").fetchall()
    want = _expected([(j, epoch(t), d, p["longitude"], p["latitude"]) for j, t, d, p in rows if epoch(t) is not None and valid_pos(p)])
    assert _got(q.shareable_trips(spark, f"{data_dir}/{scale}")) == want


def test_long_drives_with_a_stop_across_the_antimeridian(spark):
    rows = []
    for j, lat in (("A", 10.0), (" a", 10.001), (None, 89.99), ("b", 0.0)):
        for i in range(60):
            lon = round((179.9 + i * 0.004 + 180) % 360 - 180, 6)
            rows += [(j, 1000 + i * 60 + (400 if i > 30 else 0), f"p{i:02}", lon, lat)] + [(j, 1390 + i * 60, f"q{i:02}", lon, lat)] * (i == 30)
    want = _expected(rows)
    assert want
    assert _got(shareable_trips(spark.createDataFrame(rows, "journey_id string, epoch_s long, data_point_id string, lon double, lat double"))) == want
