"""Placeholder trips and gap profiles against the Python walk, vehicle by vehicle."""

import collections
from datetime import UTC, datetime

import duckdb
import pytest

from tests.planar_walk import coordinates, polygons, strictly_inside
from tests.walk import epoch, flat_m, valid_pos, vincenty, walk
from tripframe.operators.devices import GAP_BINS_S, HOP_BINS_M
from tripframe.plans import queries as q


@pytest.fixture(params=["sf0.01", "odd"])
def folder(data_dir, request):
    return f"{data_dir}/{request.param}"


def _measured(points):
    """Valid trips of one vehicle: start, end, metres, seconds driven and stood."""
    points, trip, trips = sorted(points), None, []
    for i, role in enumerate(walk(points)[0]):
        at, dt = points[i][0], points[i][0] - points[i - 1][0]
        if role == "start":
            trip = {"start": at, "end": at, "path": [points[i][2:]], "move": 0, "stay": 0}
            trips.append(trip)
        elif role != "drop":
            trip["end"] = at
            trip[role] += dt
            if role == "move":
                trip["path"].append(points[i][2:])
    return [(t["start"], t["end"], flat_m(t["path"]), t["move"], t["stay"]) for t in trips if len(t["path"]) > 1 and flat_m(t["path"]) > 0]


def test_device_logbook(spark, folder):
    known = collections.defaultdict(set)
    for d, dev in duckdb.sql(f"SELECT dataPointId, device_id FROM '{folder}/ping_devices.parquet' WHERE device_id IS NOT NULL").fetchall():
        known[d].add(dev)
    want, trips, lost = {}, 0, 0
    for vehicle, points in _vehicles(folder)[0].items():
        owners = {vehicle} if isinstance(vehicle, int) else set().union(*(known.get(p[1], ()) for p in points))
        for start, end, metres, drive, stand in _measured(points):
            trips += 1
            if len(owners) != 1:
                lost += 1
                continue
            key = min(owners), datetime.fromtimestamp(end, UTC).strftime("%Y-%m-%d")
            n, m, d, s, first, last = want.get(key, (0, 0, 0, 0, start, end))
            want[key] = n + 1, m + metres, d + drive, s + stand, min(first, start), max(last, end)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in q.device_logbook(spark, folder).collect()}
    assert want and got == want
    assert tuple(q.logbook_coverage(spark, folder).first()) == (trips, lost)


def _vehicles(folder):
    """Ordered points by journey, and by device for the placeholder journey; points without a device."""
    device, out, lost = {}, collections.defaultdict(list), 0
    for d, dev in duckdb.sql(f"SELECT dataPointId, device_id FROM '{folder}/ping_devices.parquet' WHERE device_id IS NOT NULL").fetchall():
        device[d] = min(dev, device.get(d, dev))
    for j, d, t, loc in duckdb.sql(f"SELECT journeyId, dataPointId, capturedTimestamp, location FROM '{folder}/gps_pings.parquet'").fetchall():
        if j is None or epoch(t) is None or not valid_pos(loc):
            continue
        if j == "0" * 40:
            if d not in device:
                lost += 1
                continue
            j = device[d]
        out[j].append((epoch(t), d, loc["longitude"], loc["latitude"]))
    return {v: sorted(points) for v, points in out.items()}, lost


def test_placeholder_trips(spark, folder):
    vehicles, lost = _vehicles(folder)
    want = [(v, path, d) for v, points in vehicles.items() if isinstance(v, int) for path, _, d in walk(points)[1]]
    got = [(r.device_id, coordinates(r.wkt), r.distance_m) for r in q.placeholder_trips(spark, folder).collect()]
    assert want and sorted(got) == sorted(want)
    row = q.placeholder_coverage(spark, folder).first()
    assert (row.without_device, row.pings) == (lost, lost + sum(len(p) for v, p in vehicles.items() if isinstance(v, int)))


def test_gap_profile(spark, folder):
    regions = {i: polygons(w) for i, w in duckdb.sql(f"SELECT region_id, wkt FROM '{folder}/regions.parquet'").fetchall()}
    want = collections.Counter()
    for points in _vehicles(folder)[0].values():
        for a, b in zip(points, points[1:]):
            hop, moved = vincenty(a[3], a[2], b[3], b[2]), a[2:] != b[2:]
            bins = max(g for g in GAP_BINS_S if g <= b[0] - a[0]), max(h for h in HOP_BINS_M if h <= hop)
            for i, p in regions.items():
                if p is not None and strictly_inside(a[2], a[3], p):
                    want[i, *bins] += 1 + 1_000_000 * moved
    got = {tuple(r)[:3]: r.gaps + 1_000_000 * r.moves for r in q.trip_gap_profile(spark, folder).collect()}
    assert want and got == dict(want)
