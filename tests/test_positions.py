"""Trip positions against a walk through each trip's pings."""

import collections
import math

import duckdb
import pytest

from tests.walk import epoch, flat_m, valid_pos, walk
from tripframe.operators.pings import track_points
from tripframe.operators.positions import trip_positions
from tripframe.operators.segments import segment_trips
from tripframe.plans import queries as q
from tripframe.sources.pings import RAW_PING_SCHEMA


def _positions(points):
    """Trip number, minute, longitude and latitude for the points of one journey."""
    points = sorted(points)
    trips, number = collections.defaultdict(list), 1
    for p, role in zip(points, walk(points)[0]):
        if role == "drop":
            number += 1
        else:
            trips[number].append((p[0], p[2], p[3], role))
    for number, pings in trips.items():
        path = [p[1:3] for p in pings if p[3] != "stay"]
        if len(path) < 2 or flat_m(path) == 0:
            continue
        at = 0
        for minute in range(math.ceil(pings[0][0] / 60) * 60, pings[-1][0] + 1, 60):
            while at + 1 < len(pings) and pings[at + 1][0] <= minute:
                at += 1
            e, lon, lat, _ = pings[at]
            if e < minute:
                f, lon2, lat2, _ = pings[at + 1]
                share, step = (minute - e) / (f - e), lon2 - lon
                if abs(step) > 180:
                    lon = (lon + (step - math.copysign(360, step)) * share + 180) % 360 - 180
                else:
                    lon += step * share
                lat += (lat2 - lat) * share
            yield number, minute, lon, lat


def _same(got, want):
    assert set(got) == set(want)
    for key, (lon, lat) in want.items():
        assert abs(got[key][0] - lon) < 1e-9 and abs(got[key][1] - lat) < 1e-9, key


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_positions_of_all_trips(spark, data_dir, scale):
    folder, journeys = f"{data_dir}/{scale}", collections.defaultdict(list)
    for j, d, t, loc in duckdb.sql(f"SELECT journeyId, dataPointId, capturedTimestamp, location FROM '{folder}/gps_pings.parquet'").fetchall():
        if epoch(t) is not None and valid_pos(loc):
            journeys[j].append((epoch(t), d, loc["longitude"], loc["latitude"]))
    want = {(j, n, m): (lon, lat) for j, points in journeys.items() for n, m, lon, lat in _positions(points)}
    rows = q.trip_positions_by_minute(spark, folder).collect()
    assert len(rows) == len(want)
    _same({(r.journey_id, r.segment_no, r.minute_s): (r.lon, r.lat) for r in rows}, want)


def test_long_stops_short_trips_and_the_antimeridian(spark):
    def ping(i, journey, time, lon):
        return (f"p{i:03}", journey, f"2026-03-0{time}.000+0000", (60.0, lon), None, "2026-03-02", 0)
    rows = [ping(0, "crossing", "2T00:00:30", 179.999), ping(1, "crossing", "2T00:01:30", -179.997), ping(2, "crossing", "2T00:02:00", -179.996),
            ping(3, "stop", "2T00:00:00", 5.0), ping(4, "stop", "2T00:00:10", 5.001), ping(5, "stop", "5T00:00:10", 5.001),
            ping(6, "short", "2T00:00:01", 5.0), ping(7, "short", "2T00:00:59", 5.001),
            ping(8, "same second", "2T00:01:00", 5.0), ping(9, "same second", "2T00:01:00", 5.001)]
    segmented = segment_trips(track_points(spark.createDataFrame(rows, RAW_PING_SCHEMA)))
    got = collections.defaultdict(list)
    for r in trip_positions(segmented).orderBy("minute_s").collect():
        got[r.journey_id].append((r.minute_s % 86400, round(r.lon, 9)))
    assert got["crossing"] == [(60, -179.999), (120, -179.996)]
    assert len(got["stop"]) == 3 * 1440 + 1 and set(got["stop"][1:]) == {(m, 5.001) for m in range(0, 86400, 60)}
    assert "short" not in got and got["same second"] == [(60, 5.001)]
