"""Trip splitting on hand-built journeys: every rule, threshold and edge."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.walk import walk
from tripframe.operators.segments import segment_trips
from tripframe.operators.trips import build_trips

BASE = 1630540800
CHUNKS_S = [1, 7, 900, 10**9]
SCHEMA = "journey_id string, data_point_id string, epoch_s long, lon double, lat double, speed double"


def _points(spark, journeys):
    rows = []
    for j, pings in journeys.items():
        for i, (sec, lat, lon) in enumerate(pings):
            rows.append((j, f"p{i:05d}", BASE + sec, float(lon), float(lat), 10.0))
    return spark.createDataFrame(rows, SCHEMA)


def _lat(pings, lon=-122.0):
    return [(s, lat, lon) for s, lat in pings]


# (case, pings as (second, latitude) at longitude -122, expected (vertices, end second, metres))
CASES = [
    ("T1", _lat([(0, 37), (10, 37.001), (20, 37.002)]), [(3, 20, 222)]),
    ("T2", _lat([(0, 37)]), []),
    ("T3", _lat([(0, 37), (10, 37), (900, 37)]), []),
    ("T4", _lat([(0, 37), (10, 37.001), (4000, 37.001), (4010, 37.002)]), [(3, 4010, 222)]),
    ("T5", _lat([(0, 37), (10, 37.001), (500, 37.001)]), [(2, 500, 111)]),
    ("T6", _lat([(0, 37), (299, 37.001)]), [(2, 299, 111)]),
    ("T7", _lat([(0, 37), (10, 37.001), (310, 37.002), (320, 37.003), (330, 37.004)]),
     [(2, 10, 111), (2, 330, 111)]),
    ("T8", _lat([(0, 37), (10, 37.001), (400, 37.002), (800, 37.003), (810, 37.004)]),
     [(2, 10, 111), (2, 810, 111)]),
    ("T9", _lat([(0, 37), (10, 37.001), (400, 37.002), (800, 37.003), (1200, 37.004), (1210, 37.005),
                 (1220, 37.006)]), [(2, 10, 111), (2, 1220, 111)]),
    ("T10", _lat([(0, 37), (10, 37.001), (400, 37.002), (410, 37.002), (420, 37.003)]),
     [(2, 10, 111), (2, 420, 111)]),
    ("T11", _lat([(0, 37), (30, 37.009)]), [(2, 30, 1001)]),
    ("T12", _lat([(0, 37), (30, 37.00902)]), []),
    ("T13", _lat([(0, 37), (10, 37.000004)]), []),
    ("T14", _lat([(0, 37), (10, 37.001), (20, 37)]), [(3, 20, 222)]),
    ("T15", [(0, 37, -122), (10, 37, -121.999)], [(2, 10, 111)]),
    ("T16", [(0, 0.5, 179.9995), (10, 0.5, -179.9995)], [(2, 10, 40032532)]),
    ("T17", _lat([(0, 37), (0, 37.001)]), [(2, 0, 111)]),
]


@pytest.mark.parametrize("chunk_s", CHUNKS_S)
def test_hand_cases(spark, chunk_s):
    journeys = {name: pings for name, pings, _ in CASES}
    trips = build_trips(_points(spark, journeys), chunk_s=chunk_s)
    got = {}
    for r in trips.select("journey_id", "vertices", "end_epoch_s", "distance_m").collect():
        got.setdefault(r["journey_id"], []).append((r["vertices"], r["end_epoch_s"] - BASE, r["distance_m"]))
    for name, _, expected in CASES:
        assert sorted(got.get(name, [])) == sorted(expected), name


def test_null_journey_is_one_group(spark):
    rows = [(None, "a", BASE, -122.0, 37.0, 1.0), (None, "b", BASE + 10, -122.0, 37.001, 1.0),
            ("x", "c", BASE + 5, -122.0, 37.0005, 1.0)]
    trips = build_trips(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(t["journey_id"], t["vertices"]) for t in trips] == [(None, 2)]


def test_roles_and_segment_numbers(spark):
    pings = _lat([(0, 37), (10, 37.001), (310, 37.002), (320, 37.003), (330, 37.003)])
    seg = segment_trips(_points(spark, {"j": pings})).orderBy("seq").collect()
    assert [r["role"] for r in seg] == ["start", "move", "drop", "start", "stay"]
    assert [r["segment_no"] for r in seg] == [1, 1, 1, 2, 2]
    assert [r["seq"] for r in seg] == [1, 2, 3, 4, 5]


def _walk_trips(journeys):
    out = []
    for j, pings in journeys.items():
        pts = [(BASE + s, f"p{i:05d}", lon, lat) for i, (s, lat, lon) in enumerate(pings)]
        _, trips = walk(pts)
        out.extend((j, len(p), e, d) for p, e, d in trips)
    return sorted(out)


step = st.tuples(
    st.sampled_from([0, 1, 5, 30, 299, 300, 301, 900]),
    st.sampled_from([0.0, 0.0, 0.001, -0.002, 0.0085, 0.0095, 0.02]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(step, min_size=1, max_size=25), min_size=1, max_size=4))
def test_matches_walk(spark, journeys_steps):
    journeys = {}
    for n, steps in enumerate(journeys_steps):
        t, lat, pings = 0, 37.0, []
        for dt, dlat in steps:
            t += dt
            lat = round(lat + dlat, 6)
            pings.append((t, lat, -122.0))
        journeys[f"j{n}"] = pings
    expected = _walk_trips(journeys)
    for chunk_s in CHUNKS_S[1:3]:
        got = sorted((r["journey_id"], r["vertices"], r["end_epoch_s"], r["distance_m"]) for r in
                     build_trips(_points(spark, journeys), chunk_s=chunk_s).collect())
        assert got == expected


def test_input_order_does_not_matter(spark):
    journeys = {name: pings for name, pings, _ in CASES}
    df = _points(spark, journeys)
    a = build_trips(df).select("journey_id", "distance_m", "end_epoch_s").orderBy("journey_id", "end_epoch_s")
    b = build_trips(df.repartition(7, F.rand(3))).select("journey_id", "distance_m", "end_epoch_s").orderBy(
        "journey_id", "end_epoch_s")
    assert a.collect() == b.collect()
