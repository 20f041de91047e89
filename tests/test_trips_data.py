"""Trips built from the sample tables against the ping-by-ping walk."""

import collections

import duckdb
import pytest

from tests.walk import epoch, valid_pos, walk
from tripframe.operators.pings import track_points
from tripframe.operators.trips import build_trips
from tripframe.sources.pings import read_pings


def _walk_trips(path):
    rows = duckdb.sql(f"SELECT journeyId, dataPointId, capturedTimestamp, location FROM '{path}'").fetchall()
    groups = collections.defaultdict(list)
    for j, d, t, loc in rows:
        e = epoch(t)
        if e is not None and valid_pos(loc):
            groups[j].append((e, d, loc["longitude"], loc["latitude"]))
    out = []
    for j, pts in groups.items():
        _, trips = walk(pts)
        out.extend((j, len(p), e, d) for p, e, d in trips)
    return collections.Counter(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("chunk_s", [60, 900])
def test_trips_match_walk(spark, data_dir, scale, chunk_s):
    path = f"{data_dir}/{scale}/gps_pings.parquet"
    trips = build_trips(track_points(read_pings(spark, path)), chunk_s=chunk_s)
    got = collections.Counter((r["journey_id"], r["vertices"], r["end_epoch_s"], r["distance_m"])
                              for r in trips.collect())
    assert got == _walk_trips(path)


def test_threshold_sweep_matches_separate_runs(spark, data_dir):
    from pyspark.sql import functions as F

    from tripframe.plans import queries as q
    folder = f"{data_dir}/sf0.001"
    got = sorted(tuple(r) for r in q.threshold_sweep_trips(spark, folder).collect())
    want = []
    for gap, hop in q.SWEEP_LIMITS:
        r = build_trips(q._points(spark, folder), max_gap_s=gap, max_hop_m=float(hop)).agg(
            F.count(F.lit(1)), F.sum("distance_m"), F.sum("vertices")).first()
        want.append((gap, hop, r[0], r[1] or 0, r[2] or 0))
    assert got == sorted(want)
