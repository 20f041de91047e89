"""Hop distances, break events and position jumps against the Python walk."""

import collections

import duckdb
import pytest

from tests.walk import epoch, valid_pos, vincenty, walk
from tripframe.plans import queries as q


def _walked(folder):
    rows = duckdb.sql(f"SELECT journeyId, dataPointId, capturedTimestamp, location FROM "
                      f"'{folder}/gps_pings.parquet'").fetchall()
    groups = collections.defaultdict(list)
    for j, d, t, loc in rows:
        e = epoch(t)
        if e is not None and valid_pos(loc):
            groups[j].append((e, d, loc["longitude"], loc["latitude"]))
    out = []
    for j, pts in groups.items():
        roles, _ = walk(pts)
        ordered = sorted(pts, key=lambda p: (p[0], p[1], p[2], p[3]))
        for i, (p, role) in enumerate(zip(ordered, roles)):
            prev = ordered[i - 1] if i else None
            dt = p[0] - prev[0] if prev else None
            hop = vincenty(prev[3], prev[2], p[3], p[2]) if prev else None
            out.append((j, p[1], i + 1, p[0], dt, hop, role))
    return out


@pytest.fixture(scope="module")
def walked(data_dir):
    return _walked(f"{data_dir}/sf0.01")


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= 1e-3)


def test_hop_metrics(spark, data_dir, walked):
    got = {(r["journey_id"], r["seq"]): r for r in q.hop_metrics(spark, f"{data_dir}/sf0.01").collect()}
    assert len(got) == len(walked)
    for j, dp, seq, e, dt, hop, _ in walked:
        r = got[(j, seq)]
        assert (r["epoch_s"], r["dt_s"]) == (e, dt)
        assert _close(r["hop_m"], hop), (j, seq, r["hop_m"], hop)


def test_break_events(spark, data_dir, walked):
    got = sorted((r["journey_id"] or "", r["data_point_id"], r["reason"]) for r in
                 q.break_events(spark, f"{data_dir}/sf0.01").collect())
    want = []
    for j, dp, seq, e, dt, hop, role in walked:
        if role == "drop":
            gap, jump = dt >= 300, hop >= 1000
            want.append((j or "", dp, "both" if gap and jump else "gap" if gap else "jump"))
    assert got == sorted(want)


def test_position_jumps(spark, data_dir, walked):
    got = sorted((r["journey_id"] or "", r["data_point_id"]) for r in
                 q.position_jumps(spark, f"{data_dir}/sf0.01").collect())
    want = sorted((j or "", dp) for j, dp, seq, e, dt, hop, _ in walked
                  if seq > 1 and hop > 0 and (dt == 0 or hop / dt * 3.6 > 200))
    assert got == want
