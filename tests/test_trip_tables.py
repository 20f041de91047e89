"""Merging a batch of pings into a stored trip table."""

from collections import Counter

from tripframe.operators.trips import make_trips
from tripframe.plans import tables
from tripframe.sources.pings import RAW_PING_SCHEMA


def _pings(spark, *pings):
    """Made-up pings a minute or more apart, given as journey and minute."""
    return spark.createDataFrame([(f"{j}-{m}", j, f"2026-03-02T10:{m:02}:00.000+0000", (1.0 + m / 1000, 2.0), None, "2026-03-02", 10)
                                  for j, m in pings], RAW_PING_SCHEMA)


def test_merge_picks_points_before_it_shuffles_them(spark, tmp_path, monkeypatch):
    plans, walk = [], tables._trips_with_starts

    def spied(points, chunk_s):
        plans.append(points._jdf.queryExecution().executedPlan().toString())
        return walk(points, chunk_s)

    monkeypatch.setattr(tables, "_trips_with_starts", spied)
    table, store = str(tmp_path / "trips"), str(tmp_path / "pings")
    base = _pings(spark, *((j, m) for j in ("a", "b", None) for m in (1, 2, 3, 20, 21, 22, 23)))
    late = _pings(spark, ("a", 24), (None, 4), (None, 40), ("c", 5), ("c", 6))
    tables.create_trip_table(spark, table, store, base)
    for _ in range(2):  # merging a batch again changes nothing
        tables.merge_trip_batch(spark, table, store, late, "late")
        assert "hashpartitioning" not in plans[-1]
        got = tables.read_trip_table(spark, table).collect()
        assert Counter(got) == Counter(make_trips(base.unionByName(late)).collect())
