"""Companion journeys with a cell more crowded than a block."""

from itertools import combinations

from tripframe.operators.companions import companion_journeys
from tripframe.sources.pings import RAW_PING_SCHEMA


def test_a_crowded_cell_loses_no_pair(spark):
    # Made-up pings: journey i reports in the first 3 + i % 3 minutes, twice each.
    rows = [(f"{i}-{m}-{k}", f"j{i:02}", f"2026-03-02T10:{m:02}:0{k}.000+0000", (1.0, 2.0), None, "2026-03-02", 10)
            for i in range(30) for m in range(2 + i % 3) for k in range(2)]
    rows += [("n", None, "2026-03-02T10:00:00.000+0000", (1.0, 2.0), None, "2026-03-02", 10)]
    got = companion_journeys(spark.createDataFrame(rows, RAW_PING_SCHEMA), crowd=4).collect()
    want = {(f"j{a:02}", f"j{b:02}"): 2 + min(a % 3, b % 3) for a, b in combinations(range(30), 2) if a % 3 and b % 3}
    assert len(got) == len(want) and {(r.journey_a, r.journey_b): r.minutes for r in got} == want
    assert all(r.last_minute_s - r.first_minute_s == 60 * (r.minutes - 1) for r in got)
