"""Physical plans: filters reach the scan, only needed columns are read, no Python runs."""

from tripframe.plans import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trip_building_runs_without_python(spark, data_dir):
    plan = _plan(q.make_trips(spark, f"{data_dir}/sf0.001"))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_region_envelope_is_pushed_to_the_scan(spark, data_dir):
    plan = _plan(q.pings_within(spark, f"{data_dir}/sf0.001"))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "PushedFilters: [IsNotNull(location.longitude)" in scan
    assert "GreaterThanOrEqual(location.longitu" in scan


def test_journey_equality_is_pushed_to_the_scan(spark, data_dir):
    plan = _plan(q.pings_of_journey(spark, f"{data_dir}/sf0.001"))
    assert "EqualTo(journeyId,0000000000000000000000000000000000000000)" in plan


def test_trip_building_reads_only_needed_columns(spark, data_dir):
    plan = _plan(q.make_trips_in_region(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("metrics" not in s and "day#" not in s for s in scans)


def test_pings_are_read_and_shuffled_once_for_both_passes(spark, data_dir):
    from tripframe.operators.pings import track_points
    from tripframe.operators.segments import segment_trips
    from tripframe.sources.pings import read_pings
    seg = segment_trips(track_points(read_pings(spark, f"{data_dir}/sf0.001/gps_pings.parquet")))
    seg.collect()
    plan = _plan(seg).split("Initial Plan")[0]
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 1
