"""The drive-time model on trips it has not seen."""

from statistics import median

import pytest
from pyspark.ml import PipelineModel

from tripframe.operators.pings import track_points
from tripframe.plans import queries as q
from tripframe.plans.drive_time import drive_times, fit_drive_time_model, predict_drive_times
from tripframe.sources.pings import read_pings


def test_error_is_far_below_that_of_the_median(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = q.drive_time_model(spark, folder).collect()
    trips = {(r.journey_id, r.segment_no): r for r in drive_times(track_points(read_pings(spark, f"{folder}/gps_pings.parquet"))).collect()}
    late = {k for k, r in trips.items() if r.start_epoch_s >= q.LEARN_BEFORE_S}
    assert {(r.journey_id, r.segment_no) for r in rows} == late and len(rows) == len(late) >= 100
    assert all(r.predicted_s >= 0 and r.drive_s == trips[r.journey_id, r.segment_no].drive_s for r in rows)
    guess = median(r.drive_s for r in trips.values() if r.end_epoch_s < q.LEARN_BEFORE_S)
    assert sum(abs(r.predicted_s - r.drive_s) for r in rows) <= 0.7 * sum(abs(guess - r.drive_s) for r in rows)


def test_saved_model_and_equal_trips(spark, tmp_path):
    trips = spark.createDataFrame([(f"j{i}", 1, 1000 * i, 2000 * i, 100 * i, 10 * i, 5.0, 50.0) for i in range(1, 40)] * 2,
                                  "journey_id string, segment_no long, start_epoch_s long, end_epoch_s long, distance_m long, drive_s long, "
                                  "start_lon double, start_lat double")
    model = fit_drive_time_model(trips, trees=3)
    model.save(str(tmp_path / "model"))
    first, again = (sorted(map(tuple, predict_drive_times(m, trips).collect())) for m in (model, PipelineModel.load(str(tmp_path / "model"))))
    assert first == again and len(set(first)) == 39
    with pytest.raises(ValueError):
        fit_drive_time_model(trips.where("drive_s < 0"))
