"""How long a route of known length will take to drive, learned from past trips.

The model sees only what is known at departure: the route's length, the time and the
first position.  Its features are part of the saved pipeline, so whoever loads it passes
plain trips.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.operators.trips import build_trips
from tripframe.sources.intermediate import saved, shared_folder

# Lengths and times span decades, so both are learned as logarithms.  The hour is the sun's at the first position.
FEATURES_SQL = """
SELECT *, log1p(distance_m) AS _length, pmod(start_epoch_s / 3600 + start_lon / 15, 24) AS _hour, start_lon AS _lon, start_lat AS _lat
FROM __THIS__
"""


def drive_times(points: DataFrame) -> DataFrame:
    """Valid trips with the seconds spent moving (``drive_s``) and their first position."""
    first = F.get(F.col("path"), 0)
    return build_trips(points).select("journey_id", "segment_no", "start_epoch_s", "end_epoch_s", "distance_m", "drive_s",
                                      first["lon"].alias("start_lon"), first["lat"].alias("start_lat"))


def fit_drive_time_model(trips: DataFrame, trees: int = 40, depth: int = 8, seed: int = 1) -> PipelineModel:
    """Learn ``drive_s`` from trips as ``drive_times`` gives them."""
    if trips.isEmpty():
        raise ValueError("there are no trips to learn from")
    forest = RandomForestRegressor(featuresCol="_features", labelCol="_log_drive", predictionCol="_log_predicted", numTrees=trees,
                                   maxDepth=depth, seed=seed)
    stages = [SQLTransformer(statement=FEATURES_SQL), VectorAssembler(inputCols=["_length", "_hour", "_lon", "_lat"], outputCol="_features"), forest]
    return Pipeline(stages=stages).fit(trips.withColumn("_log_drive", F.log1p("drive_s")))


def predict_drive_times(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_s``, the expected time spent moving; never null or negative."""
    predicted = F.greatest(F.expm1("_log_predicted"), F.lit(0.0)).alias("predicted_s")
    return model.transform(trips).select(*trips.columns, predicted)


def held_out_predictions(points: DataFrame, learn_before_s: int) -> DataFrame:
    """Learn from the trips that ended before an instant, save the model in the shared
    folder, and predict with the saved model every trip that started since."""
    trips = saved(drive_times(points), "drive-times")
    path = f"{shared_folder(points.sparkSession)}/drive-time-model-{uuid.uuid4().hex}"
    fit_drive_time_model(trips.where(F.col("end_epoch_s") < learn_before_s)).save(path)
    return predict_drive_times(PipelineModel.load(path), trips.where(F.col("start_epoch_s") >= learn_before_s))
