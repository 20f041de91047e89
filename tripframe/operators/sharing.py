"""Trips prepared for release to others: without ids, exact times and private places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripframe.functions.geodesy import chord_arc_m, earth_cube, flat_length_m, touching_cubes
from tripframe.functions.wkt import linestring_wkt
from tripframe.operators.analytics import stop_dwells
from tripframe.operators.segments import segment_trips
from tripframe.operators.trips import assemble_trips, trip_length, valid_trips
from tripframe.sources.intermediate import saved


def _vehicle(journey_id: Column) -> Column:
    """Ids that differ only by case or outer spaces are one vehicle; a struct, as null is one too."""
    return F.struct(F.lower(F.trim(journey_id)).alias("id")).alias("vehicle")


def hidden_places(segmented: DataFrame, trips: DataFrame) -> DataFrame:
    """Distinct places where each vehicle starts or ends a trip or stands for long."""
    ends = trips.select("journey_id", F.explode(F.array(F.element_at("path", 1), F.element_at("path", -1))).alias("p"))
    places = ends.select("journey_id", "p.lon", "p.lat").unionByName(stop_dwells(segmented).select("journey_id", "lon", "lat"))
    return places.select(_vehicle(F.col("journey_id")), "lon", "lat").distinct()


def shareable_trips(points: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Parts of trips that can be released: ``wkt``, ``hour_start`` and ``distance_m``.

    Each vertex less than ``radius_m`` from a hidden place of its vehicle is removed, and
    what remains of a trip falls into parts of vertices that were neighbours.  Places meet
    only the vertices in cubes of space around them, so a busy vehicle's places and
    vertices are never all compared.  ``hour_start`` is the UTC hour in which a part
    ends.  Rows come in the order of a hash of their contents, which doesn't show which
    parts belong together.  This function starts a job that stores the ordered pings.
    """
    segmented = saved(segment_trips(points).select("_gk", "_b", "journey_id", "segment_no", "seq", "epoch_s", "data_point_id", "lon",
                                                   "lat", "dt_s", "is_stationary", "role"), "segmented")
    trips = valid_trips(trip_length(assemble_trips(segmented)))
    trip = ["_gk", "segment_no"]
    vertices = segmented.where(F.col("role").isin("start", "move")).join(
        trips.select(F.struct("journey_id").alias("_gk"), "segment_no"), trip, "left_semi")
    along = Window.partitionBy(*trip).orderBy("seq")
    placed = vertices.select(*trip, "seq", "epoch_s", "lon", "lat", _vehicle(F.col("journey_id")),
                             earth_cube(F.col("lat"), F.col("lon"), radius_m).alias("cube"), F.row_number().over(along).alias("at"))
    hidden = hidden_places(segmented, trips).select(
        F.col("vehicle").alias("v"), F.col("lon").alias("hidden_lon"), F.col("lat").alias("hidden_lat"),
        F.explode(touching_cubes(earth_cube(F.col("lat"), F.col("lon"), radius_m))).alias("c"))
    near = ((F.col("vehicle") == F.col("v")) & (F.col("cube") == F.col("c"))
            & (chord_arc_m(F.col("lat"), F.col("lon"), F.col("hidden_lat"), F.col("hidden_lon")) < radius_m))
    left = placed.join(hidden, near, "left_anti").withColumn("part", F.col("at") - F.row_number().over(along))
    parts = left.groupBy(*trip, "part").agg(F.array_sort(F.collect_list(F.struct("seq", "lon", "lat"))).alias("_points"),
                                            F.max("epoch_s").alias("end_epoch_s"))
    paths = parts.withColumn("path", F.transform("_points", lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat"))))
    hour = F.timestamp_seconds(F.col("end_epoch_s") - F.pmod("end_epoch_s", F.lit(3600)))
    released = valid_trips(paths.withColumn("distance_m", flat_length_m(F.col("path")))).select(
        linestring_wkt(F.col("path")).alias("wkt"), hour.alias("hour_start"), F.col("distance_m").cast("long").alias("distance_m"))
    return released.orderBy(F.xxhash64("wkt", "hour_start"), "wkt")
