"""Telling apart the vehicles that share the placeholder journey.

Devices send a fixed journey id of zeros while no journey is open, so that one id holds
the interleaved pings of many vehicles.  A table of devices says who sent each ping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripframe.functions.binding import bind
from tripframe.functions.timestamps import utc_text
from tripframe.functions.wkt import linestring_wkt
from tripframe.operators.pings import track_points
from tripframe.operators.segments import hop_m, segment_trips
from tripframe.operators.trips import build_trips

PLACEHOLDER_JOURNEY = "0" * 40
# Lower ends of the bins of gaps between pings, in seconds and metres.
GAP_BINS_S = [0, 10, 30, 60, 120, 300, 600, 1800, 3600]
HOP_BINS_M = [0, 50, 100, 250, 500, 1000, 2000, 5000, 10000]


def known_devices(devices: DataFrame) -> DataFrame:
    """The device of each ping that has one; repeated rows count once."""
    return (devices.where(F.col("device_id").isNotNull()).groupBy(F.col("dataPointId").alias("data_point_id"))
            .agg(F.min("device_id").alias("device_id")))


def placeholder_points(pings: DataFrame, devices: DataFrame) -> DataFrame:
    """Valid pings of the placeholder journey with their ``device_id``, null where none is known.

    Only these pings are joined, so the join spreads over their ids and never meets the
    journey as one key.  Repeated device rows count once."""
    points = track_points(pings.where(F.col("journeyId") == PLACEHOLDER_JOURNEY))
    return points.join(known_devices(devices), "data_point_id", "left")


def placeholder_coverage(pings: DataFrame, devices: DataFrame) -> DataFrame:
    """One row: valid placeholder pings, and those left out of trips for want of a device."""
    return placeholder_points(pings, devices).agg(
        F.count(F.lit(1)).alias("pings"), F.count_if(F.col("device_id").isNull()).alias("without_device"))


def placeholder_trips(pings: DataFrame, devices: DataFrame) -> DataFrame:
    """Trips hidden in the placeholder journey: device_id, wkt, end_time and distance_m.

    Pings are ordered and split into trips within each device, by the same rules as
    other journeys.  Pings without a device form no trip."""
    points = placeholder_points(pings, devices).where(F.col("device_id").isNotNull())
    trips = build_trips(points, keys=("device_id",))
    return trips.select("device_id", linestring_wkt(F.col("path")).alias("wkt"), utc_text(F.col("end_epoch_s")).alias("end_time"), "distance_m")


def vehicle_points(pings: DataFrame, devices: DataFrame) -> DataFrame:
    """Valid pings that can be told apart by vehicle: those with a journey id of their
    own, and placeholder pings with a known device."""
    own = track_points(pings.where(F.col("journeyId") != PLACEHOLDER_JOURNEY)).withColumn("device_id", F.lit(None).cast("long"))
    return own.unionByName(placeholder_points(pings, devices).where(F.col("device_id").isNotNull()))


def journey_devices(pings: DataFrame, devices: DataFrame) -> DataFrame:
    """The device of each journey whose valid pings come from exactly one, pings of unknown origin aside."""
    points = track_points(pings.where(F.col("journeyId") != PLACEHOLDER_JOURNEY)).select("journey_id", "data_point_id")
    owners = points.join(known_devices(devices), "data_point_id").groupBy("journey_id").agg(
        F.min("device_id").alias("owner"), F.max("device_id").alias("_last"))
    return owners.where(F.col("owner") == F.col("_last")).select("journey_id", "owner")


def device_trips(pings: DataFrame, devices: DataFrame) -> DataFrame:
    """All trips that can be told apart by vehicle, with their ``device_id``: that of the
    pings under the placeholder journey, else the journey's.  It is null where the
    journey has no device or several."""
    trips = build_trips(vehicle_points(pings, devices), keys=("journey_id", "device_id"))
    return trips.join(journey_devices(pings, devices), "journey_id", "left").withColumn("device_id", F.coalesce("device_id", "owner"))


def device_logbook(pings: DataFrame, devices: DataFrame) -> DataFrame:
    """Each device's use per UTC day of trip end: trips, metres, seconds driven and stood,
    the first start (perhaps on an earlier day) and the last end.

    Trips driven under the placeholder journey are included.  Those without exactly one
    device are left out; ``logbook_coverage`` counts them."""
    trips = device_trips(pings, devices).where(F.col("device_id").isNotNull())
    return trips.groupBy("device_id", F.substring(utc_text(F.col("end_epoch_s")), 1, 10).alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("distance_m").cast("long").alias("distance_m"), F.sum("drive_s").alias("drive_s"),
        F.sum("stand_s").alias("stand_s"), F.min("start_epoch_s").alias("first_start_s"), F.max("end_epoch_s").alias("last_end_s"))


def logbook_coverage(pings: DataFrame, devices: DataFrame) -> DataFrame:
    """One row: trips, and those missing from the logbook for want of exactly one device."""
    return device_trips(pings, devices).agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col("device_id").isNull()).alias("without_device"))


def _bin(value: Column, ends: list[int]) -> Column:
    """The largest of the bins' lower ends not above the value."""
    return bind(value, lambda v: F.greatest(*[F.when(v >= end, F.lit(end).cast("long")) for end in ends]))


def vehicle_gaps(pings: DataFrame, devices: DataFrame) -> DataFrame:
    """Each gap between consecutive pings of one vehicle: the earlier ping's ``lon`` and
    ``lat``, the gap's bins in time and distance, and whether the vehicle moved."""
    hops = segment_trips(vehicle_points(pings, devices), keys=("journey_id", "device_id")).where("seq > 1")
    return hops.select(F.col("prev_lon").alias("lon"), F.col("prev_lat").alias("lat"), _bin(F.col("dt_s"), GAP_BINS_S).alias("gap_from_s"),
                       _bin(hop_m(), HOP_BINS_M).alias("hop_from_m"), (~F.col("is_stationary")).alias("moved"))
