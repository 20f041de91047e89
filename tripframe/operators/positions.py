"""Positions of trips at full minutes, to replay a fleet or join trips with other series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripframe.functions.geodesy import flat_metres

DAY_S = 86400


def _between(start: Column, end: Column, share: Column) -> Column:
    """A longitude on the shorter way from one to another, in [-180, 180)."""
    step = end - start
    plain = start + step * share
    wrapped = start + (step - F.signum(step) * 360) * share
    wrapped = F.when(wrapped >= 180, wrapped - 360).when(wrapped < -180, wrapped + 360).otherwise(wrapped)
    return F.when(F.abs(step) > 180, wrapped).otherwise(plain)


def trip_positions(segmented: DataFrame, every_s: int = 60) -> DataFrame:
    """Where each valid trip was at every multiple of ``every_s`` seconds (UTC) from its
    start to its end.

    Each ping covers the moments from its own second up to the next ping's, so one pass
    over a trip's pings finds them all.  Between two pings the position lies on the
    straight line in degrees at the share of time passed, across ±180° where that is
    shorter.  Trips with no such moment give no row.  A stop may last long: its moments
    are listed day by day, so no row holds more than a day of them.

    ``segmented`` is what ``segment_trips`` gives for journeys.
    """
    trip = Window.partitionBy("_gk", "segment_no").orderBy("seq")
    whole = trip.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    dx, dy = F.col("lon") - F.col("prev_lon"), F.col("lat") - F.col("prev_lat")
    pings = segmented.where("role != 'drop'").select(
        "_gk", "segment_no", "seq", "epoch_s", "lon", "lat", (F.col("role") != "stay").alias("vertex"),
        F.when(F.col("role") == "move", F.sqrt(dx * dx + dy * dy)).otherwise(0.0).alias("step"))
    pings = pings.withColumns({"next": F.lead(F.struct("epoch_s", "lon", "lat")).over(trip),
                               "vertices": F.count_if("vertex").over(whole), "length": F.sum("step").over(whole)})
    e = F.col("epoch_s")
    spans = (pings.where((F.col("vertices") >= 2) & (flat_metres(F.col("length")) > 0))
             .withColumns({"from_s": e + F.pmod(-e, F.lit(every_s)), "to_s": F.coalesce(F.col("next.epoch_s") - 1, e)})
             .where("from_s <= to_s"))
    step_s = DAY_S // every_s * every_s or every_s
    days = spans.withColumn("from_s", F.explode(F.sequence("from_s", "to_s", F.lit(step_s).cast("long"))))
    last = F.least(F.col("to_s"), F.col("from_s") + step_s - 1)
    moments = days.withColumn("minute_s", F.explode(F.sequence("from_s", last, F.lit(every_s).cast("long"))))
    share = (F.col("minute_s") - e) / (F.col("next.epoch_s") - e)
    there = F.col("minute_s") == e
    return moments.select(
        F.col("_gk.journey_id").alias("journey_id"), "segment_no", "minute_s",
        F.when(there, F.col("lon")).otherwise(_between(F.col("lon"), F.col("next.lon"), share)).alias("lon"),
        F.when(there, F.col("lat")).otherwise(F.col("lat") + (F.col("next.lat") - F.col("lat")) * share).alias("lat"))
