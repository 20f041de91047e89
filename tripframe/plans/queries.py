"""Named queries over a folder of tables, each a function of (spark, folder).

The folder holds ``gps_pings``, ``stored_trips``, ``regions`` and
``trace_requests`` as Parquet.  Each function returns a DataFrame and
collects nothing; parameters that the jobs take as arguments (a region, a
journey id, a length) are fixed below to the values these reports use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.functions.timestamps import epoch_seconds, utc_text
from tripframe.operators import analytics as an
from tripframe.operators import companions as co
from tripframe.operators import devices as dv
from tripframe.operators import pings as pg
from tripframe.operators import positions as po
from tripframe.operators import regions as rg
from tripframe.operators import sharing as sh
from tripframe.operators import simplify as si
from tripframe.operators import traffic as tf
from tripframe.operators import trips as tr
from tripframe.operators.segments import segment_trips
from tripframe.plans import drive_time as dt
from tripframe.sources.pings import read_pings
from tripframe.sources.regions import read_regions, region_wkt_by_name

# Report parameters.
REGION_NAME = "Bay South with lake"
PLACEHOLDER_JOURNEY = dv.PLACEHOLDER_JOURNEY
LONG_TRIP_M = 100
KILOMETRE_M = 1000
SWEEP_LIMITS = [(120, 500), (300, 1000), (600, 2000)]
# The drive-time report learns from trips that ended before 2026-03-07T00:00:00Z.
LEARN_BEFORE_S = 1772841600


def _pings(spark: SparkSession, folder: str) -> DataFrame:
    return read_pings(spark, f"{folder}/gps_pings.parquet")


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/stored_trips.parquet").select(
        *[F.col(c).cast("string") for c in ("_1", "_2", "_3", "_4")])


def _regions(spark: SparkSession, folder: str) -> DataFrame:
    return read_regions(spark, f"{folder}/regions.parquet")


def _devices(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/ping_devices.parquet")


def region_wkt(spark: SparkSession, folder: str) -> str:
    return region_wkt_by_name(_regions(spark, folder), REGION_NAME)


def _usable(spark: SparkSession, folder: str) -> DataFrame:
    return rg.usable_regions(_regions(spark, folder))


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return pg.track_points(_pings(spark, folder), extra=["speed"])


def _segmented(spark: SparkSession, folder: str) -> DataFrame:
    return segment_trips(_points(spark, folder))


def _short_seq(df: DataFrame) -> DataFrame:
    """Reports give ``seq`` as a 32-bit number."""
    return df.withColumn("seq", F.col("seq").cast("int"))


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    """Built trips with path, times, speed and length."""
    return tr.build_trips(_points(spark, folder))


def _trips_with_text(spark: SparkSession, folder: str) -> DataFrame:
    return _trips(spark, folder).withColumn("end_time", utc_text(F.col("end_epoch_s")))


# --- jobs --------------------------------------------------------------------

def make_trips(spark: SparkSession, folder: str) -> DataFrame:
    return tr.make_trips(_pings(spark, folder))


def make_trips_in_region(spark: SparkSession, folder: str) -> DataFrame:
    return tr.make_trips(rg.pings_within(_pings(spark, folder), region_wkt(spark, folder)))


# --- ping operators ------------------------------------------------------------

def ping_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return pg.ping_quarantine(_pings(spark, folder))


def flatten_pings(spark: SparkSession, folder: str) -> DataFrame:
    return pg.flatten_pings(_pings(spark, folder))


def add_event_time(spark: SparkSession, folder: str) -> DataFrame:
    p = _pings(spark, folder)
    return p.select(F.col("dataPointId").alias("data_point_id"),
                    F.col("capturedTimestamp").alias("captured_timestamp"),
                    epoch_seconds(F.col("capturedTimestamp")).alias("epoch_s")).withColumn(
        "event_time", F.timestamp_seconds("epoch_s"))


def trace_columns(spark: SparkSession, folder: str) -> DataFrame:
    return pg.trace_columns(_pings(spark, folder))


def pings_within(spark: SparkSession, folder: str) -> DataFrame:
    return rg.pings_within(_pings(spark, folder), region_wkt(spark, folder))


def pings_of_journey(spark: SparkSession, folder: str) -> DataFrame:
    return pg.pings_of_journey(_pings(spark, folder), PLACEHOLDER_JOURNEY)


def dedup_pings(spark: SparkSession, folder: str) -> DataFrame:
    return pg.dedup_pings(_pings(spark, folder))


def late_pings(spark: SparkSession, folder: str) -> DataFrame:
    return pg.late_pings(_pings(spark, folder))


def ping_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    return an.ping_quality_counts(_pings(spark, folder))


def journey_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    return an.journey_id_variants(_pings(spark, folder))


def mixed_offset_journeys(spark: SparkSession, folder: str) -> DataFrame:
    return an.mixed_offset_journeys(_pings(spark, folder))


def hourly_ping_counts(spark: SparkSession, folder: str) -> DataFrame:
    return an.hourly_ping_counts(_pings(spark, folder))


def grid_ping_density(spark: SparkSession, folder: str) -> DataFrame:
    return an.grid_ping_density(_pings(spark, folder))


def approx_journeys_per_cell(spark: SparkSession, folder: str) -> DataFrame:
    return an.approx_journeys_per_cell(_pings(spark, folder))


def approx_distinct_journeys_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return an.approx_distinct_journeys_per_day(_pings(spark, folder))


def approx_heavy_journeys(spark: SparkSession, folder: str) -> DataFrame:
    return an.approx_heavy_journeys(_pings(spark, folder))


def speed_profile(spark: SparkSession, folder: str) -> DataFrame:
    return an.speed_profile(_points(spark, folder))


# --- segments ----------------------------------------------------------------

def sequence_pings(spark: SparkSession, folder: str) -> DataFrame:
    return _short_seq(_segmented(spark, folder)).select("journey_id", "data_point_id", "epoch_s", "seq")


def hop_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _short_seq(an.hop_metrics(_segmented(spark, folder)))


def mark_stationary(spark: SparkSession, folder: str) -> DataFrame:
    return _short_seq(_segmented(spark, folder)).select("journey_id", "data_point_id", "seq", "is_stationary")


def segment_trips_roles(spark: SparkSession, folder: str) -> DataFrame:
    return _short_seq(_segmented(spark, folder)).select("journey_id", "data_point_id", "seq", "epoch_s", "role", "segment_no")


def assemble_trips(spark: SparkSession, folder: str) -> DataFrame:
    return tr.assemble_trips(_segmented(spark, folder)).select("journey_id", "segment_no", "path", "end_epoch_s")


def trip_length(spark: SparkSession, folder: str) -> DataFrame:
    return tr.trip_length(tr.assemble_trips(_segmented(spark, folder))).select(
        "journey_id", "segment_no", "distance_m")


def valid_trips(spark: SparkSession, folder: str) -> DataFrame:
    return _trips(spark, folder).select("journey_id", "segment_no", "vertices", "end_epoch_s", "distance_m")


def break_events(spark: SparkSession, folder: str) -> DataFrame:
    return an.break_events(_segmented(spark, folder))


def position_jumps(spark: SparkSession, folder: str) -> DataFrame:
    return an.position_jumps(_segmented(spark, folder))


def stop_dwells(spark: SparkSession, folder: str) -> DataFrame:
    return an.stop_dwells(_segmented(spark, folder))


def journey_summary(spark: SparkSession, folder: str) -> DataFrame:
    return an.journey_summary(_segmented(spark, folder))


def stop_place_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return an.stop_place_clusters(an.stop_dwells(_segmented(spark, folder)))


def threshold_sweep_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips under several gap and distance limits, in one pass.

    Each point is fanned out once per limit pair and the pair index becomes part
    of the journey key, so one scan and one shuffle serve every pair; the limits
    are column expressions chosen by that index.
    """
    points = _points(spark, folder).withColumn("_limits", F.explode(F.array(*[F.lit(i) for i in
                                                                                range(len(SWEEP_LIMITS))])))
    which = F.col("_gk._limits")
    gap, hop = F.lit(SWEEP_LIMITS[0][0]), F.lit(float(SWEEP_LIMITS[0][1]))
    for i, (g, h) in enumerate(SWEEP_LIMITS[1:], start=1):
        gap = F.when(which == i, F.lit(g)).otherwise(gap)
        hop = F.when(which == i, F.lit(float(h))).otherwise(hop)
    trips = tr.build_trips(points, keys=("_limits", "journey_id"), max_gap_s=gap, max_hop_m=hop)
    limits = spark.createDataFrame([(i, g, h) for i, (g, h) in enumerate(SWEEP_LIMITS)],
                                   "_limits int, max_gap_s bigint, max_hop_m bigint")
    per = trips.groupBy("_limits").agg(F.count(F.lit(1)).alias("trips"),
                                       F.sum("distance_m").alias("distance_m"), F.sum("vertices").alias("vertices"))
    return (F.broadcast(limits).join(per, on="_limits", how="left")
            .select("max_gap_s", "max_hop_m", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
                    F.coalesce("distance_m", F.lit(0)).cast("long").alias("distance_m"),
                    F.coalesce("vertices", F.lit(0)).cast("long").alias("vertices")))


def companion_journeys(spark: SparkSession, folder: str) -> DataFrame:
    return co.companion_journeys(_pings(spark, folder))


def traffic_slowdowns(spark: SparkSession, folder: str) -> DataFrame:
    return tf.traffic_slowdowns(_pings(spark, folder))


# --- trips -------------------------------------------------------------------

def placeholder_trips(spark: SparkSession, folder: str) -> DataFrame:
    return dv.placeholder_trips(_pings(spark, folder), _devices(spark, folder))


def placeholder_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return dv.placeholder_coverage(_pings(spark, folder), _devices(spark, folder))


def device_logbook(spark: SparkSession, folder: str) -> DataFrame:
    return dv.device_logbook(_pings(spark, folder), _devices(spark, folder))


def logbook_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return dv.logbook_coverage(_pings(spark, folder), _devices(spark, folder))


def shareable_trips(spark: SparkSession, folder: str) -> DataFrame:
    return sh.shareable_trips(pg.track_points(_pings(spark, folder)))


def drive_time_model(spark: SparkSession, folder: str) -> DataFrame:
    predicted = dt.held_out_predictions(_points(spark, folder), LEARN_BEFORE_S)
    return predicted.select("journey_id", "segment_no", "start_epoch_s", "distance_m", "drive_s", "predicted_s")


def trip_positions_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    return po.trip_positions(_segmented(spark, folder))


def trip_report(spark: SparkSession, folder: str) -> DataFrame:
    return tr.trip_report(_trips(spark, folder))


def trips_intersecting(spark: SparkSession, folder: str) -> DataFrame:
    return tr.trip_report(rg.trips_intersecting(_trips(spark, folder), region_wkt(spark, folder)))


def trips_longer_than(spark: SparkSession, folder: str) -> DataFrame:
    return tr.trip_report(tr.trips_longer_than(_trips(spark, folder), LONG_TRIP_M))


def long_trips_in_region(spark: SparkSession, folder: str) -> DataFrame:
    long = tr.trips_longer_than(_trips(spark, folder), KILOMETRE_M)
    return tr.trip_report(rg.trips_intersecting(long, region_wkt(spark, folder)))


def trip_durations(spark: SparkSession, folder: str) -> DataFrame:
    return an.trip_durations(_trips(spark, folder))


def trip_speed(spark: SparkSession, folder: str) -> DataFrame:
    return an.trip_speed(_trips(spark, folder))


def trip_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    return an.trip_endpoints(_trips_with_text(spark, folder))


def trip_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return an.trip_envelopes(_trips_with_text(spark, folder))


def antimeridian_trips(spark: SparkSession, folder: str) -> DataFrame:
    return an.antimeridian_trips(_trips_with_text(spark, folder))


def trip_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return an.trip_length_histogram(_trips(spark, folder))


def longest_trips(spark: SparkSession, folder: str) -> DataFrame:
    return an.longest_trips(make_trips(spark, folder))


def top_journeys_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    return an.top_journeys_by_distance(_trips(spark, folder))


def daily_trip_totals(spark: SparkSession, folder: str) -> DataFrame:
    return an.daily_trip_totals(make_trips(spark, folder))


def approx_trip_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return an.approx_trip_length_quantiles(_trips(spark, folder))


# --- stored trips ----------------------------------------------------------------


def simplify_stored_trips(spark: SparkSession, folder: str) -> DataFrame:
    return si.simplify_stored_trips(_stored(spark, folder))


# --- regions -------------------------------------------------------------------

def region_validation(spark: SparkSession, folder: str) -> DataFrame:
    return rg.region_validation(_regions(spark, folder))


def pings_per_region(spark: SparkSession, folder: str) -> DataFrame:
    usable = _usable(spark, folder)
    p = _pings(spark, folder).select("dataPointId", "journeyId", F.col("location.longitude").alias("lon"),
                                     F.col("location.latitude").alias("lat"))
    inside = rg.points_in_regions(p, usable)
    counts = inside.groupBy("region_id").agg(F.countDistinct("dataPointId").alias("pings"),
                                             F.countDistinct("journeyId").alias("journeys"))
    return (usable.select("region_id", "name").join(counts, on="region_id", how="left")
            .select("region_id", "name", F.coalesce("pings", F.lit(0)).alias("pings"),
                    F.coalesce("journeys", F.lit(0)).alias("journeys")))


def trips_per_region(spark: SparkSession, folder: str) -> DataFrame:
    usable = _usable(spark, folder)
    pairs = rg.paths_meeting_regions(_trips(spark, folder), usable)
    counts = pairs.groupBy("region_id").agg(F.count(F.lit(1)).alias("trips"), F.sum("distance_m").alias("_d"))
    return (usable.select("region_id").join(counts, on="region_id", how="left")
            .select("region_id", F.coalesce("trips", F.lit(0)).alias("trips"),
                    F.coalesce("_d", F.lit(0)).cast("long").alias("distance_m")))


def region_trip_pairs(spark: SparkSession, folder: str) -> DataFrame:
    pairs = rg.paths_meeting_regions(_trips_with_text(spark, folder), _usable(spark, folder))
    return pairs.select("region_id", "journey_id", "end_time", "distance_m")


def region_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries: a ping strictly inside a region whose previous ping is not."""
    seg = _segmented(spark, folder).select("_gk", "journey_id", "seq", "lon", "lat")
    inside = rg.points_in_regions(seg, _usable(spark, folder)).select("region_id", "_gk", "journey_id", "seq")
    previous = inside.select("region_id", "_gk", (F.col("seq") + 1).alias("seq"))
    entries = inside.join(previous, on=["region_id", "_gk", "seq"], how="left_anti")
    return (entries.groupBy("region_id", "_gk").agg(F.count(F.lit(1)).alias("entries"))
            .select("region_id", F.col("_gk.journey_id").alias("journey_id"), "entries"))


def od_region_matrix(spark: SparkSession, folder: str) -> DataFrame:
    usable = _usable(spark, folder)
    trips = _trips(spark, folder).select(F.struct("journey_id", "segment_no").alias("_t"), "path")
    starts = trips.select("_t", F.get(F.col("path"), 0)["lon"].alias("lon"), F.get(F.col("path"), 0)["lat"].alias("lat"))
    ends = trips.select("_t", F.get(F.col("path"), F.size("path") - 1)["lon"].alias("lon"),
                        F.get(F.col("path"), F.size("path") - 1)["lat"].alias("lat"))
    origins = rg.points_in_regions(starts, usable).select("_t", F.col("region_id").alias("origin_region_id"))
    dests = rg.points_in_regions(ends, usable).select("_t", F.col("region_id").alias("dest_region_id"))
    return (origins.join(dests, on="_t").groupBy("origin_region_id", "dest_region_id")
            .agg(F.count(F.lit(1)).alias("trips")))


def region_scoped_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips built separately inside every usable region from the pings strictly inside it."""
    inside = rg.points_in_regions(_points(spark, folder), _usable(spark, folder))
    trips = tr.build_trips(inside, keys=("region_id", "journey_id"))
    return tr.trip_report(trips, leading=["region_id"])


def stop_dwells_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Long stops per usable region: how many, over how many journeys, and total dwell.

    Depots, yards and ranks show up as regions where vehicles stand still for
    long; a stop counts in every region that strictly contains its position.
    """
    usable = _usable(spark, folder)
    stops = an.stop_dwells(_segmented(spark, folder))
    inside = rg.points_in_regions(stops, usable)
    per_region = inside.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("stops"), F.countDistinct("journey_id").alias("journeys"),
        F.sum("dwell_s").alias("dwell_s"))
    return (usable.select("region_id", "name").join(per_region, on="region_id", how="left")
            .select("region_id", "name", F.coalesce("stops", F.lit(0)).alias("stops"),
                    F.coalesce("journeys", F.lit(0)).alias("journeys"),
                    F.coalesce("dwell_s", F.lit(0)).cast("long").alias("dwell_s")))


def trip_gap_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps between consecutive pings of a vehicle per usable region, by their length in
    time and distance; a gap counts where its earlier ping lies."""
    gaps = dv.vehicle_gaps(_pings(spark, folder), _devices(spark, folder))
    return (rg.points_in_regions(gaps, _usable(spark, folder)).groupBy("region_id", "gap_from_s", "hop_from_m")
            .agg(F.count(F.lit(1)).alias("gaps"), F.count_if("moved").alias("moves")))
