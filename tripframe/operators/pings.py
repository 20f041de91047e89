"""Ping-level operators: validity, flattening, time axis, quality and extracts.

All of them are narrow (map-side) transformations except ``dedup_pings``,
which shuffles once on the data point id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripframe.functions.timestamps import epoch_seconds, folder_start_seconds, is_valid_capture_time

FLAT_PING_COLUMNS = ["journey_id", "data_point_id", "captured_timestamp", "lon", "lat", "speed", "heading"]


def is_valid_position(location: Column) -> Column:
    """Non-null, non-NaN latitude and longitude with |lat| <= 90 and |lon| <= 180."""
    lat, lon = location["latitude"], location["longitude"]
    ok = (lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
          & (F.abs(lat) <= 90) & (F.abs(lon) <= 180))
    return F.coalesce(location.isNotNull() & ok, F.lit(False))


def ping_reason(pings: DataFrame) -> Column:
    """Why a raw ping cannot be used: bad_time first, then bad_position; null if usable."""
    return (F.when(~is_valid_capture_time(F.col("capturedTimestamp")), F.lit("bad_time"))
            .when(~is_valid_position(F.col("location")), F.lit("bad_position")))


def valid_raw_pings(pings: DataFrame) -> DataFrame:
    """Raw rows whose capture time and position are both usable."""
    return pings.where(is_valid_capture_time(F.col("capturedTimestamp")) & is_valid_position(F.col("location")))


def ping_quarantine(pings: DataFrame) -> DataFrame:
    """Raw rows that trip building skips, with all source columns and a reason."""
    return pings.withColumn("reason", ping_reason(pings)).where(F.col("reason").isNotNull())


def flatten_pings(pings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid raw pings as flat columns: ids, time text, position, speed, heading.

    ``keep`` names raw columns to carry along as they are."""
    return valid_raw_pings(pings).select(
        F.col("journeyId").alias("journey_id"),
        F.col("dataPointId").alias("data_point_id"),
        F.col("capturedTimestamp").alias("captured_timestamp"),
        F.col("location.longitude").alias("lon"),
        F.col("location.latitude").alias("lat"),
        F.col("metrics.speed").alias("speed"),
        F.col("metrics.heading").alias("heading"),
        *keep,
    )


def add_event_time(df: DataFrame, text_col: str = "captured_timestamp") -> DataFrame:
    """Add ``epoch_s`` (whole UTC seconds) and ``event_time`` (the same instant).

    Mixed offsets land on one UTC axis; the fraction is truncated; invalid text
    gives nulls.
    """
    e = epoch_seconds(F.col(text_col))
    return df.withColumn("epoch_s", e).withColumn("event_time", F.timestamp_seconds(F.col("epoch_s")))


def track_points(pings: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Valid pings ready for sequencing: journey, point id, epoch seconds, position.

    ``extra`` names more flat columns to carry along (speed, heading,
    captured_timestamp).
    """
    flat = add_event_time(flatten_pings(pings))
    cols = ["journey_id", "data_point_id", "epoch_s", "lon", "lat"] + list(extra or [])
    return flat.select(*cols)


def trace_columns(pings: DataFrame) -> DataFrame:
    """Project raw rows to the trace layout: time text, journey, lat, lon, speed."""
    return pings.select(
        F.col("capturedTimestamp").alias("captured_timestamp"),
        F.col("journeyId").alias("journey_id"),
        F.col("location.latitude").alias("lat"),
        F.col("location.longitude").alias("lon"),
        F.col("metrics.speed").alias("speed"),
    )


def pings_of_journey(pings: DataFrame, journey_id: str) -> DataFrame:
    """Raw rows of one journey id, matched exactly (case and spaces count)."""
    return pings.where(F.col("journeyId") == F.lit(journey_id))


def first_copy() -> Column:
    """Aggregate: the copy of a ping from the earliest folder; copies within a folder are
    ordered by their other columns, nulls first.  It holds each value once;
    ``first_copy_columns`` gives the raw columns back."""
    return F.min(F.struct(
        F.col("day"), F.col("hr"), F.col("capturedTimestamp"), F.col("journeyId"),
        F.col("location.latitude"), F.col("location.longitude"), F.col("metrics.speed"), F.col("metrics.heading"),
        F.col("location").isNotNull().alias("located"), F.col("metrics").isNotNull().alias("measured"))).alias("_first")


def first_copy_columns() -> list[Column]:
    """The raw columns, but for the data point id, of a ``first_copy``."""
    def group(there: str, *names: str) -> Column:
        return F.when(F.col(f"_first.{there}"), F.struct(*(F.col(f"_first.{c}").alias(c) for c in names)))
    return [F.col("_first.journeyId").alias("journeyId"), F.col("_first.capturedTimestamp").alias("capturedTimestamp"),
            group("located", "latitude", "longitude").alias("location"), group("measured", "speed", "heading").alias("metrics"),
            F.col("_first.day").alias("day"), F.col("_first.hr").alias("hr")]


def dedup_pings(pings: DataFrame) -> DataFrame:
    """One row per data point id: the copy from the earliest (day, hr) folder.

    Copies within one folder are ordered by time text, journey, latitude,
    longitude, speed and heading, nulls first.  Written as a ``min`` over a
    struct in that order, so it aggregates map-side before the shuffle and an
    id with very many copies never gathers them in one task.
    """
    return pings.groupBy("dataPointId").agg(first_copy()).select("dataPointId", *first_copy_columns())


def late_pings(pings: DataFrame, threshold_s: int = 3600) -> DataFrame:
    """Rows that landed in an hourly folder more than ``threshold_s`` after capture."""
    e = epoch_seconds(F.col("capturedTimestamp"))
    start = folder_start_seconds(F.col("day"), F.col("hr"))
    return (pings.select(
        F.col("dataPointId").alias("data_point_id"),
        F.col("journeyId").alias("journey_id"),
        e.alias("epoch_s"),
        start.alias("_folder_s"))
        .where(F.col("epoch_s").isNotNull() & (F.col("_folder_s") - F.col("epoch_s") > threshold_s))
        .select("data_point_id", "journey_id", "epoch_s",
                F.timestamp_seconds("_folder_s").alias("folder_start"),
                (F.col("_folder_s") - F.col("epoch_s")).alias("lateness_s")))


# --- Reference SQL (DuckDB) over the raw table ``gps_pings`` ----------------------
# Used by the tests as an independent statement of what the ping queries return.

CAPTURE_TIME_OK_SQL = (
    "coalesce(regexp_full_match(capturedTimestamp, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}[+-][0-9]{4}') "
    "AND try_strptime(capturedTimestamp, '%Y-%m-%dT%H:%M:%S.%g%z') IS NOT NULL, false)")
POSITION_OK_SQL = (
    "coalesce(location IS NOT NULL AND location.latitude IS NOT NULL AND location.longitude IS NOT NULL "
    "AND NOT isnan(location.latitude) AND NOT isnan(location.longitude) "
    "AND abs(location.latitude) <= 90 AND abs(location.longitude) <= 180, false)")
EPOCH_SQL = ("CAST(floor(epoch(try_strptime(capturedTimestamp, '%Y-%m-%dT%H:%M:%S.%g%z'))) AS BIGINT)")

PING_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN NOT {CAPTURE_TIME_OK_SQL} THEN 'bad_time'
                 WHEN NOT {POSITION_OK_SQL} THEN 'bad_position' END AS reason
  FROM gps_pings) WHERE reason IS NOT NULL
"""

FLATTEN_PINGS_SQL = f"""
SELECT journeyId AS journey_id, dataPointId AS data_point_id, capturedTimestamp AS captured_timestamp,
       location.longitude AS lon, location.latitude AS lat, metrics.speed AS speed, metrics.heading AS heading
FROM gps_pings WHERE {CAPTURE_TIME_OK_SQL} AND {POSITION_OK_SQL}
"""

ADD_EVENT_TIME_SQL = f"""
SELECT data_point_id, captured_timestamp, epoch_s, to_timestamp(epoch_s) AS event_time FROM (
  SELECT dataPointId AS data_point_id, capturedTimestamp AS captured_timestamp,
         CASE WHEN {CAPTURE_TIME_OK_SQL} THEN {EPOCH_SQL} END AS epoch_s
  FROM gps_pings)
"""

TRACE_COLUMNS_SQL = """
SELECT capturedTimestamp AS captured_timestamp, journeyId AS journey_id, location.latitude AS lat,
       location.longitude AS lon, metrics.speed AS speed
FROM gps_pings
"""

PINGS_OF_PLACEHOLDER_JOURNEY_SQL = """
SELECT * FROM gps_pings WHERE journeyId = '0000000000000000000000000000000000000000'
"""

LATE_PINGS_SQL = f"""
SELECT data_point_id, journey_id, epoch_s, to_timestamp(folder_s) AS folder_start, folder_s - epoch_s AS lateness_s
FROM (SELECT dataPointId AS data_point_id, journeyId AS journey_id, {EPOCH_SQL} AS epoch_s,
             CAST(epoch(CAST(day AS DATE)) AS BIGINT) + hr * 3600 AS folder_s
      FROM gps_pings WHERE {CAPTURE_TIME_OK_SQL})
WHERE folder_s - epoch_s > 3600
"""

DEDUP_PINGS_SQL = """
SELECT dataPointId, journeyId, capturedTimestamp, location, metrics, day, hr FROM (
  SELECT *, row_number() OVER (PARTITION BY dataPointId ORDER BY day NULLS FIRST, hr NULLS FIRST,
      capturedTimestamp NULLS FIRST, journeyId NULLS FIRST, location.latitude NULLS FIRST,
      location.longitude NULLS FIRST, metrics.speed NULLS FIRST, metrics.heading NULLS FIRST) AS rn
  FROM gps_pings) WHERE rn = 1
"""
