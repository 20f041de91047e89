"""Trip assembly, length, validity and the text report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripframe.functions.geodesy import flat_length_m
from tripframe.functions.timestamps import utc_text
from tripframe.functions.wkt import linestring_wkt
from tripframe.operators.pings import track_points
from tripframe.operators.segments import CHUNK_S, MAX_GAP_S, MAX_HOP_M, segment_trips

TRIP_REPORT_COLUMNS = ["wkt", "journey_id", "end_time", "distance_m"]


def assemble_trips(segmented: DataFrame, keys: list[str] | tuple[str, ...] = ("journey_id",)) -> DataFrame:
    """Collect each trip segment's vertices in order, with its end time.

    One row per (keys, segment_no) with a start ping; drop pings are left out
    and stay pings add no vertex but extend the end time.  The grouping reuses
    the segmentation's partitioning where it can, and collect_list combines
    map-side before the shuffle.  Besides ``path`` and ``end_epoch_s`` the row
    carries ``start_epoch_s``, ``drive_s`` and ``stand_s`` (the time spent moving and standing) and, when speed is
    present, ``max_speed`` (the largest non-negative speed among the segment's pings).
    """
    keys = list(keys)
    kept = segmented.where(F.col("role") != "drop")
    aggs = [
        F.array_sort(F.collect_list(F.when(F.col("role") != "stay",
                                           F.struct("seq", "lon", "lat")))).alias("_pts"),
        F.max("epoch_s").alias("end_epoch_s"),
        F.min(F.when(F.col("role") == "start", F.col("epoch_s"))).alias("start_epoch_s"),
        F.sum(F.when(F.col("role") == "move", F.col("dt_s")).otherwise(0)).alias("drive_s"),
        F.sum(F.when(F.col("role") == "stay", F.col("dt_s")).otherwise(0)).alias("stand_s"),
        F.max(F.when(F.col("role") == "start", F.lit(1)).otherwise(F.lit(0))).alias("_has_start"),
        F.min(F.when(F.col("role") == "start", F.struct("epoch_s", "data_point_id", "lon", "lat"))).alias("start_key"),
    ]
    if "speed" in segmented.columns:
        aggs.append(F.max(F.when(F.col("speed") >= 0, F.col("speed"))).alias("max_speed"))
    grouped = kept.groupBy("_gk", "segment_no").agg(*aggs).where(F.col("_has_start") == 1)
    path = F.transform(F.col("_pts"), lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat")))
    extra = ["max_speed"] if "speed" in segmented.columns else []
    return grouped.select(*[F.col("_gk")[k].alias(k) for k in keys], "segment_no",
                          path.alias("path"), "start_epoch_s", "end_epoch_s", "drive_s", "stand_s", "start_key", *extra)


def trip_length(trips: DataFrame) -> DataFrame:
    """Add ``distance_m``: flat path length in degrees scaled to metres, rounded once."""
    return trips.withColumn("distance_m", flat_length_m(F.col("path")))


def valid_trips(trips: DataFrame, min_vertices: int = 2, min_distance_m: int = 0) -> DataFrame:
    """Keep segments with at least two vertices and a rounded length above zero."""
    return trips.where((F.size("path") >= min_vertices) & (F.col("distance_m") > min_distance_m))


def trip_report(trips: DataFrame, leading: list[str] | None = None) -> DataFrame:
    """Render trips as WKT text, journey id, UTC end-time text and whole metres.

    ``leading`` names key columns to keep in front (such as a region id).
    """
    return trips.select(
        *(leading or []),
        linestring_wkt(F.col("path")).alias("wkt"),
        F.col("journey_id"),
        utc_text(F.col("end_epoch_s")).alias("end_time"),
        F.col("distance_m").cast("long").alias("distance_m"),
    )


def trips_longer_than(trips: DataFrame, metres: int) -> DataFrame:
    """Keep trips strictly longer than a whole number of metres."""
    if int(metres) != metres:
        raise ValueError("the length limit must be a whole number of metres")
    return trips.where(F.col("distance_m") > F.lit(int(metres)))


def build_trips(points: DataFrame, keys: list[str] | tuple[str, ...] = ("journey_id",),
                max_gap_s: int | Column = MAX_GAP_S, max_hop_m: float | Column = MAX_HOP_M,
                chunk_s: int = CHUNK_S) -> DataFrame:
    """Valid trips from sequenced points: segment, assemble, measure, filter.

    Returns keys, segment_no, path, start_epoch_s, end_epoch_s, [max_speed],
    vertices and distance_m.
    """
    seg = segment_trips(points, keys=keys, max_gap_s=max_gap_s, max_hop_m=max_hop_m, chunk_s=chunk_s)
    trips = valid_trips(trip_length(assemble_trips(seg, keys=keys)))
    return trips.withColumn("vertices", F.size("path"))


def make_trips(pings: DataFrame, max_gap_s: int = MAX_GAP_S, max_hop_m: float = MAX_HOP_M,
               chunk_s: int = CHUNK_S) -> DataFrame:
    """Raw pings to the trip report: wkt, journey_id, end_time, distance_m."""
    return trip_report(build_trips(track_points(pings), max_gap_s=max_gap_s, max_hop_m=max_hop_m, chunk_s=chunk_s))


# --- Reference SQL (DuckDB) over ``gps_pings`` ------------------------------------
# A recursive walk of each journey, one ping per step, following the trip rules
# literally; it shares nothing with the windowed method above.


def _ecef_sql(lat: str, lon: str) -> tuple[str, str, str]:
    n = f"(6378137.0 / sqrt(1 - 0.0066943799901413165 * pow(sin(radians({lat})), 2)))"
    return (f"({n} * cos(radians({lat})) * cos(radians({lon})))",
            f"({n} * cos(radians({lat})) * sin(radians({lon})))",
            f"({n} * (1 - 0.0066943799901413165) * sin(radians({lat})))")


def _hop_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a, b = _ecef_sql(lat1, lon1), _ecef_sql(lat2, lon2)
    chord = f"sqrt(pow({b[0]} - {a[0]}, 2) + pow({b[1]} - {a[1]}, 2) + pow({b[2]} - {a[2]}, 2))"
    return f"(2 * 6371008.8 * asin(least(1.0, {chord} / (2 * 6371008.8))))"


def _walk_sql() -> str:
    from tripframe.operators.pings import CAPTURE_TIME_OK_SQL, EPOCH_SQL, POSITION_OK_SQL
    hop = _hop_sql("w.lat", "w.lon", "n.lat", "n.lon")
    return f"""
WITH RECURSIVE pts AS (
  SELECT journeyId AS journey_id, dataPointId AS data_point_id, {EPOCH_SQL} AS epoch_s,
         location.longitude AS lon, location.latitude AS lat, metrics.speed AS speed
  FROM gps_pings WHERE {CAPTURE_TIME_OK_SQL} AND {POSITION_OK_SQL}
), seqd AS (
  SELECT *, row_number() OVER (PARTITION BY journey_id ORDER BY epoch_s, data_point_id, lon, lat) AS seq FROM pts
), walk AS (
  SELECT journey_id, seq, data_point_id, epoch_s, lon, lat, speed, 'start' AS role, CAST(1 AS BIGINT) AS segment_no
  FROM seqd WHERE seq = 1
  UNION ALL
  SELECT n.journey_id, n.seq, n.data_point_id, n.epoch_s, n.lon, n.lat, n.speed,
         CASE WHEN w.role = 'drop' THEN 'start'
              WHEN n.lon = w.lon AND n.lat = w.lat THEN 'stay'
              WHEN n.epoch_s - w.epoch_s < 300 AND {hop} < 1000 THEN 'move'
              ELSE 'drop' END,
         w.segment_no + CASE WHEN w.role = 'drop' THEN 1 ELSE 0 END
  FROM walk w JOIN seqd n ON n.journey_id IS NOT DISTINCT FROM w.journey_id AND n.seq = w.seq + 1
), segs AS (
  SELECT journey_id, segment_no, max(epoch_s) AS end_epoch_s,
         min(epoch_s) FILTER (WHERE role = 'start') AS start_epoch_s,
         max(speed) FILTER (WHERE speed >= 0) AS max_speed,
         list({{'lon': lon, 'lat': lat}} ORDER BY seq) FILTER (WHERE role IN ('start', 'move')) AS path
  FROM walk WHERE role <> 'drop' GROUP BY journey_id, segment_no
), measured AS (
  SELECT *, CASE WHEN len(path) >= 2 THEN CAST(floor(list_reduce(list_transform(
              list_zip(path[1:len(path) - 1], path[2:len(path)]),
              lambda s: sqrt((s[2].lon - s[1].lon) * (s[2].lon - s[1].lon) + (s[2].lat - s[1].lat) * (s[2].lat - s[1].lat))),
              lambda x, y: x + y) / 180 * pi() * 6371393 + 0.5) AS BIGINT) ELSE 0 END AS distance_m
  FROM segs
), trips AS (
  SELECT *, strftime(make_timestamp(end_epoch_s * 1000000), '%Y-%m-%dT%H:%M:%SZ') AS end_time
  FROM measured WHERE len(path) >= 2 AND distance_m > 0
)"""


def _plain_sql(x: str) -> str:
    return f"rtrim(rtrim(printf('%.6f', {x}), '0'), '.')"


def _wkt_sql(path: str) -> str:
    return (f"'LINESTRING (' || array_to_string(list_transform({path}, lambda p: {_plain_sql('p.lon')} || ' ' || "
            f"{_plain_sql('p.lat')}), ', ') || ')'")


MAKE_TRIPS_SQL = _walk_sql() + f"""
SELECT {_wkt_sql('path')} AS wkt, journey_id, end_time, distance_m FROM trips
"""

TRIPS_LONGER_THAN_100_SQL = MAKE_TRIPS_SQL + " WHERE distance_m > 100"

SEGMENT_TRIPS_SQL = _walk_sql() + """
SELECT journey_id, data_point_id, CAST(seq AS INTEGER) AS seq, epoch_s, role, segment_no FROM walk
"""

SEQUENCE_PINGS_SQL = _walk_sql() + """
SELECT journey_id, data_point_id, epoch_s, CAST(seq AS INTEGER) AS seq FROM walk
"""

MARK_STATIONARY_SQL = _walk_sql() + """
SELECT journey_id, data_point_id, CAST(seq AS INTEGER) AS seq,
       coalesce(lon = lag(lon) OVER w AND lat = lag(lat) OVER w, false) AS is_stationary
FROM walk WINDOW w AS (PARTITION BY journey_id ORDER BY seq)
"""

ASSEMBLE_TRIPS_SQL = _walk_sql() + """
SELECT journey_id, segment_no, path, end_epoch_s FROM measured
"""

TRIP_LENGTH_SQL = _walk_sql() + """
SELECT journey_id, segment_no, distance_m FROM measured
"""

VALID_TRIPS_SQL = _walk_sql() + """
SELECT journey_id, segment_no, CAST(len(path) AS INTEGER) AS vertices, end_epoch_s, distance_m FROM trips
"""

TRIP_DURATIONS_SQL = _walk_sql() + """
SELECT journey_id, start_epoch_s, end_epoch_s, end_epoch_s - start_epoch_s AS duration_s, distance_m FROM trips
"""

TRIP_SPEED_SQL = _walk_sql() + """
SELECT journey_id, end_time, end_epoch_s - start_epoch_s AS duration_s, distance_m,
       CASE WHEN end_epoch_s > start_epoch_s THEN distance_m / (end_epoch_s - start_epoch_s) * 3.6 END AS avg_kmh,
       max_speed
FROM trips
"""

TRIP_ENDPOINTS_SQL = _walk_sql() + """
SELECT journey_id, end_time, path[1].lon AS start_lon, path[1].lat AS start_lat,
       path[len(path)].lon AS end_lon, path[len(path)].lat AS end_lat
FROM trips
"""

TRIP_ENVELOPES_SQL = _walk_sql() + """
SELECT journey_id, end_time, list_min(list_transform(path, lambda p: p.lon)) AS min_lon,
       list_min(list_transform(path, lambda p: p.lat)) AS min_lat,
       list_max(list_transform(path, lambda p: p.lon)) AS max_lon,
       list_max(list_transform(path, lambda p: p.lat)) AS max_lat
FROM trips
"""

TRIP_LENGTH_HISTOGRAM_SQL = _walk_sql() + """
SELECT CAST(pow(10, length(CAST(distance_m AS VARCHAR)) - 1) AS BIGINT) AS bucket_m, count(*) AS trips,
       sum(distance_m) AS distance_m
FROM trips GROUP BY 1
"""

DAILY_TRIP_TOTALS_SQL = _walk_sql() + """
SELECT left(end_time, 10) AS end_day, count(*) AS trips, sum(distance_m) AS distance_m,
       count(DISTINCT journey_id) AS journeys
FROM trips GROUP BY 1
"""

TOP_JOURNEYS_BY_DISTANCE_SQL = _walk_sql() + """
SELECT CAST(row_number() OVER (ORDER BY distance_m DESC, journey_id) AS INTEGER) AS rank, journey_id, trips,
       distance_m
FROM (SELECT journey_id, count(*) AS trips, sum(distance_m) AS distance_m FROM trips
      WHERE journey_id IS NOT NULL GROUP BY journey_id)
QUALIFY rank <= 20
"""

LONGEST_TRIPS_SQL = _walk_sql() + f"""
SELECT CAST(row_number() OVER (ORDER BY distance_m DESC, journey_id ASC NULLS LAST, end_time, wkt) AS INTEGER) AS rank,
       wkt, journey_id, end_time, distance_m
FROM (SELECT {_wkt_sql('path')} AS wkt, journey_id, end_time, distance_m FROM trips)
QUALIFY rank <= 100
"""

JOURNEY_SUMMARY_SQL = _walk_sql() + """
SELECT w.journey_id, w.pings, w.first_epoch_s, w.last_epoch_s, coalesce(t.trips, 0) AS trips,
       CAST(coalesce(t.distance_m, 0) AS BIGINT) AS distance_m, w.dropped
FROM (SELECT journey_id, count(*) AS pings, min(epoch_s) AS first_epoch_s, max(epoch_s) AS last_epoch_s,
             count(*) FILTER (WHERE role = 'drop') AS dropped FROM walk GROUP BY journey_id) w
LEFT JOIN (SELECT journey_id, count(*) AS trips, sum(distance_m) AS distance_m FROM trips GROUP BY journey_id) t
  ON w.journey_id IS NOT DISTINCT FROM t.journey_id
"""

STOP_DWELLS_SQL = _walk_sql() + """
SELECT journey_id, lon, lat, min(epoch_s) AS start_epoch_s, max(epoch_s) AS end_epoch_s, count(*) AS pings,
       max(epoch_s) - min(epoch_s) AS dwell_s
FROM (SELECT *, seq - row_number() OVER (PARTITION BY journey_id, lon, lat ORDER BY seq) AS island FROM walk)
GROUP BY journey_id, lon, lat, island
HAVING count(*) >= 2 AND max(epoch_s) - min(epoch_s) >= 300
"""
