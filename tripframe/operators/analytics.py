"""Reports over pings, segments and built trips.

Every report is an aggregation or a narrow projection over the outputs of
trip building; groupings aggregate map-side before they shuffle, distinct
counts go through Spark's two-phase distinct aggregation, and rankings use a
distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripframe.functions.geodesy import flat_length_m, path_geodesic_m
from tripframe.functions.timestamps import epoch_seconds, is_valid_capture_time, utc_day, utc_text
from tripframe.operators.pings import (
    CAPTURE_TIME_OK_SQL,
    EPOCH_SQL,
    LATE_PINGS_SQL,
    POSITION_OK_SQL,
    is_valid_position,
    late_pings,
    valid_raw_pings,
)
from tripframe.operators.segments import hop_m

# Checks counted by the feed-quality report, in report order.
QUALITY_CHECKS = ["bad_time", "bad_position", "null_journey", "padded_journey", "upper_journey",
                  "null_speed", "negative_speed", "null_heading", "repeated_point", "late"]


# --- journeys -------------------------------------------------------------------

def journey_summary(segmented: DataFrame) -> DataFrame:
    """Per journey group: valid pings, time span, trips, total length, dropped pings.

    Pings are summed up by trip first, which is also where a trip's length is measured."""
    vertex = F.when(F.col("role").isin("start", "move"), F.struct("seq", "lon", "lat"))
    segments = segmented.groupBy("_gk", "segment_no").agg(
        F.count(F.lit(1)).alias("pings"), F.min("epoch_s").alias("first_epoch_s"), F.max("epoch_s").alias("last_epoch_s"),
        F.count_if(F.col("role") == "drop").alias("dropped"), F.array_sort(F.collect_list(vertex)).alias("_path"))
    segments = segments.withColumn("distance_m", flat_length_m(F.col("_path")))  # 0 for fewer than two vertices
    return (segments.groupBy("_gk").agg(
        F.sum("pings").alias("pings"), F.min("first_epoch_s").alias("first_epoch_s"), F.max("last_epoch_s").alias("last_epoch_s"),
        F.count_if(F.col("distance_m") > 0).alias("trips"), F.sum("distance_m").alias("distance_m"), F.sum("dropped").alias("dropped"))
        .select(F.col("_gk.journey_id").alias("journey_id"), "pings", "first_epoch_s", "last_epoch_s", "trips", "distance_m", "dropped"))


def speed_profile(points: DataFrame) -> DataFrame:
    """Per journey group: count, mean and maximum of usable (non-negative) speeds."""
    usable = F.when(F.col("speed") >= 0, F.col("speed"))
    return (points.withColumn("_gk", F.struct("journey_id")).groupBy("_gk")
            .agg(F.count(usable).alias("speed_pings"), F.avg(usable).alias("avg_speed"),
                 F.max(usable).alias("max_speed"))
            .select(F.col("_gk.journey_id").alias("journey_id"), "speed_pings", "avg_speed", "max_speed"))


def mixed_offset_journeys(pings: DataFrame) -> DataFrame:
    """Journeys whose capture-time texts carry more than one UTC offset."""
    rows = pings.where(F.col("journeyId").isNotNull() & is_valid_capture_time(F.col("capturedTimestamp")))
    return (rows.groupBy(F.col("journeyId").alias("journey_id"))
            .agg(F.array_sort(F.collect_set(F.substring("capturedTimestamp", -5, 5))).alias("offsets"),
                 F.count(F.lit(1)).alias("pings"))
            .where(F.size("offsets") >= 2))


def journey_id_variants(pings: DataFrame) -> DataFrame:
    """Raw journey ids that differ from another only by letter case or outer spaces."""
    per_value = (pings.where(F.col("journeyId").isNotNull()).groupBy(F.col("journeyId").alias("variant"))
                 .agg(F.count(F.lit(1)).alias("pings"))
                 .withColumn("norm_id", F.lower(F.trim(F.col("variant")))))
    # One row per distinct raw value, so each norm_id group is as small as its variants.
    return (per_value.withColumn("_k", F.count(F.lit(1)).over(Window.partitionBy("norm_id")))
            .where(F.col("_k") >= 2).select("variant", "norm_id", "pings"))


# --- segments -----------------------------------------------------------------

def hop_metrics(segmented: DataFrame) -> DataFrame:
    """Seconds and WGS84 metres from the previous ping of the journey."""
    return segmented.select("journey_id", "data_point_id", "seq", "epoch_s", "dt_s", hop_m().alias("hop_m"))


def break_events(segmented: DataFrame, max_gap_s: int = 300, max_hop_m: float = 1000.0) -> DataFrame:
    """Pings that broke a trip, with the gap and distance and which limit they broke."""
    drops = segmented.where(F.col("role") == "drop").withColumn("hop_m", hop_m())
    gap, jump = F.col("dt_s") >= max_gap_s, F.col("hop_m") >= max_hop_m
    reason = F.when(gap & jump, "both").when(gap, "gap").when(jump, "jump")
    return drops.select("journey_id", "data_point_id", "epoch_s", "dt_s", "hop_m", reason.alias("reason"))


def position_jumps(segmented: DataFrame, max_kmh: float = 200.0) -> DataFrame:
    """Later pings of consecutive pairs whose distance and time imply an impossible speed."""
    pairs = segmented.where(F.col("seq") > 1).withColumn("hop_m", hop_m())
    kmh = F.when(F.col("dt_s") > 0, F.col("hop_m") / F.col("dt_s") * F.lit(3.6))
    return (pairs.withColumn("implied_kmh", kmh)
            .where((F.col("hop_m") > 0) & (F.coalesce(F.col("implied_kmh") > max_kmh, F.lit(False))
                                           | (F.col("dt_s") == 0)))
            .select("journey_id", "data_point_id", "epoch_s", "dt_s", "hop_m", "implied_kmh"))


def stop_dwells(segmented: DataFrame, min_dwell_s: int = 300) -> DataFrame:
    """Runs of consecutive pings at exactly one position lasting at least ``min_dwell_s``.

    A run opens with a ping that moved, and its number is that ping's ``seq``.  Numbers
    are found within the time chunks of the segmentation; a chunk that opens within a
    run takes the last number of the chunks before it.  So neither a busy journey nor a
    depot where it stands gathers in one task.
    """
    chunk = ["_gk", "_b"]
    upto = Window.partitionBy(*chunk).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opened = F.when(~F.col("is_stationary"), F.col("seq"))
    local = segmented.select(*chunk, "seq", "lon", "lat", "epoch_s", F.max(opened).over(upto).alias("_open"))
    earlier = Window.partitionBy("_gk").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    inherited = local.groupBy(*chunk).agg(F.max("_open").alias("_last")).select(*chunk, F.max("_last").over(earlier).alias("_before"))
    runs = local.join(inherited, chunk).groupBy("_gk", F.coalesce("_open", "_before").alias("_run")).agg(
        F.first("lon").alias("lon"), F.first("lat").alias("lat"), F.min("epoch_s").alias("start_epoch_s"),
        F.max("epoch_s").alias("end_epoch_s"), F.count(F.lit(1)).alias("pings"))
    return (runs.withColumn("dwell_s", F.col("end_epoch_s") - F.col("start_epoch_s"))
            .where((F.col("pings") >= 2) & (F.col("dwell_s") >= min_dwell_s))
            .select(F.col("_gk.journey_id").alias("journey_id"), "lon", "lat", "start_epoch_s", "end_epoch_s",
                    "pings", "dwell_s"))


# --- trips -------------------------------------------------------------------

def trip_durations(trips: DataFrame) -> DataFrame:
    """Each trip's opening and end time, duration (possibly 0) and length."""
    return trips.select("journey_id", "start_epoch_s", "end_epoch_s",
                        (F.col("end_epoch_s") - F.col("start_epoch_s")).alias("duration_s"), "distance_m")


def trip_speed(trips: DataFrame) -> DataFrame:
    """Average speed from length and duration, and the top reported speed."""
    duration = F.col("end_epoch_s") - F.col("start_epoch_s")
    return trips.select(
        "journey_id", utc_text(F.col("end_epoch_s")).alias("end_time"), duration.alias("duration_s"),
        "distance_m", F.when(duration > 0, F.col("distance_m") / duration * F.lit(3.6)).alias("avg_kmh"),
        "max_speed")


def trip_endpoints(report_cols: DataFrame) -> DataFrame:
    """Position of each trip's first and last vertex."""
    return report_cols.select(
        "journey_id", "end_time",
        F.get(F.col("path"), 0)["lon"].alias("start_lon"), F.get(F.col("path"), 0)["lat"].alias("start_lat"),
        F.get(F.col("path"), F.size("path") - 1)["lon"].alias("end_lon"), F.get(F.col("path"), F.size("path") - 1)["lat"].alias("end_lat"))


def trip_envelopes(report_cols: DataFrame) -> DataFrame:
    """Each trip's bounding box, with no wrap at the antimeridian."""
    lons = F.transform("path", lambda p: p["lon"])
    lats = F.transform("path", lambda p: p["lat"])
    return report_cols.select("journey_id", "end_time",
                              F.array_min(lons).alias("min_lon"), F.array_min(lats).alias("min_lat"),
                              F.array_max(lons).alias("max_lon"), F.array_max(lats).alias("max_lat"))


def antimeridian_trips(report_cols: DataFrame) -> DataFrame:
    """Trips with a step of more than 180° in longitude, with their true geodesic length."""
    steps = F.exists(F.transform("path", lambda p, i: F.when(
        i > 0, F.abs(p["lon"] - F.get(F.col("path"), i - 1)["lon"]) > 180).otherwise(F.lit(False))), lambda b: b)
    return (report_cols.where(steps)
            .select("journey_id", "end_time", "distance_m", path_geodesic_m(F.col("path")).alias("geodesic_m")))


def trip_length_histogram(trips: DataFrame) -> DataFrame:
    """Trips and total length per decade bucket (largest power of ten not above the length)."""
    digits = F.length(F.col("distance_m").cast("string"))
    bucket = F.pow(F.lit(10), digits - 1).cast("long")
    return (trips.groupBy(bucket.alias("bucket_m"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("distance_m").alias("distance_m")))


def longest_trips(report: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` longest trips, ranked; a distributed top-k, then numbering of n rows."""
    order = [F.col("distance_m").desc(), F.col("journey_id").asc_nulls_last(),
             F.col("end_time").asc(), F.col("wkt").asc()]
    top = report.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "wkt", "journey_id", "end_time", "distance_m")


def top_journeys_by_distance(trips: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` journeys with the greatest total trip length; a distributed top-k."""
    per = (trips.where(F.col("journey_id").isNotNull()).groupBy("journey_id")
           .agg(F.count(F.lit(1)).alias("trips"), F.sum("distance_m").alias("distance_m")))
    order = [F.col("distance_m").desc(), F.col("journey_id").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "journey_id", "trips", "distance_m")


def daily_trip_totals(report: DataFrame) -> DataFrame:
    """Trips, length and distinct journeys per UTC day of trip end."""
    return (report.groupBy(F.substring("end_time", 1, 10).alias("end_day"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("distance_m").alias("distance_m"),
                 F.countDistinct("journey_id").alias("journeys")))


# --- pings ---------------------------------------------------------------------

def hourly_ping_counts(pings: DataFrame) -> DataFrame:
    """Distinct valid pings and journeys per UTC hour of capture."""
    e = epoch_seconds(F.col("capturedTimestamp"))
    valid = valid_raw_pings(pings).withColumn("_h", e - F.pmod(e, F.lit(3600)))
    return (valid.groupBy(F.timestamp_seconds("_h").alias("hour_start"))
            .agg(F.countDistinct("dataPointId").alias("pings"), F.countDistinct("journeyId").alias("journeys")))


def decimal_cell(v: Column, per_degree: int) -> Column:
    """floor(v * per_degree) on the value's shortest decimal form, exactly."""
    return F.floor(v.cast("decimal(24,12)") * F.lit(per_degree)).cast("long")


def grid_ping_density(pings: DataFrame, per_degree: int = 100) -> DataFrame:
    """Distinct pings and journeys per grid cell of 1/per_degree degree."""
    rows = pings.where(is_valid_position(F.col("location")))
    return (rows.groupBy(decimal_cell(F.col("location.longitude"), per_degree).alias("cell_x"),
                         decimal_cell(F.col("location.latitude"), per_degree).alias("cell_y"))
            .agg(F.countDistinct("dataPointId").alias("pings"), F.countDistinct("journeyId").alias("journeys")))


def ping_quality_counts(pings: DataFrame) -> DataFrame:
    """Rows failing each feed-quality check; always one row per check."""
    jid, speed, heading = F.col("journeyId"), F.col("metrics.speed"), F.col("metrics.heading")

    def count_if(c: Column) -> Column:
        return F.sum(F.when(c, 1).otherwise(0)).cast("long")

    late_n = late_pings(pings).agg(F.count(F.lit(1)).alias("late"))
    counts = pings.agg(
        count_if(~is_valid_capture_time(F.col("capturedTimestamp"))).alias("bad_time"),
        count_if(~is_valid_position(F.col("location"))).alias("bad_position"),
        count_if(jid.isNull()).alias("null_journey"),
        count_if(F.coalesce(jid != F.trim(jid), F.lit(False))).alias("padded_journey"),
        count_if(F.coalesce(jid.rlike("[A-Z]"), F.lit(False))).alias("upper_journey"),
        count_if(speed.isNull()).alias("null_speed"),
        count_if(F.coalesce(speed < 0, F.lit(False))).alias("negative_speed"),
        count_if(heading.isNull()).alias("null_heading"),
        (F.count(F.lit(1)) - F.countDistinct("dataPointId")).alias("repeated_point"))
    both = counts.withColumn("late", late_n.scalar())
    stack = ", ".join(f"'{c}', {c}" for c in QUALITY_CHECKS)
    return both.select(F.expr(f"stack({len(QUALITY_CHECKS)}, {stack}) AS (check, rows)"))


def approx_journeys_per_cell(pings: DataFrame, per_degree: int = 100, precision: int = 14) -> DataFrame:
    """HyperLogLog sketch of distinct journeys per grid cell, with 2^precision slots.

    The sketch lists small sets one by one, so cells with few journeys are exact."""
    rows = pings.where(is_valid_position(F.col("location")))
    return (rows.groupBy(decimal_cell(F.col("location.longitude"), per_degree).alias("cell_x"),
                         decimal_cell(F.col("location.latitude"), per_degree).alias("cell_y"))
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("journeyId", precision)), F.lit(0)).cast("double").alias("est_journeys")))


def approx_distinct_journeys_per_day(pings: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct active journeys per UTC capture day."""
    valid = valid_raw_pings(pings).where(F.col("journeyId").isNotNull())
    day = utc_day(epoch_seconds(F.col("capturedTimestamp")))
    return (valid.groupBy(day.alias("day"))
            .agg(F.approx_count_distinct("journeyId", rsd).cast("double").alias("est_journeys")))


def approx_trip_length_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of trip length from a mergeable quantile sketch."""
    qs = [0.5, 0.9, 0.99]
    est = trips.agg(F.percentile_approx("distance_m", qs, accuracy).alias("_v"))
    return est.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                             F.col("_v").alias("distance_m"))).alias("_z")).select(
        F.col("_z.q").alias("q"), F.col("_z.distance_m").cast("long").alias("distance_m"))


def approx_heavy_journeys(pings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Journey ids carrying at least ``min_share`` of valid pings, with their share.

    Counts per journey are combined map-side, so only one small row per journey
    and task is shuffled; the total comes from a scalar subquery.
    """
    valid = valid_raw_pings(pings).select("journeyId")
    per = valid.groupBy("journeyId").agg(F.count(F.lit(1)).alias("_n"))
    total = valid.agg(F.count(F.lit(1))).scalar()
    return (per.where(F.col("journeyId").isNotNull())
            .withColumn("est_share", F.col("_n") / total)
            .where(F.col("est_share") >= min_share)
            .select(F.col("journeyId").alias("journey_id"), "est_share"))


# --- stop places -----------------------------------------------------------------

def _checkpointed(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        raise RuntimeError("set a shared checkpoint directory (spark.checkpoint.dir) for iterative jobs")
    return df.checkpoint(eager=True)


def stop_place_clusters(stops: DataFrame, per_degree: int = 1000) -> DataFrame:
    """Connected places of stop cells under the 8-neighbourhood.

    Cells carry a label, initially themselves; each round a cell takes the
    smallest label among itself and its neighbours, then jumps to its label's
    label.  Rounds repeat until no label changes; lineage is cut every round
    with a checkpoint in the shared checkpoint folder.
    """
    cells = (stops.groupBy(decimal_cell(F.col("lon"), per_degree).alias("cell_x"),
                           decimal_cell(F.col("lat"), per_degree).alias("cell_y"))
             .agg(F.count(F.lit(1)).alias("stops")))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0)])
    probes = (cells.select("cell_x", "cell_y", F.explode(offsets).alias("_o"))
              .select("cell_x", "cell_y", (F.col("cell_x") + F.col("_o.dx")).alias("n_x"),
                      (F.col("cell_y") + F.col("_o.dy")).alias("n_y")))
    targets = cells.select(F.col("cell_x").alias("n_x"), F.col("cell_y").alias("n_y"))
    edges = _checkpointed(probes.join(targets, on=["n_x", "n_y"]))
    labels = _checkpointed(cells.select("cell_x", "cell_y", F.struct("cell_x", "cell_y").alias("label")))
    while True:
        via = (edges.join(labels.select(F.col("cell_x").alias("n_x"), F.col("cell_y").alias("n_y"),
                                        F.col("label").alias("_nl")), on=["n_x", "n_y"])
               .groupBy("cell_x", "cell_y").agg(F.min("_nl").alias("_nl")))
        step = (labels.join(via, on=["cell_x", "cell_y"], how="left")
                .select("cell_x", "cell_y", F.least("label", F.coalesce("_nl", "label")).alias("label")))
        jumped = (step.alias("a").join(step.select(F.struct("cell_x", "cell_y").alias("_k"),
                                                   F.col("label").alias("_ll")).alias("b"),
                                       F.col("a.label") == F.col("b._k"), "left")
                  .select("cell_x", "cell_y", F.least("label", F.coalesce("_ll", "label")).alias("label")))
        new = _checkpointed(jumped)
        changed = (new.join(labels.withColumnRenamed("label", "_old"), on=["cell_x", "cell_y"])
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = new
        if changed == 0:
            break
    return (cells.join(labels, on=["cell_x", "cell_y"])
            .select("cell_x", "cell_y", "stops", F.col("label.cell_x").alias("place_x"),
                    F.col("label.cell_y").alias("place_y")))


# --- Reference SQL (DuckDB) over ``gps_pings`` ------------------------------------

PING_QUALITY_COUNTS_SQL = f"""
WITH p AS (SELECT *, {CAPTURE_TIME_OK_SQL} AS time_ok, {POSITION_OK_SQL} AS pos_ok FROM gps_pings),
late AS ({LATE_PINGS_SQL})
SELECT 'bad_time' AS "check", count(*) FILTER (WHERE NOT time_ok) AS rows FROM p
UNION ALL SELECT 'bad_position', count(*) FILTER (WHERE NOT pos_ok) FROM p
UNION ALL SELECT 'null_journey', count(*) FILTER (WHERE journeyId IS NULL) FROM p
UNION ALL SELECT 'padded_journey', count(*) FILTER (WHERE journeyId <> trim(journeyId, ' ')) FROM p
UNION ALL SELECT 'upper_journey', count(*) FILTER (WHERE regexp_matches(journeyId, '[A-Z]')) FROM p
UNION ALL SELECT 'null_speed', count(*) FILTER (WHERE metrics.speed IS NULL) FROM p
UNION ALL SELECT 'negative_speed', count(*) FILTER (WHERE metrics.speed < 0) FROM p
UNION ALL SELECT 'null_heading', count(*) FILTER (WHERE metrics.heading IS NULL) FROM p
UNION ALL SELECT 'repeated_point', count(*) - count(DISTINCT dataPointId) FROM p
UNION ALL SELECT 'late', count(*) FROM late
"""

JOURNEY_ID_VARIANTS_SQL = """
WITH v AS (SELECT journeyId AS variant, lower(trim(journeyId, ' ')) AS norm_id, count(*) AS pings
           FROM gps_pings WHERE journeyId IS NOT NULL GROUP BY journeyId)
SELECT variant, norm_id, pings FROM v
WHERE norm_id IN (SELECT norm_id FROM v GROUP BY norm_id HAVING count(*) >= 2)
"""

MIXED_OFFSET_JOURNEYS_SQL = f"""
SELECT journeyId AS journey_id, list_sort(list(DISTINCT right(capturedTimestamp, 5))) AS offsets, count(*) AS pings
FROM gps_pings WHERE journeyId IS NOT NULL AND {CAPTURE_TIME_OK_SQL}
GROUP BY journeyId HAVING count(DISTINCT right(capturedTimestamp, 5)) >= 2
"""

HOURLY_PING_COUNTS_SQL = f"""
SELECT to_timestamp(e - e % 3600) AS hour_start, count(DISTINCT dataPointId) AS pings,
       count(DISTINCT journeyId) AS journeys
FROM (SELECT *, {EPOCH_SQL} AS e FROM gps_pings WHERE {CAPTURE_TIME_OK_SQL} AND {POSITION_OK_SQL})
GROUP BY 1
"""

GRID_PING_DENSITY_SQL = f"""
SELECT CAST(floor(CAST(CAST(location.longitude AS VARCHAR) AS DECIMAL(24,12)) * 100) AS BIGINT) AS cell_x,
       CAST(floor(CAST(CAST(location.latitude AS VARCHAR) AS DECIMAL(24,12)) * 100) AS BIGINT) AS cell_y,
       count(DISTINCT dataPointId) AS pings, count(DISTINCT journeyId) AS journeys
FROM gps_pings WHERE {POSITION_OK_SQL} GROUP BY 1, 2
"""

SPEED_PROFILE_SQL = f"""
SELECT journeyId AS journey_id, count(metrics.speed) FILTER (WHERE metrics.speed >= 0) AS speed_pings,
       avg(metrics.speed) FILTER (WHERE metrics.speed >= 0) AS avg_speed,
       max(metrics.speed) FILTER (WHERE metrics.speed >= 0) AS max_speed
FROM gps_pings WHERE {CAPTURE_TIME_OK_SQL} AND {POSITION_OK_SQL} GROUP BY journeyId
"""
