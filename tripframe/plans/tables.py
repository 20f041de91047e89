"""Trip tables that are updated in place: a versioned table for journey-level
merges and a day-partitioned table for rewriting single days.

Versioned table layout: ``<root>/v=<n>/`` Parquet folders.  A version becomes
visible only when Spark's commit writes its ``_SUCCESS`` marker, so readers
never see a half-written merge; the newest committed version is the table.
The valid points that fed the table are kept beside it under
``<store>/batch=<id>/`` so a merge can walk journeys again; rewriting a batch
id replaces its folder, which makes a repeated merge idempotent.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe.functions.timestamps import utc_day, utc_text
from tripframe.functions.wkt import linestring_wkt
from tripframe.operators.pings import track_points
from tripframe.operators.segments import CHUNK_S, ORDER_COLUMNS
from tripframe.operators.trips import build_trips
from tripframe.sources.intermediate import saved

TRIP_TABLE_SCHEMA = T.StructType([
    T.StructField("wkt", T.StringType()),
    T.StructField("journey_id", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("distance_m", T.LongType()),
])
DAY_TABLE_SCHEMA = T.StructType(TRIP_TABLE_SCHEMA.fields + [T.StructField("end_day", T.StringType())])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark can read."""
    fs, jpath, _ = _fs(spark, path)
    return fs.exists(jpath)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions of a table folder whose write has committed."""
    fs, jpath, jvm = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def read_versioned(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """The newest committed version of a versioned table, or None."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.schema(schema).parquet(f"{root}/v={versions[-1]}")


def publish_versioned(spark: SparkSession, root: str, df: DataFrame, schema: T.StructType) -> int:
    """Write ``df`` as the next version; it becomes current when committed."""
    versions = committed_versions(spark, root)
    nxt = (versions[-1] + 1) if versions else 1
    df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("overwrite").parquet(
        f"{root}/v={nxt}")
    return nxt


def read_trip_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version of a versioned trip table, or None."""
    table = read_versioned(spark, root, TRIP_TABLE_SCHEMA)
    return None if table is None else table.select(*[f.name for f in TRIP_TABLE_SCHEMA.fields])


# Stored beside each trip: the order key of the ping that opened it.
START_KEY_SCHEMA = T.StructType([
    T.StructField("epoch_s", T.LongType()),
    T.StructField("data_point_id", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])
STORED_TRIPS_SCHEMA = T.StructType(TRIP_TABLE_SCHEMA.fields + [T.StructField("start_key", START_KEY_SCHEMA)])
POINT_STORE_SCHEMA = T.StructType([
    T.StructField("journey_id", T.StringType()),
    T.StructField("data_point_id", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])


POINT_STORE_READ_SCHEMA = T.StructType(POINT_STORE_SCHEMA.fields + [
    T.StructField("day", T.StringType()), T.StructField("batch", T.StringType())])
JOURNEY_INDEX_SCHEMA = T.StructType([
    T.StructField("journey_id", T.StringType()),
    T.StructField("first_epoch_s", T.LongType()),
])


def store_ping_batch(pings: DataFrame, store: str, batch_id: str) -> DataFrame:
    """Keep the valid points of a batch of raw pings under ``day=<capture day>/batch=<id>``.

    Dynamic partition overwrite replaces exactly this batch's folders, so
    storing the same batch again changes nothing; the capture-day level lets
    a merge read only the days it needs.  A small journey index (first capture
    time per journey) is republished alongside.  Returns the order key of each
    journey's first point in the batch, as ``_gk`` and ``_t0``.
    """
    spark = pings.sparkSession
    (track_points(pings).withColumn("day", utc_day(F.col("epoch_s"))).withColumn("batch", F.lit(str(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch").parquet(store))
    stored = spark.read.schema(POINT_STORE_READ_SCHEMA).parquet(store).where(F.col("batch") == str(batch_id))
    earliest = saved(stored.groupBy(F.struct("journey_id").alias("_gk")).agg(F.min(F.struct(*ORDER_COLUMNS)).alias("_t0")), "first-points")
    firsts = earliest.select("_gk.journey_id", F.col("_t0.epoch_s").alias("first_epoch_s"))
    index_root = f"{store.rstrip('/')}_index"
    old = read_versioned(spark, index_root, JOURNEY_INDEX_SCHEMA)
    if old is not None:
        firsts = (old.unionByName(firsts).groupBy(F.struct("journey_id").alias("_gk"))
                  .agg(F.min("first_epoch_s").alias("first_epoch_s"))
                  .select(F.col("_gk.journey_id").alias("journey_id"), "first_epoch_s"))
    publish_versioned(spark, index_root, firsts, JOURNEY_INDEX_SCHEMA)
    return earliest


def read_ping_store(spark: SparkSession, store: str, from_day: str | None = None) -> DataFrame:
    """Stored points, optionally only from capture day ``from_day`` on (partition pruned)."""
    points = spark.read.schema(POINT_STORE_READ_SCHEMA).parquet(store)
    if from_day is not None:
        points = points.where(F.col("day") >= F.lit(from_day))
    return points.select(*[f.name for f in POINT_STORE_SCHEMA.fields])


def read_journey_index(spark: SparkSession, store: str) -> DataFrame | None:
    return read_versioned(spark, f"{store.rstrip('/')}_index", JOURNEY_INDEX_SCHEMA)


def _day_text(epoch_s: int) -> str:
    return datetime.datetime.fromtimestamp(epoch_s, tz=datetime.timezone.utc).strftime("%Y-%m-%d")


def _trips_with_starts(points: DataFrame, chunk_s: int) -> DataFrame:
    """The trip report of ``points`` plus each trip's opening-ping key."""
    trips = build_trips(points, chunk_s=chunk_s)
    return trips.select(linestring_wkt(F.col("path")).alias("wkt"), "journey_id",
                        utc_text(F.col("end_epoch_s")).alias("end_time"), "distance_m", "start_key")


def create_trip_table(spark: SparkSession, table_root: str, store: str, pings: DataFrame,
                      batch_id: str = "base", chunk_s: int = CHUNK_S) -> int:
    """Store a first batch of pings and publish the trips built from it."""
    store_ping_batch(pings, store, batch_id)
    return publish_versioned(spark, table_root, _trips_with_starts(read_ping_store(spark, store), chunk_s),
                             STORED_TRIPS_SCHEMA)


def merge_trip_batch(spark: SparkSession, table_root: str, store: str, batch: DataFrame, batch_id: str,
                     chunk_s: int = CHUNK_S) -> int:
    """Rebuild the trips that a batch of pings can change, and publish.

    A ping can only change roles from its own position onward, and the ping
    that opened a stored trip opened it because the ping before it was
    dropped.  So for each journey the batch touches (exact id; null is one
    id), trips that opened before the batch's earliest ping are kept as they
    are, and only pings from the last such opening onward are walked again.  A
    journey with no such trip is rebuilt whole.  Trips of untouched journeys
    are carried over.  Returns the new version number.
    """
    earliest = store_ping_batch(batch, store, batch_id)
    current = read_versioned(spark, table_root, STORED_TRIPS_SCHEMA)
    if current is None:
        restart = earliest.select("_gk", F.lit(None).cast(START_KEY_SCHEMA).alias("_r"))
    else:
        starts = current.select(F.struct("journey_id").alias("_gk"), "start_key")
        restart = (earliest.join(starts, on="_gk", how="left")
                   .groupBy("_gk").agg(F.max(F.when(F.col("start_key") < F.col("_t0"), F.col("start_key"))).alias("_r")))
    # Stored, so that its true size is known: points and trips are then matched with it before
    # they are shuffled, and those that stay as they are aren't shuffled at all.
    restart = saved(restart, "restarts")
    # Lower time bound of what each touched journey needs: its restart point, else
    # its first stored ping.  Only capture days from the smallest bound are read.
    index = read_journey_index(spark, store).select(F.struct("journey_id").alias("_gk"), "first_epoch_s")
    bound = (restart.join(index, on="_gk", how="left")
             .agg(F.min(F.coalesce(F.col("_r.epoch_s"), F.col("first_epoch_s")))).collect()[0][0])
    from_day = None if bound is None else _day_text(bound)
    points = (read_ping_store(spark, store, from_day).withColumn("_gk", F.struct("journey_id"))
              .join(restart, on="_gk", how="inner")
              .where(F.col("_r").isNull() | (F.struct(*ORDER_COLUMNS) >= F.col("_r")))
              .drop("_gk", "_r"))
    rebuilt = _trips_with_starts(points, chunk_s)
    if current is None:
        merged = rebuilt
    else:
        kept = (current.withColumn("_gk", F.struct("journey_id"))
                .join(restart.withColumn("_touched", F.lit(True)), on="_gk", how="left")
                .where(~F.coalesce(F.col("_touched"), F.lit(False)) | (F.col("start_key") < F.col("_r")))
                .select(*[f.name for f in STORED_TRIPS_SCHEMA.fields]))
        merged = kept.unionByName(rebuilt)
    return publish_versioned(spark, table_root, merged, STORED_TRIPS_SCHEMA)


def write_trips_by_day(report: DataFrame, path: str) -> None:
    """Write trips partitioned by UTC end day, replacing only the days present.

    Dynamic partition overwrite: a rewrite of one day's trips leaves every
    other day's files untouched.
    """
    (report.withColumn("end_day", F.substring("end_time", 1, 10))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("end_day").parquet(path))


def read_trips_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Read the day-partitioned trip table; ``end_day`` stays text."""
    return spark.read.schema(DAY_TABLE_SCHEMA).parquet(path).select(*[f.name for f in DAY_TABLE_SCHEMA.fields])
