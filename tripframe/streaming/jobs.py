"""Streaming jobs over raw pings landing in ``<root>/day=<day>/hr=<hr>/`` folders.

Folders are read as a file stream in arrival order; every job keeps its
progress in a checkpoint folder, so a stopped job resumes where it left off
without losing or repeating rows.  Micro-batch sinks write under a batch id
and replace that id's output when a batch is replayed after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe.functions.timestamps import epoch_seconds, folder_start_seconds
from tripframe.operators.pings import first_copy, first_copy_columns, valid_raw_pings
from tripframe.operators.regions import pings_within
from tripframe.operators.segments import CHUNK_S
from tripframe.plans.tables import merge_trip_batch, path_exists, read_trip_table
from tripframe.sources.pings import RAW_PING_COLUMNS, RAW_PING_SCHEMA


def ping_stream(spark: SparkSession, root: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw pings as a stream of files under ``root``, oldest first, with the
    declared schema; ``day`` and ``hr`` come from the folder names."""
    return (spark.readStream.schema(RAW_PING_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", False)
            .parquet(root)
            .select(*RAW_PING_COLUMNS))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# --- trips -----------------------------------------------------------------------

def stream_make_trips(spark: SparkSession, source_root: str, work_root: str,
                      chunk_s: int = CHUNK_S, files_per_trigger: int = 1) -> DataFrame:
    """Keep a trip table current as hourly folders arrive.

    Each micro-batch stores its pings and rebuilds every journey it touches
    from all stored pings of that journey, so late pings revise trips already
    published; the merged table is published as a new committed version after
    every batch.  Returns the current trip table.
    """
    table, store = f"{work_root}/trips", f"{work_root}/pings"

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_trip_batch(spark, table, store, batch, str(batch_id), chunk_s=chunk_s)

    _run(ping_stream(spark, source_root, files_per_trigger).writeStream.foreachBatch(merge),
         f"{work_root}/_checkpoint")
    current = read_trip_table(spark, table)
    if current is None:
        raise RuntimeError("no folder has been processed yet")
    return current


# --- region filter -----------------------------------------------------------------

def stream_region_pings(spark: SparkSession, source_root: str, work_root: str, region_wkt: str,
                        files_per_trigger: int = 1) -> DataFrame:
    """Append pings strictly inside a region to a Parquet table, folder by folder.

    The file sink commits each batch exactly once, so a restart neither loses
    nor repeats rows.  Returns the output table.
    """
    out = f"{work_root}/inside"
    kept = pings_within(ping_stream(spark, source_root, files_per_trigger), region_wkt)
    _run(kept.writeStream.format("parquet").outputMode("append").option("path", out),
         f"{work_root}/_checkpoint")
    return spark.read.schema(RAW_PING_SCHEMA).parquet(out).select(*RAW_PING_COLUMNS)


# --- de-duplication ------------------------------------------------------------------

def stream_dedup_pings(spark: SparkSession, source_root: str, work_root: str,
                       files_per_trigger: int = 1) -> DataFrame:
    """Pass each data point id on once, from the earliest folder holding it.

    A streaming aggregation keeps, per id, the first copy under the folder and
    tie order, plus the first and last batch time the id was seen.  Each batch
    emits the ids it touched; an id is passed on only in the batch that first
    saw it, so a copy arriving in a later folder never is.  Batch times are
    recorded in the checkpoint, so a replayed batch sees the same value.  All
    files of one folder must arrive within one micro-batch.
    """
    out = f"{work_root}/first"
    firsts = (ping_stream(spark, source_root, files_per_trigger).withColumn("_arrival", F.current_timestamp())
              .groupBy("dataPointId").agg(first_copy(), F.min("_arrival").alias("_a0"), F.max("_arrival").alias("_a1")))

    def emit(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("_a0") == F.col("_a1")).select("dataPointId", *first_copy_columns())
        rows.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    _run(firsts.writeStream.outputMode("update").foreachBatch(emit), f"{work_root}/_checkpoint")
    return spark.read.schema(RAW_PING_SCHEMA).parquet(f"{out}/batch=*").select(*RAW_PING_COLUMNS)


# --- hourly counts -------------------------------------------------------------------

ACCEPTED_SCHEMA = T.StructType([
    T.StructField("dataPointId", T.StringType()),
    T.StructField("hour_s", T.LongType()),
    T.StructField("batch", T.LongType()),
])
CLOSED_SCHEMA = T.StructType([
    T.StructField("hour_s", T.LongType()),
    T.StructField("pings", T.LongType()),
    T.StructField("batch", T.LongType()),
])
# Hours below a batch's bound were closed by it or before.
BOUND_SCHEMA = T.StructType([T.StructField("bound_s", T.LongType()), T.StructField("batch", T.LongType())])


def _replace_batch(df: DataFrame, batch_id: int, root: str, *partitions: str) -> None:
    """Write a batch's rows in place of those of an earlier try of the same batch."""
    (df.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions, "batch").parquet(root))


def stream_hourly_counts(spark: SparkSession, source_root: str, work_root: str, close_after_s: int = 7200,
                         files_per_trigger: int = 1) -> DataFrame:
    """Count distinct valid pings per UTC capture hour as folders arrive.

    A row is accepted when its folder starts no later than ``close_after_s`` after its
    capture hour begins; later rows go to a side table.  Once a folder arrives that no
    row of an hour could be accepted from, the hour is closed: its count is appended to
    ``<work_root>/closed``, once and for good.  A batch closes the hours between the
    bound of the batches before it and its own, so a repeated batch closes the same ones.

    Returns all hours seen so far with their late rows, open ones included.
    """
    accepted_root, late_root, closed_root, bounds_root = (f"{work_root}/{t}" for t in ("accepted", "late", "closed", "bounds"))

    def counted(low: int | None, high: int | None) -> DataFrame:
        """Accepted pings of the hours from ``low`` up to ``high``; only their folders are read."""
        rows = spark.read.schema(ACCEPTED_SCHEMA).parquet(accepted_root)
        rows = rows if low is None else rows.where(F.col("hour_s") >= low)
        rows = rows if high is None else rows.where(F.col("hour_s") < high)
        return rows.groupBy("hour_s").agg(F.countDistinct("dataPointId").alias("pings"))

    def bound_before(batch_id: int | None) -> int | None:
        if not path_exists(spark, bounds_root):
            return None
        bounds = spark.read.schema(BOUND_SCHEMA).parquet(bounds_root)
        return (bounds if batch_id is None else bounds.where(F.col("batch") < batch_id)).agg(F.max("bound_s")).first()[0]

    def handle(batch: DataFrame, batch_id: int) -> None:
        e = epoch_seconds(F.col("capturedTimestamp"))
        folder_s = folder_start_seconds(F.col("day"), F.col("hr"))
        rows = valid_raw_pings(batch).select("dataPointId", (e - F.pmod(e, F.lit(3600))).alias("hour_s"),
                                             (folder_s > e - F.pmod(e, F.lit(3600)) + close_after_s).alias("late"))
        _replace_batch(rows.where("late").select("hour_s", "dataPointId"), batch_id, late_root)
        _replace_batch(rows.where("not late").select("hour_s", "dataPointId"), batch_id, accepted_root, "hour_s")
        before, newest = bound_before(batch_id), batch.agg(F.max(folder_s)).first()[0]
        bound = max(b for b in (before, None if newest is None else newest - close_after_s, -2**62) if b is not None)
        _replace_batch(counted(before, bound), batch_id, closed_root)
        _replace_batch(spark.createDataFrame([(bound,)], "bound_s long"), batch_id, bounds_root)

    _run(ping_stream(spark, source_root, files_per_trigger).writeStream.foreachBatch(handle),
         f"{work_root}/_checkpoint")
    if not path_exists(spark, bounds_root):
        return spark.createDataFrame([], "hour_start timestamp, pings long, late_rows long")
    closed = spark.read.schema(CLOSED_SCHEMA).parquet(closed_root).select("hour_s", "pings")
    late = spark.read.schema("hour_s long").parquet(late_root).groupBy("hour_s").agg(F.count(F.lit(1)).alias("late_rows"))
    counts = closed.unionByName(counted(bound_before(None), None)).join(late, on="hour_s", how="full")
    return counts.select(F.timestamp_seconds("hour_s").alias("hour_start"), F.coalesce("pings", F.lit(0)).cast("long").alias("pings"),
                         F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"))
