"""A clean ping table that grows by loads of raw hourly folders.

The table holds one usable row for each data point id, partitioned by the UTC day of
capture.  Unusable rows go to a table of their own, with the reason, under the folder
they landed in.  Any order and repetition of loads gives the same tables as one load of
everything, because each row keeps the folder it came from and the first copy wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe.functions.timestamps import epoch_seconds, utc_day
from tripframe.operators.pings import dedup_pings, flatten_pings, ping_quarantine, valid_raw_pings
from tripframe.plans.tables import path_exists
from tripframe.sources.intermediate import saved
from tripframe.sources.pings import RAW_PING_SCHEMA

CLEAN_PING_SCHEMA = T.StructType([
    T.StructField("data_point_id", T.StringType()),
    T.StructField("journey_id", T.StringType()),
    T.StructField("captured_timestamp", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
    *(T.StructField(c, T.DoubleType()) for c in ("lon", "lat", "speed", "heading")),
    T.StructField("capture_day", T.StringType()),
])
# The folder a row landed in decides which copy of an id counts.
STORED_SCHEMA = T.StructType([*CLEAN_PING_SCHEMA.fields[:-1], T.StructField("landed_day", T.StringType()),
                              T.StructField("landed_hr", T.IntegerType()), CLEAN_PING_SCHEMA.fields[-1]])
COPY_ORDER = ["landed_day", "landed_hr", "captured_timestamp", "journey_id", "lat", "lon", "speed", "heading"]
QUARANTINE_SCHEMA = T.StructType([*(f for f in RAW_PING_SCHEMA.fields if f.name not in ("day", "hr")), T.StructField("reason", T.StringType()),
                                  *(f for f in RAW_PING_SCHEMA.fields if f.name in ("day", "hr"))])


def _stored(spark: SparkSession, table: str) -> DataFrame:
    if not path_exists(spark, table):
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).parquet(table)


def read_clean_pings(spark: SparkSession, table: str) -> DataFrame:
    """The clean ping table; a table that no load has written to is empty."""
    return _stored(spark, table).where(F.col("data_point_id").isNotNull()).select(*CLEAN_PING_SCHEMA.names)


def read_unusable_pings(spark: SparkSession, table: str) -> DataFrame:
    """The raw rows that loads set aside, with their reason."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(table)


def _set_aside(spark: SparkSession, pings: DataFrame, table: str) -> None:
    """Add the unusable rows that the table doesn't have yet."""
    bad = ping_quarantine(pings).select(*QUARANTINE_SCHEMA.names)
    folders = bad.select("day", "hr").distinct()
    known = read_unusable_pings(spark, table).join(folders, ["day", "hr"], "left_semi").select(*QUARANTINE_SCHEMA.names)
    new = saved(bad.exceptAll(known), "unusable")
    if not new.isEmpty():
        new.hint("rebalance", "day", "hr").write.mode("append").partitionBy("day", "hr").parquet(table)


def load_clean_pings(spark: SparkSession, pings: DataFrame, table: str, unusable: str) -> list[str]:
    """Load raw pings of some folders into the clean table and return the capture days
    that were rewritten.

    Of the table, only the ids and their folders are compared with the load, and the other
    columns of their order where a row landed in a folder of this load; then only the
    days that gain or lose a row are read whole and written again.  A load without news
    writes nothing.  The days' new content is stored in the shared folder first, as new rows
    and rows that stay: it is whole there, should the last step be cut short."""
    _set_aside(spark, pings, unusable)
    firsts = flatten_pings(dedup_pings(valid_raw_pings(pings)), keep=("day", "hr")).withColumnsRenamed({"day": "landed_day", "hr": "landed_hr"})
    firsts = firsts.withColumn("epoch_s", epoch_seconds(F.col("captured_timestamp"))).withColumn("capture_day", utc_day(F.col("epoch_s")))
    firsts = firsts.select(*STORED_SCHEMA.names)
    table_rows = _stored(spark, table)
    folders = F.broadcast(pings.select("day", "hr", F.lit(True).alias("same")).distinct())
    known = table_rows.join(folders, F.col("landed_day").eqNullSafe(F.col("day")) & F.col("landed_hr").eqNullSafe(F.col("hr")), "left")
    order = [*COPY_ORDER[:2], *(F.when(F.col("same"), F.col(c)).alias(c) for c in COPY_ORDER[2:])]
    before = known.select("data_point_id", F.struct(*order).alias("known"), F.col("capture_day").alias("known_day"))
    news = firsts.join(before, "data_point_id", "left").where(F.col("known").isNull() | (F.struct(*COPY_ORDER) < F.col("known")))
    news = saved(news.drop("known"), "new-pings")
    days = sorted(r[0] for r in news.select(F.explode(F.array("capture_day", "known_day")).alias("d")).where("d is not null").distinct().collect())
    if days:
        replaced = saved(news.where("known_day is not null").select("data_point_id"), "replaced-pings")
        stay = saved(table_rows.where(F.col("capture_day").isin(days)).join(replaced, "data_point_id", "left_anti").select(
            *STORED_SCHEMA.names), "staying-pings")
        content = stay.unionByName(news.drop("known_day"))
        # Spark replaces only days that it writes a row for, so a day that lost its last row gets one without an id.
        left = [r[0] for r in content.select("capture_day").distinct().collect()]
        emptied = spark.createDataFrame([(d,) for d in days if d not in left], "capture_day string")
        (content.unionByName(emptied, allowMissingColumns=True).hint("rebalance", "capture_day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("capture_day").parquet(table))
    return days
