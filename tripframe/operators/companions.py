"""Journeys that keep appearing at the same place in the same minute: convoys, or one
vehicle that reports under two ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.functions.timestamps import epoch_seconds
from tripframe.operators.analytics import decimal_cell
from tripframe.operators.pings import CAPTURE_TIME_OK_SQL, EPOCH_SQL, POSITION_OK_SQL, valid_raw_pings

PLACE = ["cell_x", "cell_y", "minute_s"]


def companion_journeys(pings: DataFrame, min_minutes: int = 3, per_degree: int = 1000, crowd: int = 1000) -> DataFrame:
    """Pairs of journeys that share a grid cell in at least ``min_minutes`` different minutes.

    Pings are first reduced to the set of journeys in each cell and minute, and sets of
    one, by far the most, are dropped before anything is paired.  A crowded cell is cut
    into blocks of about ``crowd`` journeys, and each pair of blocks meets in a group of
    its own, so a busy depot is spread over many tasks.

    Returns journey_a (the smaller id), journey_b, minutes, first_minute_s and
    last_minute_s.  Ids compare exactly; pings without one are left out.
    """
    e = epoch_seconds(F.col("capturedTimestamp"))
    present = valid_raw_pings(pings).where(F.col("journeyId").isNotNull()).select(
        "journeyId", decimal_cell(F.col("location.longitude"), per_degree).alias("cell_x"),
        decimal_cell(F.col("location.latitude"), per_degree).alias("cell_y"), (e - F.pmod(e, F.lit(60))).alias("minute_s"))
    crowds = present.groupBy(*PLACE).agg(F.collect_set("journeyId").alias("journeys")).where(F.size("journeys") > 1)
    members = crowds.select(*PLACE, F.ceil(F.size("journeys") / F.lit(crowd)).cast("int").alias("blocks"), F.explode("journeys").alias("journey"))
    members = members.withColumn("block", F.pmod(F.xxhash64("journey"), F.col("blocks")).cast("int"))
    # Every block meets itself and each later one.
    left = members.select(*PLACE, F.col("journey").alias("a"), F.col("block").alias("low"),
                          F.explode(F.sequence("block", F.col("blocks") - 1)).alias("high"))
    right = members.select(*PLACE, F.col("journey").alias("b"), F.col("block").alias("high"),
                           F.explode(F.sequence(F.lit(0), "block")).alias("low"))
    met = left.join(right, [*PLACE, "low", "high"]).where((F.col("low") < F.col("high")) | (F.col("a") < F.col("b")))
    return (met.groupBy(F.least("a", "b").alias("journey_a"), F.greatest("a", "b").alias("journey_b"))
            .agg(F.countDistinct("minute_s").alias("minutes"), F.min("minute_s").alias("first_minute_s"),
                 F.max("minute_s").alias("last_minute_s"))
            .where(F.col("minutes") >= min_minutes))


# --- Reference SQL (DuckDB) over ``gps_pings`` ------------------------------------

COMPANION_JOURNEYS_SQL = f"""
WITH p AS (
  SELECT DISTINCT journeyId AS j, {EPOCH_SQL} // 60 * 60 AS minute_s,
         floor(CAST(CAST(location.longitude AS VARCHAR) AS DECIMAL(24,12)) * 1000) AS cell_x,
         floor(CAST(CAST(location.latitude AS VARCHAR) AS DECIMAL(24,12)) * 1000) AS cell_y
  FROM gps_pings WHERE journeyId IS NOT NULL AND {CAPTURE_TIME_OK_SQL} AND {POSITION_OK_SQL})
SELECT a.j AS journey_a, b.j AS journey_b, count(DISTINCT minute_s) AS minutes, min(minute_s) AS first_minute_s,
       max(minute_s) AS last_minute_s
FROM p a JOIN p b USING (cell_x, cell_y, minute_s) WHERE a.j < b.j
GROUP BY ALL HAVING count(DISTINCT minute_s) >= 3
"""
