"""Typical speeds per grid cell and hour, from exact percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripframe.operators.analytics import decimal_cell
from tripframe.operators.pings import CAPTURE_TIME_OK_SQL, POSITION_OK_SQL, dedup_pings, valid_raw_pings

CELL = ["cell_x", "cell_y"]


def percentile_of_counts(counts: DataFrame, keys: list[str], value: str, count: str, p: float) -> DataFrame:
    """The exact percentile ``p`` of each group as ``percentile``, with its size as ``rows``.

    ``counts`` says how often each value occurs.  Of n ascending values it is the one at
    position 1 + p(n - 1), interpolated between its neighbours.  Values are counted up in
    a sorted window, which spills, so a group may have any number of them."""
    ascending = Window.partitionBy(*keys).orderBy(value)
    placed = counts.withColumns({
        "_upto": F.sum(count).over(ascending.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_rows": F.sum(count).over(ascending.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))})
    at = F.lit(1.0) + F.lit(p) * (F.col("_rows") - 1)
    low = F.min(F.when(F.col("_upto") >= F.floor(at), F.col(value)))
    high = F.min(F.when(F.col("_upto") >= F.ceil(at), F.col(value)))
    groups = placed.groupBy(*keys).agg(F.max("_rows").alias("rows"), low.alias("_low"), high.alias("_high"))
    at = F.lit(1.0) + F.lit(p) * (F.col("rows") - 1)
    return groups.select(*keys, "rows", (F.col("_low") + (F.col("_high") - F.col("_low")) * (at - F.floor(at))).alias("percentile"))


def traffic_slowdowns(pings: DataFrame, per_degree: int = 100) -> DataFrame:
    """Median speed per grid cell and local hour, against the cell's free-flow speed.

    Re-delivered pings count once; speeds that are missing, zero or negative don't count.
    ``local_hour`` is the hour on the vehicle's own clock.  The free-flow speed is the
    85th percentile of all speeds of the cell.  Pings are reduced to counts per speed
    before any of them are sorted.
    """
    speed = F.col("metrics.speed")
    moving = dedup_pings(valid_raw_pings(pings)).where((speed > 0) & ~F.isnan(speed))
    counts = moving.groupBy(
        decimal_cell(F.col("location.longitude"), per_degree).alias("cell_x"), decimal_cell(F.col("location.latitude"), per_degree).alias("cell_y"),
        F.substring("capturedTimestamp", 12, 2).cast("int").alias("local_hour"), speed.alias("speed")).agg(F.count(F.lit(1)).alias("pings"))
    hours = percentile_of_counts(counts, [*CELL, "local_hour"], "speed", "pings", 0.5)
    cells = percentile_of_counts(counts.groupBy(*CELL, "speed").agg(F.sum("pings").alias("pings")), CELL, "speed", "pings", 0.85)
    free_flow = cells.select(*CELL, F.col("percentile").alias("free_flow_kmh"))
    return hours.join(free_flow, CELL).select(*CELL, "local_hour", F.col("rows").alias("pings"), F.col("percentile").alias("median_kmh"),
                                              "free_flow_kmh", (F.col("percentile") / F.col("free_flow_kmh")).alias("speed_ratio"))


# --- Reference SQL (DuckDB) over ``gps_pings`` ------------------------------------

TRAFFIC_SLOWDOWNS_SQL = f"""
WITH p AS (
  SELECT floor(CAST(CAST(location.longitude AS VARCHAR) AS DECIMAL(24,12)) * 100) AS cell_x,
         floor(CAST(CAST(location.latitude AS VARCHAR) AS DECIMAL(24,12)) * 100) AS cell_y,
         CAST(substring(capturedTimestamp, 12, 2) AS INTEGER) AS local_hour, metrics.speed AS speed
  FROM (SELECT *, row_number() OVER (PARTITION BY dataPointId ORDER BY day NULLS FIRST, hr NULLS FIRST,
          capturedTimestamp NULLS FIRST, journeyId NULLS FIRST, location.latitude, location.longitude,
          metrics.speed NULLS FIRST, metrics.heading NULLS FIRST) AS rn
        FROM gps_pings WHERE {CAPTURE_TIME_OK_SQL} AND {POSITION_OK_SQL})
  WHERE rn = 1 AND metrics.speed > 0 AND NOT isnan(metrics.speed)),
free AS (SELECT cell_x, cell_y, quantile_cont(speed, 0.85) AS free_flow_kmh FROM p GROUP BY ALL)
SELECT cell_x, cell_y, local_hour, count(*) AS pings, quantile_cont(speed, 0.5) AS median_kmh, any_value(free_flow_kmh) AS free_flow_kmh,
       quantile_cont(speed, 0.5) / any_value(free_flow_kmh) AS speed_ratio
FROM p JOIN free USING (cell_x, cell_y) GROUP BY ALL
"""
