"""Region polygons used as arguments of the region filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_regions(spark: SparkSession, path: str) -> DataFrame:
    """Read the region table: ``region_id bigint, name string, wkt string``."""
    return spark.read.parquet(path).select(
        F.col("region_id").cast("long"), F.col("name").cast("string"), F.col("wkt").cast("string"))


def region_wkt_by_name(regions: DataFrame, name: str) -> str:
    """Look up one region's WKT text by its exact name, to pass as a job argument.

    Exactly one row must carry the name; the single text value is the only
    thing brought to the driver.
    """
    rows = regions.where(F.col("name") == name).select("wkt").limit(2).collect()
    if len(rows) != 1 or rows[0]["wkt"] is None:
        raise ValueError(f"expected exactly one region named {name!r} with WKT text, found {len(rows)}")
    return rows[0]["wkt"]
