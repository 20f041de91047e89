"""Raw GPS pings as devices deliver them, stored as Parquet in hourly folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOCATION_TYPE = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])
METRICS_TYPE = T.StructType([
    T.StructField("speed", T.DoubleType()),
    T.StructField("heading", T.DoubleType()),
])
# Declared schema of a raw ping row; day and hr come from the folder names.
RAW_PING_SCHEMA = T.StructType([
    T.StructField("dataPointId", T.StringType()),
    T.StructField("journeyId", T.StringType()),
    T.StructField("capturedTimestamp", T.StringType()),
    T.StructField("location", LOCATION_TYPE),
    T.StructField("metrics", METRICS_TYPE),
    T.StructField("day", T.StringType()),
    T.StructField("hr", T.IntegerType()),
])
RAW_PING_COLUMNS = [f.name for f in RAW_PING_SCHEMA.fields]


def read_pings(spark: SparkSession, path: str | list[str], base_path: str | None = None) -> DataFrame:
    """Read raw pings from a Parquet file, folder or glob.

    The schema is declared rather than inferred per file: unknown extra fields
    are ignored and missing ones read as null.  When the files sit under
    ``<root>/day=<day>/hr=<hr>/`` the folder values become the ``day`` and
    ``hr`` columns; pass ``base_path=<root>`` when ``path`` is a glob below the
    root so the folder columns are still discovered.  Gzip-compressed Parquet
    is read transparently.
    """
    reader = spark.read.schema(RAW_PING_SCHEMA)
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.parquet(*paths).select(*RAW_PING_COLUMNS)
