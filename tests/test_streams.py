"""Hourly counts from a stream of folders: each hour is emitted once, when it closes."""

from pyspark.sql import functions as F

from tripframe.sources.pings import RAW_PING_SCHEMA
from tripframe.streaming.jobs import stream_hourly_counts


def _land(spark, root, hr, *pings):
    """Write one folder of made-up pings, given as id and capture hour."""
    rows = [(i, "j", f"2026-03-02T{h:02}:10:00.000+0000", (1.0, 2.0), None, "2026-03-02", hr) for i, h in pings]
    spark.createDataFrame(rows, RAW_PING_SCHEMA).coalesce(1).write.mode("append").partitionBy("day", "hr").parquet(root)


def test_hours_are_emitted_once_closed(spark, tmp_path):
    source, work = str(tmp_path / "in"), str(tmp_path / "work")

    def run():
        result = {r.hour_start.hour: (r.pings, r.late_rows) for r in stream_hourly_counts(spark, source, work).withColumn(
            "hour_start", F.col("hour_start").cast("timestamp_ntz")).collect()}
        emitted = spark.read.schema("hour_s long, pings long").parquet(f"{work}/closed").collect()
        assert len({r.hour_s for r in emitted}) == len(emitted)
        return result, {r.hour_s % 86400 // 3600: r.pings for r in emitted}
    _land(spark, source, 9, ("old", 3))  # the first batch holds late rows only
    assert run() == ({3: (0, 1)}, {})
    _land(spark, source, 10, ("a", 10), ("a", 10), ("b", 10))
    _land(spark, source, 12, ("c", 10), ("d", 12))
    assert run() == ({3: (0, 1), 10: (3, 0), 12: (1, 0)}, {})
    _land(spark, source, 12, ("e", 10))  # a second file of the same folder
    _land(spark, source, 13, ("f", 10), ("g", 13))
    assert run() == ({3: (0, 1), 10: (4, 1), 12: (1, 0), 13: (1, 0)}, {10: 4})
    assert run()[1] == {10: 4}
