"""The end-to-end jobs: read files, run operators, write files.

Five targets, chosen by name (case and outer spaces ignored):

* ``make_trips``: raw pings -> trips CSV (multi-part, header ``_1.._4``)
* ``filter_raw_bbox_make_trips``: keep pings strictly inside a region, then
  build trips
* ``filter_distance``: stored trips longer than N metres -> one CSV file
* ``filter_bbox``: stored trips meeting a region -> one CSV file, no header
* ``filter_jouney``: one journey's raw pings, sorted by time text -> one CSV
  file (the target name keeps its historical spelling)

Three more jobs are called directly: ``ping_quarantine_job``,
``stored_trip_quarantine_job`` and ``requested_traces_job``.

Each job returns a small dict of counts for monitoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.functions.wkt import parse_path
from tripframe.operators.extracts import journey_trace, journey_traces_for_requests
from tripframe.operators.pings import ping_quarantine
from tripframe.operators.regions import pings_within
from tripframe.operators.stored import integer_text_value, long_trip_rows, stored_trip_quarantine, stored_trips_meeting
from tripframe.operators.trips import make_trips
from tripframe.sources.pings import read_pings
from tripframe.sources.trips import export_extract, read_trips, write_trips

TARGETS = ("make_trips", "filter_raw_bbox_make_trips", "filter_distance", "filter_bbox", "filter_jouney")


def make_trips_job(spark: SparkSession, input_path: str, output_path: str, base_path: str | None = None,
                   parts: int | None = None) -> dict:
    pings = read_pings(spark, input_path, base_path=base_path)
    write_trips(make_trips(pings), output_path, parts=parts)
    return {"invalid_rows": ping_quarantine(pings).count()}


def ping_quarantine_job(spark: SparkSession, input_path: str, output_path: str, base_path: str | None = None) -> dict:
    """Write the pings that trip building can't use, with the reason, to a new Parquet table."""
    ping_quarantine(read_pings(spark, input_path, base_path=base_path)).write.parquet(output_path)
    return {"invalid_rows": spark.read.parquet(output_path).count()}


def stored_trip_quarantine_job(spark: SparkSession, input_path: str, output_path: str) -> dict:
    """Write the stored trips that fail a check, with the reason, to a new Parquet table."""
    stored_trip_quarantine(read_trips(spark, input_path)).write.parquet(output_path)
    return {"invalid_rows": spark.read.parquet(output_path).count()}


def requested_traces_job(spark: SparkSession, input_path: str, requests: DataFrame, output_path: str,
                         base_path: str | None = None) -> dict:
    """Write the trace of each request as one CSV file with a header, sorted by ``seq``, in
    a new folder with a subfolder ``request_id=N`` for each request that has rows."""
    traces = journey_traces_for_requests(read_pings(spark, input_path, base_path=base_path), requests)
    (traces.repartition("request_id").sortWithinPartitions("request_id", "seq")
     .write.partitionBy("request_id").option("header", True).csv(output_path))
    return {}


def make_trips_in_region_job(spark: SparkSession, input_path: str, output_path: str, region_wkt: str,
                             base_path: str | None = None, parts: int | None = None) -> dict:
    pings = read_pings(spark, input_path, base_path=base_path)
    write_trips(make_trips(pings_within(pings, region_wkt)), output_path, parts=parts)
    return {}


def parse_metres(text: str) -> int:
    """Check a length argument once, before any data is read."""
    t = str(text).strip()
    if not t.lstrip("+-").isdigit():
        raise ValueError(f"length must be a whole number of metres, got {text!r}")
    return int(t)


def long_trip_extract_job(spark: SparkSession, input_path: str, output_path: str, metres: str | int) -> dict:
    limit = parse_metres(metres)
    stored = read_trips(spark, input_path)
    export_extract(long_trip_rows(stored, limit), output_path, header=True)
    bad = stored.where(integer_text_value(F.col("_4")).isNull()).count()
    return {"non_integer_length_rows": bad}


def region_trip_extract_job(spark: SparkSession, input_path: str, output_path: str, region_wkt: str) -> dict:
    stored = read_trips(spark, input_path)
    export_extract(stored_trips_meeting(stored, region_wkt), output_path, header=False)
    bad = stored.where(parse_path(F.col("_1")).isNull()).count()
    return {"unparsed_path_rows": bad}


def journey_trace_job(spark: SparkSession, input_path: str, output_path: str, journey_id: str,
                      base_path: str | None = None) -> dict:
    trace = journey_trace(read_pings(spark, input_path, base_path=base_path), journey_id)
    export_extract(trace, output_path, header=True, sort_by=["seq"])
    return {}


def run_target(spark: SparkSession, target: str, input_path: str, output_path: str,
               param: str | None = None) -> dict:
    """Run one job by target name, matched ignoring case and outer spaces.

    An unknown target raises instead of silently doing nothing.
    """
    name = (target or "").strip().lower()
    if name == "make_trips":
        return make_trips_job(spark, input_path, output_path)
    if name == "filter_raw_bbox_make_trips":
        return make_trips_in_region_job(spark, input_path, output_path, _need(param, "region WKT"))
    if name == "filter_distance":
        return long_trip_extract_job(spark, input_path, output_path, _need(param, "length in metres"))
    if name == "filter_bbox":
        return region_trip_extract_job(spark, input_path, output_path, _need(param, "region WKT"))
    if name == "filter_jouney":
        return journey_trace_job(spark, input_path, output_path, _need(param, "journey id"))
    raise ValueError(f"unknown target {target!r}; expected one of {', '.join(TARGETS)}")


def _need(param: str | None, what: str) -> str:
    if param is None:
        raise ValueError(f"this target needs a parameter: {what}")
    return param
