"""Region tests on a concave polygon with a hole: edges, vertices, holes, crossings."""

import pytest
from pyspark.sql import functions as F

from tripframe.functions.planar import parse_region_wkt
from tripframe.operators.regions import (
    paths_meeting_regions,
    pings_within,
    points_in_regions,
    region_validation,
    trips_intersecting,
    usable_regions,
)

REGION = "POLYGON((0 0, 8 0, 8 8, 4 4, 0 8, 0 0), (3 1, 5 1, 5 2, 3 2, 3 1))"
POINTS = [((1, 1), True), ((2, 4), True), ((9, 1), False), ((4, 6), False), ((4, 1.5), False),
          ((4, 0), False), ((3, 1.5), False), ((0, 0), False), ((4, 4), False)]
PATHS = [([(1, 1), (2, 2)], True), ([(-1, 3), (9, 3)], True), ([(-1, 1), (1, -1)], True),
         ([(2, 0), (6, 0)], True), ([(9, 0), (10, 0)], False), ([(3.5, 6), (4.5, 6)], False),
         ([(3.5, 1.5), (4.5, 1.5)], False), ([(9, 9), (10, 10)], False), ([(4, 1.5)], False),
         ([(8, 8)], True)]
PING_SCHEMA = ("dataPointId string, journeyId string, capturedTimestamp string, "
               "location struct<latitude:double,longitude:double>, metrics struct<speed:double,heading:double>, "
               "day string, hr int")


def _pings(spark):
    rows = [(f"p{i}", "j", "2026-03-03T07:50:27.123-0700", (float(y), float(x)), None, "2026-03-03", 14)
            for i, ((x, y), _) in enumerate(POINTS)]
    rows.append(("null", "j", None, None, None, "2026-03-03", 14))
    rows.append(("nan", "j", None, (float("nan"), 1.0), None, "2026-03-03", 14))
    return spark.createDataFrame(rows, PING_SCHEMA)


def _trips(spark):
    rows = [(f"t{i}", [(float(x), float(y)) for x, y in path]) for i, (path, _) in enumerate(PATHS)]
    return spark.createDataFrame(rows, "journey_id string, path array<struct<lon:double,lat:double>>")


def _regions(spark, wkt=REGION):
    return spark.createDataFrame([(7, "test", wkt)], "region_id long, name string, wkt string")


def test_points_strictly_inside_literal(spark):
    kept = {r["dataPointId"] for r in pings_within(_pings(spark), REGION).collect()}
    assert kept == {f"p{i}" for i, (_, inside) in enumerate(POINTS) if inside}


def test_points_strictly_inside_table(spark):
    p = _pings(spark).select("dataPointId", F.col("location.longitude").alias("lon"),
                             F.col("location.latitude").alias("lat"))
    kept = {r["dataPointId"] for r in points_in_regions(p, usable_regions(_regions(spark))).collect()}
    assert kept == {f"p{i}" for i, (_, inside) in enumerate(POINTS) if inside}


def test_paths_meet_closed_region_literal(spark):
    kept = {r["journey_id"] for r in trips_intersecting(_trips(spark), REGION).collect()}
    assert kept == {f"t{i}" for i, (_, meets) in enumerate(PATHS) if meets}


def test_paths_meet_closed_region_table(spark):
    kept = {r["journey_id"] for r in paths_meeting_regions(_trips(spark), usable_regions(_regions(spark))).collect()}
    assert kept == {f"t{i}" for i, (_, meets) in enumerate(PATHS) if meets}


def test_multipolygon(spark):
    wkt = "MULTIPOLYGON (((0 0, 2 0, 2 2, 0 2, 0 0)), ((10 10, 12 10, 12 12, 10 12, 10 10)))"
    p = spark.createDataFrame([("a", 1.0, 1.0), ("b", 11.0, 11.0), ("c", 5.0, 5.0), ("d", 2.0, 1.0)],
                              "dataPointId string, lon double, lat double")
    kept = {r["dataPointId"] for r in points_in_regions(p, usable_regions(_regions(spark, wkt))).collect()}
    assert kept == {"a", "b"}
    assert len(parse_region_wkt(wkt)) == 2


@pytest.mark.parametrize("wkt,reason", [
    (REGION, None),
    ("polygon ((0 0, 1 0, 1 1, 0 0))", None),
    ("POLYGON ((0 0, 2 2, 2 0, 0 2, 0 0))", None),
    ("POLYGON ((0 0, 1 0, 1 1))", "unclosed_ring"),
    ("POLYGON EMPTY", "empty"),
    (None, "null_wkt"),
    ("LINESTRING (0 0, 1 1)", "not_polygon"),
    ("POLYGON ((0 0, 1 0, 1 1, 0 0)", "bad_text"),
    ("hello", "bad_text"),
    ("POLYGON ((0 0, 1e1 0, 1E1 1.5e1, 0 0))", None),
])
def test_region_validation(spark, wkt, reason):
    row = region_validation(_regions(spark, wkt)).collect()[0]
    assert row["reason"] == reason
    assert row["usable"] == (reason is None)
