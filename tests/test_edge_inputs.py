"""Inputs at the edges of what the operators accept."""

import math

import pytest
from pyspark.sql import functions as F

from tripframe.functions.geodesy import geodesic_m
from tripframe.operators import analytics
from tripframe.operators.regions import pings_within, region_validation, trips_intersecting

TRACE = "captured_timestamp string, journey_id string, lat double, lon double, speed double"


@pytest.mark.parametrize("lat, lon, metres", [(0.0, 180.0, 20003931.4586), (0.5, 179.5, 19936288.579), (0.5, 179.7, 19944127.421)])
def test_distance_of_nearly_antipodal_points(spark, lat, lon, metres):
    row = spark.createDataFrame([(0.0, 0.0, lat, lon)], "a double, b double, c double, d double")
    got = row.select(geodesic_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")), geodesic_m(
        F.col("c"), F.col("d"), F.col("a"), F.col("b"))).first()
    assert got[0] == pytest.approx(metres, abs=1e-3) and got[1] == pytest.approx(metres, abs=1e-3)


def test_region_of_thousands_of_vertices(spark):
    ring = [(math.cos(2 * math.pi * k / 5000), math.sin(2 * math.pi * k / 5000)) for k in range(5000)]
    wkt = "POLYGON ((" + ", ".join(f"{x!r} {y!r}" for x, y in [*ring, ring[0]]) + "))"
    pings = spark.createDataFrame([(1, (0.0, 0.0)), (2, (0.8, 0.8)), (3, None), (4, (0.6, 0.7))],
                                  "id int, location struct<latitude:double,longitude:double>")
    assert sorted(r.id for r in pings_within(pings, wkt).collect()) == [1, 4]
    trips = spark.createDataFrame([(1, [(-2.0, 0.0), (2.0, 0.0)]), (2, [(2.0, 2.0), (3.0, 3.0)]), (3, [])],
                                  "id int, path array<struct<lon:double,lat:double>>")
    assert [r.id for r in trips_intersecting(trips, wkt).collect()] == [1]


@pytest.mark.parametrize("wkt, reason", [
    ("POLYGON ((0\t0, 1\t0,\n1 1, 0 0))", None), ("GEOMETRYCOLLECTION (POINT (1 2))", "not_polygon"),
    ("GEOMETRYCOLLECTION (POINT (1 2), LINESTRING (1 2, 3 4))", "not_polygon"), ("LINESTRING (1 2,, 3)", "bad_text"),
    ("LINESTRING (1 2, 3 4)", "not_polygon"), ("MULTIPOINT ((1 2), (3 4))", "not_polygon"), ("POLYGON EMPTY", "empty"),
    ("POLYGON ((0 0, 1 0, 1 1, 0 2))", "unclosed_ring"), ("polygon ((0 0, 1 0, 1 1", "bad_text"), (None, "null_wkt")])
def test_reasons_of_region_texts(spark, wkt, reason):
    row = region_validation(spark.createDataFrame([(1, "x", wkt)], "region_id long, name string, wkt string")).first()
    assert (row.usable, row.reason) == (reason is None, reason)


def test_cells_with_few_journeys_are_counted_exactly(spark):
    rows = spark.range(60_000).select(F.struct((F.col("id") % 2000 / 100.0 + 0.005).alias("latitude"), F.lit(10.005).alias("longitude")).alias("location"),
                                      F.concat(F.lit("j"), F.floor(F.col("id") / 4000)).alias("journeyId"))
    cells = analytics.approx_journeys_per_cell(rows)
    assert cells.where("est_journeys <> 15").count() == 0
