"""Capture-time parsing, UTC rendering and WKT text round trips."""

import pytest
from pyspark.sql import functions as F

from tripframe.functions.geodesy import geodesic_m
from tripframe.functions.timestamps import epoch_seconds, utc_text
from tripframe.functions.wkt import linestring_wkt, parse_path


@pytest.mark.parametrize("text,expected", [
    ("2021-09-01T20:34:59.000-0400", 1630542899),
    ("2021-09-01T17:26:07.000-0700", 1630542367),
    ("2021-09-01T20:34:59.999-0400", 1630542899),
    ("2021-09-01T20:34:59Z", None),
    ("2021-09-01T20:34:59.000-04:00", None),
    ("2021-09-01T20:34:59-0400", None),
    ("2021-09-01T20:34:59.000000-0400", None),
    ("1630542899", None),
    ("", None),
    (None, None),
    ("2021-02-30T20:34:59.000-0400", None),
])
def test_capture_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(epoch_seconds(F.col("t"))).first()[0] == expected


def test_capture_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("2021-09-01T20:34:59.000-0400",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert df.select(epoch_seconds(F.col("t")), utc_text(epoch_seconds(F.col("t")))).first()[:] == (
            1630542899, "2021-09-02T00:34:59Z")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_wkt_render_and_parse(spark):
    path = [(-122.0, 37.001), (0.0001, -0.5), (179.9995, 1e-7), (-121.700001, 37.123456)]
    exact = [(0.00012345678901234567, -179.12345678901234), (123456789.5, 1e-20)]
    df = spark.createDataFrame([(exact,)], "path array<struct<lon:double,lat:double>>")
    text = df.select(linestring_wkt(F.col("path"))).first()[0]
    assert "E" not in text[len("LINESTRING"):] and "e" not in text
    back = spark.createDataFrame([(text,)], "t string").select(parse_path(F.col("t"))).first()[0]
    assert [(v["lon"], v["lat"]) for v in back] == exact
    df = spark.createDataFrame([(path,)], "path array<struct<lon:double,lat:double>>")
    text = df.select(linestring_wkt(F.col("path"))).first()[0]
    assert text == "LINESTRING (-122 37.001, 0.0001 -0.5, 179.9995 0.0000001, -121.700001 37.123456)"
    back = spark.createDataFrame([(text,)], "t string").select(parse_path(F.col("t"))).first()[0]
    assert [(v["lon"], v["lat"]) for v in back] == path


@pytest.mark.parametrize("text,expected", [
    ("LINESTRING (1 2, 3 4)", [(1.0, 2.0), (3.0, 4.0)]),
    ("linestring(1 2,3 4)", [(1.0, 2.0), (3.0, 4.0)]),
    ("  LineString  (  1e1   2E-1 ,  -.5 +3.  )  ", [(10.0, 0.2), (-0.5, 3.0)]),
    ("POINT (5 6)", [(5.0, 6.0)]),
    ("LINESTRING EMPTY", []),
    ("LINESTRING (1 2, 3", None),
    ("LINESTRING (1 2, 3 4", None),
    ("POLYGON ((1 2, 3 4, 5 6, 1 2))", None),
    (None, None),
    ("LINESTRING (1 2 3, 4 5 6)", None),
    ("LINESTRING (NaN 2, 3 4)", None),
])
def test_parse_path(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_path(F.col("t"))).first()[0]
    assert (None if got is None else [(v["lon"], v["lat"]) for v in got]) == expected


def test_geodesic_long_line(spark):
    # Vincenty's published test line (Flinders Peak to Buninyong): 54972.271 m.
    lat1, lon1 = -(37 + 57 / 60 + 3.72030 / 3600), 144 + 25 / 60 + 29.52440 / 3600
    lat2, lon2 = -(37 + 39 / 60 + 10.15610 / 3600), 143 + 55 / 60 + 35.38390 / 3600
    df = spark.createDataFrame([(lat1, lon1, lat2, lon2)], "a double, b double, c double, d double")
    d = df.select(geodesic_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert abs(d - 54972.271) < 0.001


def test_geodesic_short_hop_crosses_antimeridian(spark):
    df = spark.createDataFrame([(0.5, 179.9995, 0.5, -179.9995)], "a double, b double, c double, d double")
    d = df.select(geodesic_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert 110 < d < 112
