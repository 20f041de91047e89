"""Region filters and region joins.

A single region given as WKT text (a job argument) becomes literal edges, so
the test is plain arithmetic and its envelope reaches the Parquet scan as
pushed filters.  Many regions read from a table are matched through a coarse
grid: every usable region lists the grid cells its envelope covers, every point
(or path envelope) finds its cells, an equi-join on the cell pairs each row
only with the regions near it, and the exact test runs on those pairs.  No row
is ever paired with every region.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripframe.functions.planar import (
    parse_region_column,
    parse_region_wkt,
    path_meets,
    path_meets_col,
    point_strictly_inside,
    point_strictly_inside_col,
    region_envelope,
)

# Grid cell size (degrees) for matching rows against region envelopes.
CELL_DEG = 1.0


# --- one region given as text ------------------------------------------------

def pings_within(pings: DataFrame, region_wkt: str) -> DataFrame:
    """Raw pings strictly inside a region (edges, vertices and holes are out)."""
    polygons = parse_region_wkt(region_wkt)
    min_x, min_y, max_x, max_y = region_envelope(polygons)
    lon, lat = F.col("location.longitude"), F.col("location.latitude")
    envelope = (lon >= min_x) & (lon <= max_x) & (lat >= min_y) & (lat <= max_y)
    return pings.where(envelope).where(point_strictly_inside(lon, lat, polygons))


def trips_intersecting(trips: DataFrame, region_wkt: str, path_col: str = "path") -> DataFrame:
    """Whole trips whose path lies in, crosses or touches the closed region."""
    polygons = parse_region_wkt(region_wkt)
    return trips.where(path_meets(F.col(path_col), polygons))


# --- regions read from a table -------------------------------------------------

def region_validation(regions: DataFrame) -> DataFrame:
    """Say for each region row whether its WKT can be used, and why not."""
    parsed = parse_region_column(F.col("wkt"))
    return regions.select("region_id", "name", parsed["reason"].alias("reason")).select(
        "region_id", "name", F.col("reason").isNull().alias("usable"), "reason")


def usable_regions(regions: DataFrame) -> DataFrame:
    """Usable regions with their polygons (edges and envelopes) and envelope."""
    parsed = regions.select("region_id", "name", parse_region_column(F.col("wkt")).alias("_p"))
    polys = F.col("_p.polygons")
    return (parsed.where(F.col("_p.reason").isNull())
            .select("region_id", "name", polys.alias("polygons"),
                    F.array_min(F.transform(polys, lambda p: p["min_x"])).alias("min_x"),
                    F.array_min(F.transform(polys, lambda p: p["min_y"])).alias("min_y"),
                    F.array_max(F.transform(polys, lambda p: p["max_x"])).alias("max_x"),
                    F.array_max(F.transform(polys, lambda p: p["max_y"])).alias("max_y")))


def _cell(v: Column) -> Column:
    return F.floor(v / F.lit(CELL_DEG)).cast("long")


def region_cells(usable: DataFrame) -> DataFrame:
    """Grid cells covered by each usable region's envelope, with its first cell."""
    return (usable
            .withColumn("cell_x", F.explode(F.sequence(_cell(F.col("min_x")), _cell(F.col("max_x")))))
            .withColumn("cell_y", F.explode(F.sequence(_cell(F.col("min_y")), _cell(F.col("max_y")))))
            .select("cell_x", "cell_y", "region_id",
                    _cell(F.col("min_x")).alias("_rcx0"), _cell(F.col("min_y")).alias("_rcy0")))


def points_in_regions(df: DataFrame, usable: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Pair each row with every usable region strictly containing its point.

    Adds ``region_id``; a row inside no region gives no output, one inside
    several gives one row per region.
    """
    cells = region_cells(usable).select("cell_x", "cell_y", "region_id")
    geometry = usable.select("region_id", "polygons")
    valid = F.col(lon).isNotNull() & F.col(lat).isNotNull() & ~F.isnan(lon) & ~F.isnan(lat)
    located = df.where(valid).withColumn("cell_x", _cell(F.col(lon))).withColumn("cell_y", _cell(F.col(lat)))
    paired = located.join(cells, on=["cell_x", "cell_y"]).join(geometry, on="region_id")
    return (paired.where(point_strictly_inside_col(F.col(lon), F.col(lat), F.col("polygons")))
            .drop("polygons", "cell_x", "cell_y"))


def path_envelope(path: Column) -> dict[str, Column]:
    lons = F.transform(path, lambda p: p["lon"])
    lats = F.transform(path, lambda p: p["lat"])
    return {"min_lon": F.array_min(lons), "min_lat": F.array_min(lats),
            "max_lon": F.array_max(lons), "max_lat": F.array_max(lats)}


def paths_meeting_regions(df: DataFrame, usable: DataFrame, path_col: str = "path") -> DataFrame:
    """Pair each row with every usable region its path meets (closed region).

    Each path is matched through the grid cells of its envelope; a pair found
    in several shared cells is kept only in the lowest shared cell, so no
    de-duplication shuffle is needed.  Rows whose path is null or empty give
    no pairs.
    """
    cells = region_cells(usable)
    geometry = usable.select("region_id", "polygons")
    env = path_envelope(F.col(path_col))
    with_env = (df.where(F.size(path_col) >= 1)
                .withColumn("_tcx0", _cell(env["min_lon"])).withColumn("_tcy0", _cell(env["min_lat"]))
                .withColumn("_tcx1", _cell(env["max_lon"])).withColumn("_tcy1", _cell(env["max_lat"])))
    exploded = (with_env
                .withColumn("cell_x", F.explode(F.sequence("_tcx0", "_tcx1")))
                .withColumn("cell_y", F.explode(F.sequence("_tcy0", "_tcy1"))))
    paired = (exploded.join(cells, on=["cell_x", "cell_y"])
              .where((F.col("cell_x") == F.greatest("_tcx0", "_rcx0")) & (F.col("cell_y") == F.greatest("_tcy0", "_rcy0")))
              .join(geometry, on="region_id"))
    return (paired.where(path_meets_col(F.col(path_col), F.col("polygons")))
            .drop("polygons", "cell_x", "cell_y", "_tcx0", "_tcy0", "_tcx1", "_tcy1", "_rcx0", "_rcy0"))
