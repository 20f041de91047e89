"""Thinning trip paths for maps and storage.

Between two kept vertices, the vertex farthest from the straight segment joining them
is kept when it lies beyond a limit, and both sides are then treated alike; otherwise
all vertices between go.  This recursion can't be written with built-in expressions, so
it runs on Arrow batches: all open stretches of a batch's paths are measured together,
one level of the recursion at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripframe.functions.wkt import PATH_TYPE, linestring_wkt
from tripframe.operators.stored import decode_trip_paths

#: Ten metres of latitude, in degrees.
TEN_METRES_DEG = 0.0000898


def kept_vertices(x: np.ndarray, y: np.ndarray, borders: np.ndarray, limit: float) -> np.ndarray:
    """Flags of the vertices to keep, for paths that stand one after the other.

    ``borders`` holds the first vertex of each path and the end of the last.  Distances
    are planar and to the segment, not to its extension; of equally far vertices the
    first is kept."""
    keep = np.zeros(len(x), bool)
    some = np.diff(borders) > 0
    a, b = borders[:-1][some], borders[1:][some] - 1
    keep[a] = keep[b] = True
    while len(a := a[(open_ := b - a > 1)]):
        b = b[open_]
        sizes = b - a - 1
        first = np.cumsum(sizes) - sizes
        stretch = np.repeat(np.arange(len(a)), sizes)
        inner = np.arange(len(stretch)) - first[stretch] + a[stretch] + 1
        dx, dy = (x[b] - x[a])[stretch], (y[b] - y[a])[stretch]
        px, py = x[inner] - x[a][stretch], y[inner] - y[a][stretch]
        length2 = dx * dx + dy * dy
        along = np.clip(np.divide(px * dx + py * dy, length2, out=np.zeros(len(px)), where=length2 > 0), 0, 1)
        distance = np.hypot(px - along * dx, py - along * dy)
        distance[np.isnan(distance)] = np.inf  # coordinates beyond every number
        at = np.flatnonzero(distance == np.maximum.reduceat(distance, first)[stretch])
        at = at[np.unique(stretch[at], return_index=True)[1]]
        split = distance[at] > limit
        middle = inner[at][split]
        keep[middle] = True
        a, b = np.concatenate((a[split], middle)), np.concatenate((middle, b[split]))
    return keep


def thinned(path: Column, limit: float = TEN_METRES_DEG) -> Column:
    """A path of ``struct<lon, lat>`` with only the vertices its line needs; null for null."""
    def thin(paths: pa.Array) -> pa.Array:
        borders = paths.offsets.to_numpy().astype(np.int64)
        vertices = paths.values.slice(borders[0], borders[-1] - borders[0])
        borders -= borders[0]
        x, y = (np.array(vertices.field(i), float) for i in (0, 1))
        keep = kept_vertices(x, y, borders, limit)
        ends = np.append(0, np.cumsum(keep))[borders].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), vertices.filter(pa.array(keep)), mask=paths.is_null())
    thin.__annotations__ = {"paths": pa.Array, "return": pa.Array}
    return F.arrow_udf(thin, PATH_TYPE)(path)


def simplify_stored_trips(stored: DataFrame, limit: float = TEN_METRES_DEG) -> DataFrame:
    """Stored trip rows with thinned paths; no line moves by more than ``limit`` degrees.

    ``vertices`` and ``kept`` count the vertices before and after.  Rows whose path does
    not decode or has fewer than two vertices pass unchanged, with null counts.  The
    length text stays that of the full path.
    """
    rows = decode_trip_paths(stored).withColumn("path", F.when(F.size("path") >= 2, F.col("path")))
    rows = rows.withColumn("thin", thinned(F.col("path"), limit))
    return rows.select(F.when(F.col("path").isNotNull(), linestring_wkt(F.col("thin"))).otherwise(F.col("_1")).alias("_1"), "_2", "_3", "_4",
                       F.when(F.col("path").isNotNull(), F.size("path")).alias("vertices"),
                       F.when(F.col("path").isNotNull(), F.size("thin")).alias("kept"))
