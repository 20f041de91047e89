"""Thinned paths against the plain recursion."""

import math
import random

import numpy as np

from tests.planar_walk import coordinates
from tripframe.operators.simplify import TEN_METRES_DEG, kept_vertices, simplify_stored_trips
from tripframe.plans import queries as q

ROW = "_1 string, _2 string, _3 string, _4 string"


def _distance(p, a, b):
    """From a point to a segment."""
    dx, dy = b[0] - a[0], b[1] - a[1]
    length2 = dx * dx + dy * dy
    t = max(0, min(1, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / length2)) if length2 else 0
    return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


def _kept(path, limit):
    keep, open_ = {0, len(path) - 1}, [(0, len(path) - 1)]
    while open_:
        a, b = open_.pop()
        if b - a < 2:
            continue
        far = max(range(a + 1, b), key=lambda i: (_distance(path[i], path[a], path[b]), -i))
        if _distance(path[far], path[a], path[b]) > limit:
            keep.add(far)
            open_ += [(a, far), (far, b)]
    return sorted(keep)


def _within_limit(path, keep, limit):
    return all(_distance(path[i], path[a], path[b]) <= limit * (1 + 1e-9) for a, b in zip(keep, keep[1:]) for i in range(a + 1, b))


def test_equals_the_recursion_on_random_paths():
    rng = random.Random(8)
    paths = [[(rng.randrange(9), rng.randrange(9)) for _ in range(rng.randrange(40))] for _ in range(300)]
    paths += [[(i, i % 2) for i in range(500)], [(0, 0)] * 9, [(0, 0), (5, 0), (2, 0), (9, 0)], [(0, 0), (9, 9), (0, 0)]]
    borders = np.cumsum([0, *map(len, paths)])
    x, y = np.array([v for p in paths for v in p], float).T
    for limit in (0.5, 1.0, 3.3):
        flags = kept_vertices(x, y, borders, limit)
        for path, a, b in zip(paths, borders, borders[1:]):
            keep = np.flatnonzero(flags[a:b]).tolist()
            assert keep == (_kept(path, limit) if path else []) and _within_limit(path, keep, limit)


def test_rows_without_a_usable_path_pass_unchanged(spark):
    texts = [None, "", "POINT (1 2)", "LINESTRING EMPTY", "LINESTRING (1 2", "linestring(1 2,  1 2.00001, 1.0 3.50)", "LINESTRING (1 2, 3 4)"]
    rows = {r["_2"]: r for r in simplify_stored_trips(spark.createDataFrame([(t, str(i), "t", "7") for i, t in enumerate(texts)], ROW)).collect()}
    for i, text in enumerate(texts[:5]):
        assert (rows[str(i)]["_1"], rows[str(i)]["vertices"], rows[str(i)]["kept"]) == (text, None, None)
    assert tuple(rows["5"]) == ("LINESTRING (1 2, 1 3.5)", "5", "t", "7", 3, 2)
    assert tuple(rows["6"]) == ("LINESTRING (1 2, 3 4)", "6", "t", "7", 2, 2)


def test_stored_trips(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        folder = f"{data_dir}/{scale}"
        want = []
        for r in spark.read.parquet(f"{folder}/stored_trips.parquet").collect():
            path = coordinates(r["_1"])
            if path is None or len(path) < 2:
                want.append((r["_1"], r["_2"], None, None))
            else:
                keep = _kept(path, TEN_METRES_DEG)
                assert _within_limit(path, keep, TEN_METRES_DEG)
                want.append(([path[i] for i in keep], r["_2"], len(path), len(keep)))
        got = [(coordinates(r["_1"]) if r["kept"] else r["_1"], r["_2"], r["vertices"], r["kept"])
               for r in q.simplify_stored_trips(spark, folder).collect()]
        assert sorted(map(str, got)) == sorted(map(str, want))
