"""Distances on the WGS84 ellipsoid and the flat length reported for trips.

Two distances are used on purpose:

* ``geodesic_m`` is the WGS84 ellipsoidal distance.  Trip splitting only asks
  whether a hop is under 1000 m, so it uses ``chord_arc_m``: the straight
  chord between the two points on the ellipsoid, bent onto a sphere of mean
  radius.  Below ~20 km that differs from the true geodesic by far less than a
  micrometre and stays inside whole-stage code generation.  Longer hops fall
  back to Vincenty's inverse iteration, written as one ``aggregate``
  expression so it also runs inside the JVM.
* ``flat_length_m`` is the reported trip length: Euclidean length in degrees,
  scaled by a fixed factor, with no latitude correction and no wrap at ±180°.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripframe.functions.binding import bind

# WGS84 semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)
WGS84_E2 = WGS84_F * (2 - WGS84_F)
# Mean earth radius (m) used to turn a chord into an arc.
MEAN_RADIUS_M = 6371008.8
# Radius (m) of the degrees-to-metres factor used for reported trip length.
FLAT_LENGTH_RADIUS_M = 6371393

# Hops whose chord is longer than this use Vincenty's iteration.
CHORD_LIMIT_M = 20000.0
VINCENTY_ITERATIONS = 60
BISECTIONS = 60


def _ecef(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    phi = F.radians(lat)
    lam = F.radians(lon)
    s = F.sin(phi)
    n = F.lit(WGS84_A) / F.sqrt(F.lit(1.0) - F.lit(WGS84_E2) * s * s)
    c = F.cos(phi)
    return n * c * F.cos(lam), n * c * F.sin(lam), n * F.lit(1 - WGS84_E2) * s


def earth_cube(lat: Column, lon: Column, size_m: float) -> Column:
    """The cube of space with edges of ``size_m`` that holds a surface point, as a struct of x, y, z.

    Points closer than that lie in the same or in touching cubes, at the poles and across ±180° too."""
    return F.struct(*[F.floor(v / F.lit(float(size_m))).alias(axis) for v, axis in zip(_ecef(lat, lon), "xyz")])


def touching_cubes(cube: Column) -> Column:
    """A cube of ``earth_cube`` and the 26 around it, as an array."""
    steps = (-1, 0, 1)
    return F.array(*[F.struct((cube["x"] + i).alias("x"), (cube["y"] + j).alias("y"), (cube["z"] + k).alias("z"))
                     for i in steps for j in steps for k in steps])


def chord_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Straight-line distance (m) between two surface points of the ellipsoid."""
    x1, y1, z1 = _ecef(lat1, lon1)
    x2, y2, z2 = _ecef(lat2, lon2)
    dx, dy, dz = x2 - x1, y2 - y1, z2 - z1
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def chord_arc_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Chord bent onto the mean sphere; equals the geodesic for short hops."""
    two_r = 2 * MEAN_RADIUS_M
    return F.lit(two_r) * F.asin(F.least(F.lit(1.0), chord_m(lat1, lon1, lat2, lon2) / F.lit(two_r)))


def _vincenty_terms(lam: Column, su1: Column, cu1: Column, su2: Column, cu2: Column) -> dict[str, Column]:
    sl, cl = F.sin(lam), F.cos(lam)
    a = cu2 * sl
    b = cu1 * su2 - su1 * cu2 * cl
    sin_sigma = F.sqrt(a * a + b * b)
    cos_sigma = su1 * su2 + cu1 * cu2 * cl
    sigma = F.atan2(sin_sigma, cos_sigma)
    sin_alpha = F.when(sin_sigma == 0, F.lit(0.0)).otherwise(cu1 * cu2 * sl / sin_sigma)
    cos2_alpha = F.lit(1.0) - sin_alpha * sin_alpha
    cos_2sm = F.when(cos2_alpha == 0, F.lit(0.0)).otherwise(cos_sigma - F.lit(2.0) * su1 * su2 / cos2_alpha)
    return {
        "sin_sigma": sin_sigma, "cos_sigma": cos_sigma, "sigma": sigma,
        "sin_alpha": sin_alpha, "cos2_alpha": cos2_alpha, "cos_2sm": cos_2sm,
    }


def _terms_struct(acc: Column) -> Column:
    t = _vincenty_terms(acc["lam"], acc["su1"], acc["cu1"], acc["su2"], acc["cu2"])
    return F.struct(*[v.alias(k) for k, v in t.items()])


# Stop iterating once the longitude on the auxiliary sphere moves less than this (radians).
VINCENTY_TOLERANCE = 1e-13


def vincenty_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Vincenty's inverse solution on WGS84 (m).

    The iteration is one ``aggregate`` whose accumulator carries the reduced
    latitudes, the current longitude difference on the auxiliary sphere and a
    converged flag; each step binds its intermediate terms once, and steps after
    convergence only pass the state on.
    """
    f = WGS84_F
    d = F.radians(lon2 - lon1)
    big_l = F.atan2(F.sin(d), F.cos(d))
    u1 = F.atan(F.lit(1 - f) * F.tan(F.radians(lat1)))
    u2 = F.atan(F.lit(1 - f) * F.tan(F.radians(lat2)))
    init = F.struct(big_l.alias("lam"), big_l.alias("big_l"), F.sin(u1).alias("su1"), F.cos(u1).alias("cu1"),
                    F.sin(u2).alias("su2"), F.cos(u2).alias("cu2"), F.lit(False).alias("done"))

    def next_lam(acc: Column, t: Column) -> Column:
        c = F.lit(f / 16) * t["cos2_alpha"] * (F.lit(4.0) + F.lit(f) * (F.lit(4.0) - F.lit(3.0) * t["cos2_alpha"]))
        inner = t["cos_2sm"] + c * t["cos_sigma"] * (F.lit(-1.0) + F.lit(2.0) * t["cos_2sm"] * t["cos_2sm"])
        return acc["big_l"] + (F.lit(1.0) - c) * F.lit(f) * t["sin_alpha"] * (t["sigma"] + c * t["sin_sigma"] * inner)

    def step(acc: Column, _i: Column) -> Column:
        advanced = bind(_terms_struct(acc), lambda t: bind(next_lam(acc, t), lambda lam: F.struct(
            lam.alias("lam"), acc["big_l"].alias("big_l"), acc["su1"].alias("su1"), acc["cu1"].alias("cu1"),
            acc["su2"].alias("su2"), acc["cu2"].alias("cu2"),
            (F.abs(lam - acc["lam"]) < VINCENTY_TOLERANCE).alias("done"))))
        return F.when(acc["done"], acc).otherwise(advanced)

    def distance(t: Column) -> Column:
        u_sq = t["cos2_alpha"] * F.lit((WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2)
        k_a = F.lit(1.0) + u_sq / 16384 * (F.lit(4096.0) + u_sq * (F.lit(-768.0) + u_sq * (F.lit(320.0) - F.lit(175.0) * u_sq)))
        k_b = u_sq / 1024 * (F.lit(256.0) + u_sq * (F.lit(-128.0) + u_sq * (F.lit(74.0) - F.lit(47.0) * u_sq)))
        c2, ss, cs = t["cos_2sm"], t["sin_sigma"], t["cos_sigma"]
        d_sigma = k_b * ss * (c2 + k_b / 4 * (cs * (F.lit(-1.0) + F.lit(2.0) * c2 * c2)
                                              - k_b / 6 * c2 * (F.lit(-3.0) + F.lit(4.0) * ss * ss) * (F.lit(-3.0) + F.lit(4.0) * c2 * c2)))
        return F.lit(WGS84_B) * k_a * (t["sigma"] - d_sigma)

    def finish(acc: Column) -> Column:
        settled = acc["done"] & (F.abs(acc["lam"]) <= math.pi)
        terms = F.when(settled, _terms_struct(acc)).otherwise(_bisected_terms(acc))
        return bind(terms, distance)

    return F.aggregate(F.sequence(F.lit(1), F.lit(VINCENTY_ITERATIONS)), init, step, finish)


def _arc(azimuth: Column, su1: Column, su2: Column) -> Column:
    """Terms of the geodesic that leaves the southern point with an azimuth and
    reaches the other latitude northbound, with the longitude difference it makes."""
    f, cu1, cu2 = WGS84_F, F.sqrt(F.lit(1.0) - su1 * su1), F.sqrt(F.lit(1.0) - su2 * su2)
    sin_alpha, cos_1 = F.sin(azimuth) * cu1, F.cos(azimuth) * cu1
    cos_2 = F.sqrt(F.greatest(F.lit(0.0), cos_1 * cos_1 + su1 * su1 - su2 * su2))
    sigma_1, sigma_2 = F.atan2(su1, cos_1), F.atan2(su2, cos_2)
    omega = F.atan2(sin_alpha * F.sin(sigma_2), F.cos(sigma_2)) - F.atan2(sin_alpha * F.sin(sigma_1), F.cos(sigma_1))
    sigma, c2 = sigma_2 - sigma_1, F.cos(sigma_1 + sigma_2)
    cos2_alpha = F.lit(1.0) - sin_alpha * sin_alpha
    c = F.lit(f / 16) * cos2_alpha * (F.lit(4.0) + F.lit(f) * (F.lit(4.0) - F.lit(3.0) * cos2_alpha))
    bent = sigma + c * F.sin(sigma) * (c2 + c * F.cos(sigma) * (F.lit(-1.0) + F.lit(2.0) * c2 * c2))
    return F.struct(F.sin(sigma).alias("sin_sigma"), F.cos(sigma).alias("cos_sigma"), sigma.alias("sigma"),
                    sin_alpha.alias("sin_alpha"), cos2_alpha.alias("cos2_alpha"), c2.alias("cos_2sm"),
                    (omega - (F.lit(1.0) - c) * F.lit(f) * sin_alpha * bent).alias("lam"))


def _bisected_terms(acc: Column) -> Column:
    """Terms for nearly antipodal points, where Vincenty's iteration doesn't settle.

    Taken from the point further from the equator, mirrored to the south, the
    longitude difference grows with the azimuth from 0 to half a turn.  Halving that
    range ``BISECTIONS`` times leaves no room between two doubles, for any pair."""
    swap = F.abs(acc["su1"]) < F.abs(acc["su2"])
    far, near = F.when(swap, acc["su2"]).otherwise(acc["su1"]), F.when(swap, acc["su1"]).otherwise(acc["su2"])
    start = F.struct(F.least(-F.abs(far), F.lit(-1e-150)).alias("s"), F.when(far > 0, -near).otherwise(near).alias("n"),
                     F.abs(acc["big_l"]).alias("l"), F.lit(0.0).alias("low"), F.lit(math.pi).alias("high"))

    def halve(x: Column, _i: Column) -> Column:
        middle = (x["low"] + x["high"]) / 2
        return bind(_arc(middle, x["s"], x["n"])["lam"] < x["l"], lambda more: F.struct(
            x["s"].alias("s"), x["n"].alias("n"), x["l"].alias("l"), F.when(more, middle).otherwise(x["low"]).alias("low"),
            F.when(more, x["high"]).otherwise(middle).alias("high")))

    names = ("sin_sigma", "cos_sigma", "sigma", "sin_alpha", "cos2_alpha", "cos_2sm")
    return F.aggregate(F.sequence(F.lit(1), F.lit(BISECTIONS)), start, halve, lambda x: bind(
        _arc((x["low"] + x["high"]) / 2, x["s"], x["n"]), lambda t: F.struct(*[t[n].alias(n) for n in names])))


def geodesic_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """WGS84 geodesic distance (m); the chord form for short hops, Vincenty beyond.
    Null when any coordinate is null."""
    short = chord_arc_m(lat1, lon1, lat2, lon2)
    return (F.when(lat1.isNull() | lon1.isNull() | lat2.isNull() | lon2.isNull(), F.lit(None).cast("double"))
            .when((lat1 == lat2) & (lon1 == lon2), F.lit(0.0))
            .when(short <= CHORD_LIMIT_M, short)
            .otherwise(vincenty_m(lat1, lon1, lat2, lon2)))


def flat_metres(degrees: Column) -> Column:
    """Whole metres of a flat length in degrees, rounded half up."""
    return F.floor(degrees / F.lit(180.0) * F.lit(math.pi) * F.lit(float(FLAT_LENGTH_RADIUS_M)) + F.lit(0.5)).cast("long")


def flat_length_m(path: Column) -> Column:
    """Reported length (whole metres) of a path of ``struct<lon, lat>``.

    Sum of the Euclidean segment lengths in degrees, added left to right in path
    order, then ``L / 180 * pi * 6371393`` rounded half up once.  One-vertex and
    empty paths give 0.
    """
    def length(p: Column) -> Column:
        n = F.size(p)
        segs = F.zip_with(F.slice(p, 1, F.greatest(n - 1, F.lit(0))), F.slice(p, 2, F.greatest(n - 1, F.lit(0))),
                          lambda a, b: F.sqrt((b["lon"] - a["lon"]) * (b["lon"] - a["lon"])
                                              + (b["lat"] - a["lat"]) * (b["lat"] - a["lat"])))
        return flat_metres(F.aggregate(segs, F.lit(0.0), lambda acc, x: acc + x))
    return bind(path, length)


def path_geodesic_m(path: Column) -> Column:
    """Sum of WGS84 geodesic distances over consecutive vertices of a path."""
    def total(p: Column) -> Column:
        n = F.size(p)
        segs = F.zip_with(F.slice(p, 1, F.greatest(n - 1, F.lit(0))), F.slice(p, 2, F.greatest(n - 1, F.lit(0))),
                          lambda a, b: geodesic_m(a["lat"], a["lon"], b["lat"], b["lon"]))
        return F.aggregate(segs, F.lit(0.0), lambda acc, x: acc + x)
    return bind(path, total)
