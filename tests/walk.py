"""A plain-Python walk of the trip rules, ping by ping, used as a test oracle.

It follows the rule table directly (open, stay, move, close-and-drop) and
shares no code with the Spark operators: only the distance formula is
repeated, in NumPy.
"""

from __future__ import annotations

import math
import re
from datetime import datetime

A = 6378137.0
F_ = 1 / 298.257223563
E2 = F_ * (2 - F_)
R = 6371008.8
TIME_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}[+-][0-9]{4}$")


def epoch(text):
    if text is None or not TIME_RE.match(text):
        return None
    try:
        return math.floor(datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f%z").timestamp())
    except ValueError:
        return None


def valid_pos(loc):
    if loc is None:
        return False
    lat, lon = loc.get("latitude"), loc.get("longitude")
    if lat is None or lon is None or math.isnan(lat) or math.isnan(lon):
        return False
    return abs(lat) <= 90 and abs(lon) <= 180


def ecef(lat, lon):
    p, l = math.radians(lat), math.radians(lon)
    n = A / math.sqrt(1 - E2 * math.sin(p) ** 2)
    return n * math.cos(p) * math.cos(l), n * math.cos(p) * math.sin(l), n * (1 - E2) * math.sin(p)


def hop(lat1, lon1, lat2, lon2):
    a, b = ecef(lat1, lon1), ecef(lat2, lon2)
    c = math.sqrt(sum((u - v) ** 2 for u, v in zip(a, b)))
    return 2 * R * math.asin(min(1.0, c / (2 * R)))


def flat_m(path):
    total = 0.0
    for (x0, y0), (x1, y1) in zip(path, path[1:]):
        total += math.sqrt((x1 - x0) * (x1 - x0) + (y1 - y0) * (y1 - y0))
    return math.floor(total / 180 * math.pi * 6371393 + 0.5)


def walk(points, max_gap=300, max_hop=1000.0):
    """points: list of (epoch, dpid, lon, lat) for one journey. Yields roles and trips."""
    pts = sorted(points, key=lambda p: (p[0], p[1], p[2], p[3]))
    roles, trips = [], []
    path, last, end = [], None, None
    for p in pts:
        e, _, lon, lat = p
        if not path:
            path, last, end = [(lon, lat)], p, e
            roles.append("start")
            continue
        if (last[2], last[3]) == (lon, lat):
            last, end = p, e
            roles.append("stay")
            continue
        if e - last[0] < max_gap and hop(last[3], last[2], lat, lon) < max_hop:
            path.append((lon, lat))
            last, end = p, e
            roles.append("move")
        else:
            trips.append((path, end))
            path = []
            roles.append("drop")
    if path:
        trips.append((path, end))
    out = []
    for path, end in trips:
        d = flat_m(path)
        if len(path) >= 2 and d > 0:
            out.append((path, end, d))
    return roles, out


def vincenty(lat1, lon1, lat2, lon2, iterations=200):
    """Vincenty's inverse formula on WGS84 in plain Python (metres)."""
    if (lat1, lon1) == (lat2, lon2):
        return 0.0
    b = A * (1 - F_)
    big_l = math.radians(lon2 - lon1)
    big_l = math.atan2(math.sin(big_l), math.cos(big_l))
    u1 = math.atan((1 - F_) * math.tan(math.radians(lat1)))
    u2 = math.atan((1 - F_) * math.tan(math.radians(lat2)))
    su1, cu1, su2, cu2 = math.sin(u1), math.cos(u1), math.sin(u2), math.cos(u2)
    lam = big_l
    for _ in range(iterations):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
        cs = su1 * su2 + cu1 * cu2 * cl
        sigma = math.atan2(ss, cs)
        sa = cu1 * cu2 * sl / ss if ss else 0.0
        c2a = 1 - sa * sa
        c2sm = cs - 2 * su1 * su2 / c2a if c2a else 0.0
        c = F_ / 16 * c2a * (4 + F_ * (4 - 3 * c2a))
        prev = lam
        lam = big_l + (1 - c) * F_ * sa * (sigma + c * ss * (c2sm + c * cs * (-1 + 2 * c2sm * c2sm)))
        if abs(lam - prev) < 1e-14:
            break
    u_sq = c2a * (A * A - b * b) / (b * b)
    ka = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    kb = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    ds = kb * ss * (c2sm + kb / 4 * (cs * (-1 + 2 * c2sm * c2sm) - kb / 6 * c2sm * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm)))
    return b * ka * (sigma - ds)
