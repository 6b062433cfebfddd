"""Geometry as Column expressions: Lambert-93 projection and point-in-polygon."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col_

# Lambert-93 (RGF93, conformal conic on two parallels): cone constant, radius
# constant, false easting/northing of the pole, ellipsoid eccentricity, central meridian.
L93_N = 0.7256077650532670
L93_C = 11754255.426096
L93_XS = 700000.0
L93_YS = 12655612.049876
L93_E = 0.0818191910428158
L93_LON0_DEG = 3.0


def lambert93(lon, lat) -> tuple[Column, Column]:
    """Project WGS84 degrees to Lambert-93 metres (x, y)."""
    phi = F.radians(col_(lat))
    lam = F.radians(col_(lon))
    esin = F.lit(L93_E) * F.sin(phi)
    iso = F.log(F.tan(F.lit(math.pi / 4) + phi / 2) * F.pow((1 - esin) / (1 + esin), F.lit(L93_E / 2)))
    r = F.lit(L93_C) * F.exp(F.lit(-L93_N) * iso)
    theta = F.lit(L93_N) * (lam - F.lit(math.radians(L93_LON0_DEG)))
    return F.lit(L93_XS) + r * F.sin(theta), F.lit(L93_YS) - r * F.cos(theta)


def ring_contains(ring, x, y) -> Column:
    """Even-odd rule: True when (x, y) lies inside the closed ring (array of struct x, y)."""
    r, px, py = col_(ring), col_(x), col_(y)

    def crosses(acc, i):
        a, b = r[i], r[i + 1]
        straddles = (a["y"] > py) != (b["y"] > py)
        x_at = (b["x"] - a["x"]) * (py - a["y"]) / (b["y"] - a["y"]) + a["x"]
        return acc != (straddles & (px < x_at))

    return F.aggregate(F.sequence(F.lit(0), F.size(r) - 2), F.lit(False), crosses)


def ring_bbox(ring) -> list[Column]:
    r = col_(ring)
    xs, ys = F.transform(r, lambda p: p["x"]), F.transform(r, lambda p: p["y"])
    return [F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)]
