"""UTM <-> geographic coordinates on WGS84 as Spark column expressions.

The series reuse their terms many times, so the DataFrame forms
(:func:`forward_df`, :func:`inverse_df`) compute each term once in its own
projection step; the column forms are kept for small tables.

Transverse Mercator series after Snyder, "Map Projections: A Working Manual"
(USGS Professional Paper 1395, 1987), equations 8-9/8-10 (forward) and
8-17 to 8-25 (inverse).  Accurate to well under a metre inside a UTM zone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

A = 6378137.0
FLAT = 1 / 298.257223563
E2 = FLAT * (2 - FLAT)
EP2 = E2 / (1 - E2)
K0 = 0.9996
FALSE_EASTING = 500000.0
SOUTH_NORTHING = 10000000.0

_M1 = 1 - E2 / 4 - 3 * E2 ** 2 / 64 - 5 * E2 ** 3 / 256
_M2 = 3 * E2 / 8 + 3 * E2 ** 2 / 32 + 45 * E2 ** 3 / 1024
_M3 = 15 * E2 ** 2 / 256 + 45 * E2 ** 3 / 1024
_M4 = 35 * E2 ** 3 / 3072
_E1 = (1 - math.sqrt(1 - E2)) / (1 + math.sqrt(1 - E2))


def zone_of(epsg) -> Column:
    return (F.col(epsg) if isinstance(epsg, str) else epsg) % 100


def is_south(epsg) -> Column:
    e = F.col(epsg) if isinstance(epsg, str) else epsg
    return (e >= 32701) & (e <= 32760)


def central_meridian(zone: Column) -> Column:
    return F.radians(zone * 6 - 183)


def forward(lon_deg: Column, lat_deg: Column, zone: Column, south: Column) -> Column:
    """Struct (x, y) in metres of geographic degrees in a UTM zone."""
    phi = F.radians(lat_deg)
    lam = F.radians(lon_deg)
    sin, cos, tan = F.sin(phi), F.cos(phi), F.tan(phi)
    n = F.lit(A) / F.sqrt(1 - E2 * sin * sin)
    t = tan * tan
    c = EP2 * cos * cos
    a = (lam - central_meridian(zone)) * cos
    m = A * (_M1 * phi - _M2 * F.sin(2 * phi) + _M3 * F.sin(4 * phi) - _M4 * F.sin(6 * phi))
    x = K0 * n * (a + (1 - t + c) * F.pow(a, 3) / 6
                  + (5 - 18 * t + t * t + 72 * c - 58 * EP2) * F.pow(a, 5) / 120) + FALSE_EASTING
    y = K0 * (m + n * tan * (a * a / 2 + (5 - t + 9 * c + 4 * c * c) * F.pow(a, 4) / 24
                             + (61 - 58 * t + t * t + 600 * c - 330 * EP2) * F.pow(a, 6) / 720))
    y = y + F.when(south, F.lit(SOUTH_NORTHING)).otherwise(F.lit(0.0))
    return F.struct(x.alias("x"), y.alias("y"))


def inverse(x: Column, y: Column, zone: Column, south: Column) -> Column:
    """Struct (lon, lat) in degrees of UTM metres."""
    m = (y - F.when(south, F.lit(SOUTH_NORTHING)).otherwise(F.lit(0.0))) / K0
    mu = m / (A * _M1)
    phi1 = (mu + (3 * _E1 / 2 - 27 * _E1 ** 3 / 32) * F.sin(2 * mu)
            + (21 * _E1 ** 2 / 16 - 55 * _E1 ** 4 / 32) * F.sin(4 * mu)
            + (151 * _E1 ** 3 / 96) * F.sin(6 * mu) + (1097 * _E1 ** 4 / 512) * F.sin(8 * mu))
    s1, c1, t1_ = F.sin(phi1), F.cos(phi1), F.tan(phi1)
    cc = EP2 * c1 * c1
    tt = t1_ * t1_
    n1 = F.lit(A) / F.sqrt(1 - E2 * s1 * s1)
    r1 = A * (1 - E2) / F.pow(1 - E2 * s1 * s1, 1.5)
    d = (x - FALSE_EASTING) / (n1 * K0)
    lat = phi1 - (n1 * t1_ / r1) * (d * d / 2 - (5 + 3 * tt + 10 * cc - 4 * cc * cc - 9 * EP2) * F.pow(d, 4) / 24
                                    + (61 + 90 * tt + 298 * cc + 45 * tt * tt - 252 * EP2 - 3 * cc * cc)
                                    * F.pow(d, 6) / 720)
    lon = central_meridian(zone) + (d - (1 + 2 * tt + cc) * F.pow(d, 3) / 6
                                    + (5 - 2 * cc + 28 * tt - 3 * cc * cc + 8 * EP2 + 24 * tt * tt)
                                    * F.pow(d, 5) / 120) / c1
    return F.struct(F.degrees(lon).alias("lon"), F.degrees(lat).alias("lat"))


def _stage(df, **cols):
    return df.select("*", *[c.alias(k) for k, c in cols.items()])


def forward_df(df, lon_col: str, lat_col: str, zone_col: str, south_col: str, x_name: str = "utm_x",
               y_name: str = "utm_y"):
    """Add UTM ``x_name``/``y_name`` computed term by term (no repeated subexpressions)."""
    tmp = ["_phi", "_sin", "_cos", "_tan", "_n", "_t", "_c", "_a", "_m"]
    d = _stage(df, _phi=F.radians(F.col(lat_col)))
    d = _stage(d, _sin=F.sin("_phi"), _cos=F.cos("_phi"), _tan=F.tan("_phi"))
    d = _stage(d, _n=F.lit(A) / F.sqrt(1 - E2 * F.col("_sin") * F.col("_sin")), _t=F.col("_tan") * F.col("_tan"),
               _c=EP2 * F.col("_cos") * F.col("_cos"),
               _a=(F.radians(F.col(lon_col)) - central_meridian(F.col(zone_col))) * F.col("_cos"),
               _m=A * (_M1 * F.col("_phi") - _M2 * F.sin(2 * F.col("_phi")) + _M3 * F.sin(4 * F.col("_phi"))
                       - _M4 * F.sin(6 * F.col("_phi"))))
    a, t, c, n = F.col("_a"), F.col("_t"), F.col("_c"), F.col("_n")
    x = K0 * n * (a + (1 - t + c) * F.pow(a, 3) / 6
                  + (5 - 18 * t + t * t + 72 * c - 58 * EP2) * F.pow(a, 5) / 120) + FALSE_EASTING
    y = K0 * (F.col("_m") + n * F.col("_tan") * (a * a / 2 + (5 - t + 9 * c + 4 * c * c) * F.pow(a, 4) / 24
                                                 + (61 - 58 * t + t * t + 600 * c - 330 * EP2) * F.pow(a, 6) / 720))
    y = y + F.when(F.col(south_col), F.lit(SOUTH_NORTHING)).otherwise(F.lit(0.0))
    return d.select("*", x.alias(x_name), y.alias(y_name)).drop(*tmp)


def inverse_df(df, x_col: str, y_col: str, zone_col: str, south_col: str, lon_name: str = "lon",
               lat_name: str = "lat"):
    """Add geographic ``lon_name``/``lat_name`` (degrees) of UTM metres, term by term."""
    tmp = ["_mu", "_p1", "_s1", "_c1", "_t1", "_cc", "_tt", "_n1", "_r1", "_d"]
    north = F.col(y_col) - F.when(F.col(south_col), F.lit(SOUTH_NORTHING)).otherwise(F.lit(0.0))
    d = _stage(df, _mu=north / K0 / (A * _M1))
    mu = F.col("_mu")
    d = _stage(d, _p1=mu + (3 * _E1 / 2 - 27 * _E1 ** 3 / 32) * F.sin(2 * mu)
               + (21 * _E1 ** 2 / 16 - 55 * _E1 ** 4 / 32) * F.sin(4 * mu)
               + (151 * _E1 ** 3 / 96) * F.sin(6 * mu) + (1097 * _E1 ** 4 / 512) * F.sin(8 * mu))
    d = _stage(d, _s1=F.sin("_p1"), _c1=F.cos("_p1"), _t1=F.tan("_p1"))
    d = _stage(d, _cc=EP2 * F.col("_c1") * F.col("_c1"), _tt=F.col("_t1") * F.col("_t1"),
               _n1=F.lit(A) / F.sqrt(1 - E2 * F.col("_s1") * F.col("_s1")),
               _r1=A * (1 - E2) / F.pow(1 - E2 * F.col("_s1") * F.col("_s1"), 1.5))
    d = _stage(d, _d=(F.col(x_col) - FALSE_EASTING) / (F.col("_n1") * K0))
    cc, tt, dd = F.col("_cc"), F.col("_tt"), F.col("_d")
    lat = F.col("_p1") - (F.col("_n1") * F.col("_t1") / F.col("_r1")) * (
        dd * dd / 2 - (5 + 3 * tt + 10 * cc - 4 * cc * cc - 9 * EP2) * F.pow(dd, 4) / 24
        + (61 + 90 * tt + 298 * cc + 45 * tt * tt - 252 * EP2 - 3 * cc * cc) * F.pow(dd, 6) / 720)
    lon = central_meridian(F.col(zone_col)) + (
        dd - (1 + 2 * tt + cc) * F.pow(dd, 3) / 6
        + (5 - 2 * cc + 28 * tt - 3 * cc * cc + 8 * EP2 + 24 * tt * tt) * F.pow(dd, 5) / 120) / F.col("_c1")
    return d.select("*", F.degrees(lon).alias(lon_name), F.degrees(lat).alias(lat_name)).drop(*tmp)
