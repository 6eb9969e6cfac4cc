"""Spectral column expressions: reflectance, temperature, EVI and screening indices.

All arithmetic is double precision with ``try_divide`` so that a zero
denominator gives NULL instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_or_null(d) -> Column:
    """A raw band count, NULL for fill (0)."""
    d = _c(d)
    return F.when(d != 0, d)


def landsat_reflectance(d, mult, add, sun_elevation) -> Column:
    """Top-of-atmosphere reflectance x 10000 of a Landsat count, sun-angle corrected."""
    d = count_or_null(d).cast("double")
    return F.try_divide(F.lit(10000.0) * (_c(mult) * d + _c(add)), F.sin(F.radians(_c(sun_elevation))))


def brightness_celsius(d, rad_mult, rad_add, k1, k2) -> Column:
    """At-sensor brightness temperature in degrees Celsius of a thermal count."""
    d = count_or_null(d).cast("double")
    radiance = _c(rad_mult) * d + _c(rad_add)
    ok = radiance > 0
    return F.when(ok, F.try_divide(_c(k2), F.log(F.try_divide(_c(k1), radiance) + 1.0)) - 273.15)


def evi(blue, red, nir) -> Column:
    """Enhanced Vegetation Index from reflectances (0-1), keeping the operation order."""
    b, r, n = _c(blue), _c(red), _c(nir)
    return F.lit(2.5) * F.try_divide(n - r, n + F.lit(6.0) * r - F.lit(7.5) * b + F.lit(1.0))


def in_unit_range(v) -> Column:
    """``v`` when ``0 < v <= 1`` and finite, else NULL."""
    v = _c(v)
    return F.when(~F.isnan(v) & (v > 0) & (v <= 1), v)


def normalized_difference(a, b) -> Column:
    a, b = _c(a), _c(b)
    return F.try_divide(a - b, a + b)


def whiteness(b, g, r) -> Column:
    b, g, r = _c(b), _c(g), _c(r)
    m = (b + g + r) / 3.0
    return F.try_divide(F.abs(b - m) + F.abs(g - m) + F.abs(r - m), m)


def all_present(*cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & _c(c).isNotNull()
    return cond


# Pixels of one raster row in one mask: the bits of a long.
MASK_BITS = 64


def mask_word(px: str) -> Column:
    """Number of the mask that a pixel of a raster row lies in."""
    return F.floor(F.col(px) / MASK_BITS).cast("int").alias("word")


def mask_bit(px: str) -> Column:
    """A mask that holds only this pixel."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.col(px).bitwiseAND(F.lit(MASK_BITS - 1)))
