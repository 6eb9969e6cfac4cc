"""Radiometry: distinct pixels, reflectance, brightness temperature, saturation, angles.

Pixels are the largest table.  Scene metadata is tiny and joined by broadcast
after a size check, so these operators are map-only over the pixel scan apart
from the one deduplication shuffle on the pixel key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.functions import spectral as S
from verdure.session import broadcast_if_small

REFLECTIVE = ("blue", "green", "red", "nir", "swir1", "swir2", "cirrus")
LANDSAT = ("l7", "l8")


def distinct_pixels(pixels: DataFrame) -> DataFrame:
    """One row per (scene_id, px, py); repeated deliveries are identical copies.

    Hash partitioning on the full pixel key spreads even the largest scene
    over all tasks, and the aggregation is partial on the map side.
    """
    return pixels.dropDuplicates(["scene_id", "px", "py"])


def with_meta(pixels: DataFrame, meta: DataFrame, cols=None) -> DataFrame:
    """Distinct pixels joined to their scene's metadata (inner: no metadata, no pixel).

    Pixels of other scenes are dropped before the shuffle that removes repeated ones.
    """
    m = broadcast_if_small(meta if cols is None else meta.select("scene_id", *cols))
    return distinct_pixels(pixels.join(m.select("scene_id"), "scene_id", "left_semi")).join(m, "scene_id")


def reflectance_columns(df: DataFrame) -> list:
    landsat = F.col("source").isin(*LANDSAT)
    out = []
    for band in REFLECTIVE:
        lnd = S.landsat_reflectance(band, "refl_mult", "refl_add", "sun_elevation")
        s2 = S.count_or_null(band).cast("double")
        out.append(F.when(landsat, lnd).otherwise(s2).alias(band))
    return out


def toa_reflectance(pixels: DataFrame, meta: DataFrame) -> DataFrame:
    """Reflectance x 10000 per band; Sentinel-2 counts already are reflectance x 10000."""
    df = with_meta(pixels, meta, ["source", "refl_mult", "refl_add", "sun_elevation"])
    return df.select("scene_id", "px", "py", *reflectance_columns(df))


def brightness_temperature(pixels: DataFrame, meta: DataFrame) -> DataFrame:
    """Thermal counts to degrees Celsius, Landsat scenes only."""
    m = meta.filter(F.col("source").isin(*LANDSAT))
    df = with_meta(pixels, m, ["rad_mult", "rad_add", "k1", "k2"])
    return df.select("scene_id", "px", "py",
                     S.brightness_celsius("thermal", "rad_mult", "rad_add", "k1", "k2").alias("bt_celsius"))


def saturation_mask(pixels: DataFrame, meta: DataFrame) -> DataFrame:
    """Visible bands at the sensor's maximum count, Landsat scenes only."""
    m = meta.filter(F.col("source").isin(*LANDSAT))
    df = with_meta(pixels, m, ["qcal_max"])
    sb = F.col("blue") >= F.col("qcal_max")
    sg = F.col("green") >= F.col("qcal_max")
    sr = F.col("red") >= F.col("qcal_max")
    return df.select("scene_id", "px", "py", sb.alias("sat_blue"), sg.alias("sat_green"),
                     sr.alias("sat_red"), (sb | sg | sr).alias("saturated"))


def screening_inputs(pixels: DataFrame, meta: DataFrame) -> DataFrame:
    """Per pixel: reflectances (0-1), temperature, saturation of a visible band, fmask and the scene's source.

    One pass over the pixels computes everything the cloud-screening tests need.
    """
    df = with_meta(pixels, meta, ["source", "refl_mult", "refl_add", "sun_elevation",
                                  "rad_mult", "rad_add", "k1", "k2", "qcal_max"])
    landsat = F.col("source").isin(*LANDSAT)
    saturated = landsat & (F.greatest("blue", "green", "red") >= F.col("qcal_max"))
    cols = []
    for band in REFLECTIVE:
        lnd = S.landsat_reflectance(band, "refl_mult", "refl_add", "sun_elevation")
        s2 = S.count_or_null(band).cast("double")
        cols.append((F.when(landsat, lnd).otherwise(s2) / 10000.0).alias(band))
    bt = F.when(landsat, S.brightness_celsius("thermal", "rad_mult", "rad_add", "k1", "k2"))
    return df.select("scene_id", "px", "py", "source", "fmask", *cols, bt.alias("bt"), saturated.alias("saturated"))


# Height of the orbits in metres.
LANDSAT_ORBIT, SENTINEL_ORBIT = 705_000.0, 786_000.0


def pixel_angles(pixels: DataFrame, meta: DataFrame) -> DataFrame:
    """Per-pixel sun and satellite zenith and azimuth angles in degrees.

    The sun position is the scene's (its footprint is small against the sun's
    distance).  The sensor looks straight down at the scene's centre column and
    off-nadir across track elsewhere: view zenith is ``atan(d / H)`` for the
    across-track ground distance ``d`` from the centre and orbit height ``H``,
    and the view azimuth points from the pixel back to the track: a pixel east
    of it sees the satellite in the west.
    """
    df = with_meta(pixels, meta, ["source", "width", "dx", "sun_elevation", "sun_azimuth"])
    offset = (F.col("px") + 0.5 - F.col("width") / 2.0) * F.abs(F.col("dx"))
    view_zenith = F.degrees(F.atan(F.abs(offset) / F.when(F.col("source") == "sentinel", SENTINEL_ORBIT).otherwise(LANDSAT_ORBIT)))
    view_azimuth = F.when(offset >= 0, F.lit(270.0)).otherwise(F.lit(90.0))
    return df.select("scene_id", "px", "py",
                     (F.lit(90.0) - F.col("sun_elevation")).alias("sun_zenith"),
                     F.col("sun_azimuth").alias("sun_azimuth"),
                     view_zenith.alias("view_zenith"), view_azimuth.alias("view_azimuth"))
