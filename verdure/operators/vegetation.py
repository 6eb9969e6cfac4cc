"""Vegetation index operators: EVI, cloud and range masks, statistics, mosaics.

Every per-pixel step is a Catalyst expression (no Python in the hot path);
per-scene statistics are partial aggregations, so a scene holding a large
share of the pixels is combined map-side rather than in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.functions import keys as K
from verdure.functions import spectral as S
from verdure.operators import radiometry as R
from verdure.session import barrier, broadcast_if_small

CLOUD, SHADOW = 2, 3
QUANTILES = (0.10, 0.25, 0.50, 0.75, 0.90)


def raw_evi(pixels: DataFrame, meta: DataFrame, keep=()) -> DataFrame:
    """EVI of every distinct pixel with metadata, before masking (double precision).

    Repeated pixels are removed after the formula: one value is shuffled instead of the bands, and steps
    that follow aren't compiled into one method with it.
    """
    scenes = broadcast_if_small(meta.select("scene_id", "source", "refl_mult", "refl_add", "sun_elevation"))
    df = pixels.join(scenes, "scene_id")
    landsat = F.col("source").isin(*R.LANDSAT)
    bands = {}
    for band in ("blue", "red", "nir"):
        lnd = S.landsat_reflectance(band, "refl_mult", "refl_add", "sun_elevation")
        s2 = S.count_or_null(band).cast("double")
        bands[band] = F.when(landsat, lnd).otherwise(s2) / 10000.0
    value = S.evi(bands["blue"], bands["red"], bands["nir"])
    return R.distinct_pixels(df.select("scene_id", "px", "py", *keep, barrier(value).alias("evi")))


def cloud_masked(evi_col, fmask_col, blue_col):
    """NULL for cloud, shadow and fill (raw blue count 0); every other class keeps its value."""
    fm, blue = F.col(fmask_col), F.col(blue_col)
    blank = F.coalesce(fm.isin(CLOUD, SHADOW), F.lit(False)) | F.coalesce(blue == 0, F.lit(False))
    return F.when(~blank, F.col(evi_col))


def apply_cloud_mask(pixels: DataFrame, meta: DataFrame) -> DataFrame:
    df = raw_evi(pixels, meta, keep=("fmask", "blue"))
    return df.select("scene_id", "px", "py", cloud_masked("evi", "fmask", "blue").alias("evi"))


def range_masked(evi_col):
    """Single-precision value kept only when it lies in (0, 1]."""
    v = F.col(evi_col).cast("float")
    return S.in_unit_range(v).cast("float")


def mask_range(masked: DataFrame) -> DataFrame:
    return masked.select("scene_id", "px", "py", range_masked("evi").alias("evi"))


def masked_evi(pixels: DataFrame, meta: DataFrame) -> DataFrame:
    """Final EVI per pixel: index, cloud, shadow and fill mask, then range mask."""
    return mask_range(apply_cloud_mask(pixels, meta))


def spread_by_block(df: DataFrame, block: int = 512, x: str = "px", y: str = "py") -> DataFrame:
    """Hash-partition pixel rows by scene and 512 x 512 block.

    Writers partitioned by scene then get several tasks per large scene
    (each writing its own files into the scene's folder) instead of one.
    """
    return df.repartition("scene_id", F.floor(F.col(x) / block), F.floor(F.col(y) / block))


def write_masked_evi(masked: DataFrame, path: str) -> None:
    """Write the masked EVI table partitioned by scene (a rerun replaces it)."""
    spread_by_block(masked).write.mode("overwrite").partitionBy("scene_id").parquet(path)


def raster_stats(masked: DataFrame) -> DataFrame:
    """Per granule: count, min, max, mean and population deviation of valid values."""
    v = F.col("evi").cast("double")
    return masked.groupBy("scene_id").agg(
        F.count(v).alias("valid_pixels"), F.min(v).alias("min_evi"), F.max(v).alias("max_evi"),
        F.avg(v).alias("mean_evi"), F.stddev_pop(v).alias("std_evi"))


def approx_quantiles(masked: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per scene, approximate EVI quantiles (rank error about 1/accuracy) from a mergeable sketch."""
    valid = masked.filter(F.col("evi").isNotNull())
    agg = valid.groupBy("scene_id").agg(
        F.count(F.lit(1)).alias("valid_pixels"),
        F.percentile_approx("evi", list(QUANTILES), accuracy).alias("q"))
    names = [f"q{round(p * 100)}" for p in QUANTILES]
    return agg.select("scene_id", "valid_pixels",
                      *[F.col("q")[i].cast("float").alias(n) for i, n in enumerate(names)])


def scene_cloud_fraction(pixels: DataFrame) -> DataFrame:
    """Per scene, pixels per cloud class and the share of usable pixels lost to cloud and shadow.

    The pixels of each class are held as bit masks of 64, in which repeated ones count once.
    """
    fm = F.col("fmask")
    classes = {name: fm == k for k, name in enumerate(["fill_px", "clear_px", "cloud_px", "shadow_px", "snow_px", "water_px"])}
    classes["unknown_px"] = fm.isNull() | ~fm.between(0, 5)
    masks = pixels.groupBy("scene_id", "py", S.mask_word("px")).agg(
        *[F.bit_or(F.when(test, S.mask_bit("px"))).alias(name) for name, test in classes.items()])
    agg = masks.groupBy("scene_id").agg(*[F.coalesce(F.sum(F.bit_count(name)), F.lit(0)).cast("long").alias(name) for name in classes])
    usable = F.col("clear_px") + F.col("cloud_px") + F.col("shadow_px") + F.col("snow_px") + F.col("water_px")
    frac = F.when(usable > 0, (F.col("cloud_px") + F.col("shadow_px")) / usable)
    return agg.withColumn("cloud_fraction", frac)


def granule_names(meta: DataFrame) -> DataFrame:
    """Published EVI granule name of each scene folder."""
    m = meta.select("scene_id", "source").distinct()
    return m.select("scene_id", "source", K.granule_name_by_source("source", "scene_id").alias("granule_name"))


def scene_grid_key(scene_col="scene_id", source_col="source"):
    """Grid key of a scene folder: Landsat path/row field, or the Sentinel-2 tile without 'T'."""
    s = F.col(scene_col)
    landsat = F.split_part(s, F.lit("_"), F.lit(3))
    tile = F.regexp_replace(F.split_part(s, F.lit("_"), F.lit(6)), "^T", "")
    return F.when(F.col(source_col) == "sentinel", tile).otherwise(landsat)


def mosaic_latest_valid(masked: DataFrame, meta: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One EVI surface per grid cell: the latest valid pixel wins, ties to the smaller scene id.

    A single partial aggregation keyed on (grid_key, px, py); the winning scene
    is chosen with ``min_by`` over (-acquisition time, scene_id).
    """
    m = (meta.filter((F.to_date("acquired_at") >= F.lit(start)) & (F.to_date("acquired_at") < F.lit(end)))
         .select("scene_id", scene_grid_key().alias("grid_key"),
                 F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', acquired_at)")
                 .alias("t_us")))
    valid = masked.filter(F.col("evi").isNotNull()).join(broadcast_if_small(m), "scene_id")
    key = F.struct((-F.col("t_us")).alias("neg_t"), F.col("scene_id"))
    win = F.min_by(F.struct("evi", "scene_id"), key)
    agg = valid.groupBy("grid_key", "px", "py").agg(win.alias("w"))
    return agg.select("grid_key", "px", "py", F.col("w.evi").alias("evi"), F.col("w.scene_id").alias("scene_id"))
