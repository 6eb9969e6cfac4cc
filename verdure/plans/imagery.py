"""Imagery jobs over the pixel table: radiometry, EVI, masks, statistics, clouds, layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.operators import clouds as CL
from verdure.operators import radiometry as R
from verdure.operators import raster as RA
from verdure.operators import vegetation as V
from verdure.session import job_store
from verdure.sources.tables import read_table

MOSAIC_START = dt.date(2016, 1, 1)
MOSAIC_END = dt.date(2020, 1, 1)


def _load(spark: SparkSession, root: str):
    return read_table(spark, root, "pixels"), read_table(spark, root, "scene_meta")


# ------------------------------------------------------------- reference SQL

def _toa_sql(band: str) -> str:
    return (f"(CASE WHEN {band} = 0 OR {band} IS NULL THEN NULL "
            f"WHEN source IN ('l7', 'l8') THEN CAST(10000.0 AS DOUBLE) * (refl_mult * {band} + refl_add) "
            f"/ sin(radians(sun_elevation)) ELSE CAST({band} AS DOUBLE) END)")


PIXELS_WITH_META_SQL = """
SELECT p.*, m.source, m.refl_mult, m.refl_add, m.sun_elevation, m.rad_mult, m.rad_add, m.k1, m.k2, m.qcal_max
FROM (SELECT DISTINCT * FROM pixels) p JOIN scene_meta m USING (scene_id)
"""

REFLECTANCE_SQL = f"""
SELECT scene_id, px, py, {', '.join(f"{_toa_sql(b)} AS {b}" for b in R.REFLECTIVE)}
FROM ({PIXELS_WITH_META_SQL})
"""

RAW_EVI_SQL = f"""
WITH t AS (SELECT scene_id, px, py, fmask, blue AS blue_count,
                  {_toa_sql('blue')} / 10000.0 AS b, {_toa_sql('red')} / 10000.0 AS r,
                  {_toa_sql('nir')} / 10000.0 AS n FROM ({PIXELS_WITH_META_SQL}))
SELECT scene_id, px, py, fmask, blue_count,
       CAST(2.5 AS DOUBLE) * ((n - r) / NULLIF(n + CAST(6.0 AS DOUBLE) * r - CAST(7.5 AS DOUBLE) * b + 1.0, 0))
       AS evi FROM t
"""

CLOUD_MASKED_SQL = f"""
SELECT scene_id, px, py,
       CASE WHEN coalesce(fmask IN (2, 3), false) OR coalesce(blue_count = 0, false) THEN NULL ELSE evi END AS evi
FROM ({RAW_EVI_SQL})
"""

MASKED_EVI_SQL = f"""
SELECT scene_id, px, py,
       CASE WHEN NOT isnan(CAST(evi AS FLOAT)) AND CAST(evi AS FLOAT) > 0 AND CAST(evi AS FLOAT) <= 1
            THEN CAST(evi AS FLOAT) END AS evi
FROM ({CLOUD_MASKED_SQL})
"""


# ------------------------------------------------------------------ radiometry

def toa_reflectance(spark: SparkSession, root: str) -> DataFrame:
    """Reflectance x 10000 of every band of every pixel."""
    return R.toa_reflectance(*_load(spark, root))


TOA_REFLECTANCE_SQL = REFLECTANCE_SQL


def brightness_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Brightness temperature of Landsat thermal counts."""
    return R.brightness_temperature(*_load(spark, root))


BRIGHTNESS_TEMPERATURE_SQL = f"""
SELECT scene_id, px, py,
  CASE WHEN thermal IS NULL OR thermal = 0 OR rad_mult * thermal + rad_add <= 0 THEN NULL
       ELSE k2 / ln(k1 / (rad_mult * thermal + rad_add) + 1.0) - 273.15 END AS bt_celsius
FROM ({PIXELS_WITH_META_SQL}) WHERE source IN ('l7', 'l8')
"""


def saturation_mask(spark: SparkSession, root: str) -> DataFrame:
    """Saturated visible bands of Landsat pixels."""
    return R.saturation_mask(*_load(spark, root))


SATURATION_MASK_SQL = f"""
SELECT scene_id, px, py, blue >= qcal_max AS sat_blue, green >= qcal_max AS sat_green,
       red >= qcal_max AS sat_red, (blue >= qcal_max OR green >= qcal_max OR red >= qcal_max) AS saturated
FROM ({PIXELS_WITH_META_SQL}) WHERE source IN ('l7', 'l8')
"""


def pixel_angles(spark: SparkSession, root: str) -> DataFrame:
    """Sun and view angles of every pixel."""
    return R.pixel_angles(*_load(spark, root))


# ------------------------------------------------------------------------- EVI

def raw_evi(spark: SparkSession, root: str) -> DataFrame:
    """EVI before masking."""
    return V.raw_evi(*_load(spark, root))


RAW_EVI_ONLY_SQL = f"SELECT scene_id, px, py, evi FROM ({RAW_EVI_SQL})"


def apply_cloud_mask(spark: SparkSession, root: str) -> DataFrame:
    """EVI with cloud, shadow and fill blanked."""
    return V.apply_cloud_mask(*_load(spark, root))


APPLY_CLOUD_MASK_SQL = CLOUD_MASKED_SQL


def mask_range(spark: SparkSession, root: str) -> DataFrame:
    """Cloud-masked EVI kept only in (0, 1]."""
    return V.mask_range(V.apply_cloud_mask(*_load(spark, root)))


MASK_RANGE_SQL = MASKED_EVI_SQL


def masked_evi(spark: SparkSession, root: str) -> DataFrame:
    """The final masked EVI rows of every scene, written as a table with a folder per scene."""
    masked = V.masked_evi(*_load(spark, root))
    store = job_store(spark, "masked-evi", root)
    V.write_masked_evi(masked, store)
    return spark.read.schema(masked.schema).parquet(store).select(*masked.columns)


def raster_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-granule statistics of valid EVI."""
    return V.raster_stats(V.masked_evi(*_load(spark, root)))


RASTER_STATS_SQL = f"""
SELECT scene_id, count(evi) AS valid_pixels, min(CAST(evi AS DOUBLE)) AS min_evi,
       max(CAST(evi AS DOUBLE)) AS max_evi, avg(CAST(evi AS DOUBLE)) AS mean_evi,
       stddev_pop(CAST(evi AS DOUBLE)) AS std_evi
FROM ({MASKED_EVI_SQL}) GROUP BY scene_id
"""


def approx_evi_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per-scene approximate EVI quantiles."""
    return V.approx_quantiles(V.masked_evi(*_load(spark, root)))


def scene_cloud_fraction(spark: SparkSession, root: str) -> DataFrame:
    """Per-scene pixel counts per cloud class and the cloud fraction."""
    return V.scene_cloud_fraction(read_table(spark, root, "pixels"))


SCENE_CLOUD_FRACTION_SQL = """
WITH p AS (SELECT DISTINCT scene_id, px, py, fmask FROM pixels),
c AS (SELECT scene_id, count(*) FILTER (fmask = 0) AS fill_px, count(*) FILTER (fmask = 1) AS clear_px,
        count(*) FILTER (fmask = 2) AS cloud_px, count(*) FILTER (fmask = 3) AS shadow_px,
        count(*) FILTER (fmask = 4) AS snow_px, count(*) FILTER (fmask = 5) AS water_px,
        count(*) FILTER (fmask IS NULL OR fmask < 0 OR fmask > 5) AS unknown_px
      FROM p GROUP BY scene_id)
SELECT *, CASE WHEN clear_px + cloud_px + shadow_px + snow_px + water_px > 0 THEN
  CAST(cloud_px + shadow_px AS DOUBLE) / (clear_px + cloud_px + shadow_px + snow_px + water_px) END AS cloud_fraction
FROM c
"""


def granule_names(spark: SparkSession, root: str) -> DataFrame:
    """Published granule file name of each scene folder."""
    return V.granule_names(read_table(spark, root, "scene_meta"))


GRANULE_NAMES_SQL = """
SELECT DISTINCT scene_id, source,
  CASE source WHEN 'l7' THEN scene_id || '_EVI.tif'
    WHEN 'l8' THEN 'l8' || split_part(scene_id, '_', 3) || split_part(scene_id, '_', 4) || 'T000000_EVI.tif'
    WHEN 'sentinel' THEN 's2' || split_part(scene_id, '_', 6) || substr(split_part(scene_id, '_', 3), 1, 8)
                         || 'T000000_EVI.tif' END AS granule_name
FROM scene_meta
"""


def mosaic_latest_valid(spark: SparkSession, root: str) -> DataFrame:
    """Latest-valid-pixel EVI mosaic per grid cell."""
    pixels, meta = _load(spark, root)
    return V.mosaic_latest_valid(V.masked_evi(pixels, meta), meta, MOSAIC_START, MOSAIC_END)


MOSAIC_LATEST_VALID_SQL = f"""
WITH m AS (SELECT scene_id, acquired_at,
             CASE WHEN source = 'sentinel' THEN regexp_replace(split_part(scene_id, '_', 6), '^T', '')
                  ELSE split_part(scene_id, '_', 3) END AS grid_key
           FROM scene_meta
           WHERE CAST(acquired_at AS DATE) >= DATE '{MOSAIC_START}' AND CAST(acquired_at AS DATE) < DATE '{MOSAIC_END}'),
v AS (SELECT m.grid_key, e.px, e.py, e.evi, e.scene_id,
        row_number() OVER (PARTITION BY m.grid_key, e.px, e.py ORDER BY m.acquired_at DESC, e.scene_id) AS rk
      FROM ({MASKED_EVI_SQL}) e JOIN m USING (scene_id) WHERE e.evi IS NOT NULL)
SELECT grid_key, px, py, evi, scene_id FROM v WHERE rk = 1
"""


# -------------------------------------------------------------- cloud screening

SCREENING_SQL = f"""
WITH t AS (SELECT scene_id, px, py, source, {_toa_sql('blue')} / 10000.0 AS b, {_toa_sql('green')} / 10000.0 AS g,
             {_toa_sql('red')} / 10000.0 AS r, {_toa_sql('nir')} / 10000.0 AS n,
             {_toa_sql('swir1')} / 10000.0 AS s1, {_toa_sql('swir2')} / 10000.0 AS s2,
             CASE WHEN source IN ('l7', 'l8') AND thermal <> 0 AND rad_mult * thermal + rad_add > 0
                  THEN k2 / ln(k1 / (rad_mult * thermal + rad_add) + 1.0) - 273.15 END AS t
           FROM ({PIXELS_WITH_META_SQL})),
i AS (SELECT *, (n - r) / NULLIF(n + r, 0) AS ndvi, (g - s1) / NULLIF(g + s1, 0) AS ndsi,
             (abs(b - (b + g + r) / 3.0) + abs(g - (b + g + r) / 3.0) + abs(r - (b + g + r) / 3.0))
               / NULLIF((b + g + r) / 3.0, 0) AS white,
             n / NULLIF(s1, 0) AS ns FROM t)
SELECT *,
  CASE WHEN s2 IS NULL OR ndsi IS NULL OR ndvi IS NULL OR white IS NULL OR b IS NULL OR r IS NULL OR ns IS NULL
            OR (source IN ('l7', 'l8') AND t IS NULL) THEN NULL
       ELSE s2 > 0.03 AND (source NOT IN ('l7', 'l8') OR t < 27) AND ndsi < 0.8 AND ndvi < 0.8 AND white < 0.7
            AND b - 0.5 * r - 0.08 > 0 AND ns > 0.75 END AS potential_cloud,
  CASE WHEN ndvi IS NULL OR n IS NULL THEN NULL
       ELSE (ndvi < 0.01 AND n < 0.11) OR (ndvi < 0.1 AND n < 0.05) END AS water,
  CASE WHEN ndsi IS NULL OR n IS NULL OR g IS NULL OR (source IN ('l7', 'l8') AND t IS NULL) THEN NULL
       ELSE ndsi > 0.15 AND n > 0.11 AND g > 0.1 AND (source NOT IN ('l7', 'l8') OR t < 3.8) END AS snow
FROM i
"""


def potential_cloud_pixels(spark: SparkSession, root: str) -> DataFrame:
    """First-pass potential cloud flag of every pixel."""
    return CL.potential_cloud_pixels(*_load(spark, root))


POTENTIAL_CLOUD_PIXELS_SQL = f"SELECT scene_id, px, py, potential_cloud FROM ({SCREENING_SQL})"


def water_snow_test(spark: SparkSession, root: str) -> DataFrame:
    """Water and snow flags of every pixel."""
    return CL.water_snow_test(*_load(spark, root))


WATER_SNOW_TEST_SQL = f"SELECT scene_id, px, py, water, snow FROM ({SCREENING_SQL})"


def cloud_temperature_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Per Landsat scene, clear-land temperature percentiles."""
    return CL.temperature_thresholds(*_load(spark, root))


CLOUD_TEMPERATURE_THRESHOLDS_SQL = f"""
WITH s AS (SELECT DISTINCT p.scene_id FROM pixels p JOIN scene_meta m USING (scene_id)
           WHERE m.source IN ('l7', 'l8')),
c AS (SELECT scene_id, count(*) AS clear_land, quantile_cont(t, 0.175) AS t_low, quantile_cont(t, 0.825) AS t_high
      FROM ({SCREENING_SQL}) WHERE potential_cloud = false AND water = false AND t IS NOT NULL
      GROUP BY scene_id)
SELECT s.scene_id, coalesce(c.clear_land, 0) AS clear_land, c.t_low, c.t_high FROM s LEFT JOIN c USING (scene_id)
"""


def majority_filter_3x3(spark: SparkSession, root: str) -> DataFrame:
    """3 x 3 majority smoothing of the delivered cloud class."""
    return CL.majority_filter_3x3(read_table(spark, root, "pixels"))


MAJORITY_FILTER_3X3_SQL = """
WITH p AS (SELECT DISTINCT scene_id, px, py, fmask FROM pixels),
c AS (SELECT scene_id, px, py FROM p WHERE fmask = 2),
v AS (SELECT p.scene_id, p.px, p.py, count(c.px) AS n FROM p LEFT JOIN c
        ON c.scene_id = p.scene_id AND abs(c.px - p.px) <= 1 AND abs(c.py - p.py) <= 1
      GROUP BY p.scene_id, p.px, p.py)
SELECT scene_id, px, py, n >= 5 AS cloud_filtered FROM v
"""


def cloud_objects(spark: SparkSession, root: str) -> DataFrame:
    """Connected cloud objects of the delivered cloud class."""
    return CL.cloud_objects(read_table(spark, root, "pixels"))


def shadow_matching(spark: SparkSession, root: str) -> DataFrame:
    """Shadow pixels matched to delivered cloud objects."""
    return CL.delivered_shadow_matching(*_load(spark, root))


def cloud_mask_landsat(spark: SparkSession, root: str) -> DataFrame:
    """Cloud classes of Landsat pixels computed from the bands."""
    return CL.cloud_mask(*_load(spark, root), "landsat")


def cloud_mask_sentinel(spark: SparkSession, root: str) -> DataFrame:
    """Cloud classes of Sentinel-2 pixels computed from the bands."""
    return CL.cloud_mask(*_load(spark, root), "sentinel")


def learned_cloud_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Random-forest cloud predictions for held-out scenes."""
    return CL.learned_cloud_classifier(*_load(spark, root))


# --------------------------------------------------------------------- layout

def tile_blocks(spark: SparkSession, root: str) -> DataFrame:
    """512 x 512 blocks of the masked EVI rasters."""
    pixels, meta = _load(spark, root)
    return RA.tile_blocks(V.masked_evi(pixels, meta), meta)


def overviews(spark: SparkSession, root: str) -> DataFrame:
    """Five nearest-neighbour overview levels of the masked EVI rasters."""
    pixels, meta = _load(spark, root)
    return RA.overviews(V.masked_evi(pixels, meta), meta)


OVERVIEWS_SQL = f"""
WITH e AS ({MASKED_EVI_SQL}),
lv AS (SELECT unnest([2, 4, 8, 16, 32]) AS f),
g AS (SELECT m.scene_id, lv.f, ox.range AS ox, oy.range AS oy
      FROM scene_meta m, lv, range(CAST(ceil(m.width / lv.f) AS BIGINT)) ox, range(CAST(ceil(m.height / lv.f) AS BIGINT)) oy)
SELECT g.scene_id, CAST(g.f AS INTEGER) AS level, CAST(g.ox AS INTEGER) AS ox, CAST(g.oy AS INTEGER) AS oy, e.evi
FROM g LEFT JOIN e ON e.scene_id = g.scene_id AND e.px = g.ox * g.f AND e.py = g.oy * g.f
"""
