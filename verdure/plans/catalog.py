"""Catalog jobs: index filters, region and field selection, ledger import, ingest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from verdure.operators import catalog as C
from verdure.plans.sql import day_sql, file_name_sql, grid_sql
from verdure.session import job_store
from verdure.sources import scene_index as SI
from verdure.sources.tables import read_table

START_DAY = dt.date(2016, 3, 1)
END_DAY = dt.date(2019, 10, 1)
CONTINENTS = ["SA"]


def read_indexes(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {src: read_table(spark, root, SI.INDEX_TABLE[src]) for src in ("l7", "l8", "sentinel")}


def l7_spacecraft_filter(spark: SparkSession, root: str) -> DataFrame:
    """Landsat-7 rows of the mixed Landsat index (unknown spacecraft kept)."""
    return C.only_spacecraft(SI.conform(read_table(spark, root, "l7_index"), "l7"))


L7_SPACECRAFT_FILTER_SQL = """
SELECT * FROM l7_index WHERE spacecraft_id = 'LANDSAT_7' OR spacecraft_id IS NULL
"""


def scenes_in_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Index rows of all sources filed in the job's date range."""
    return C.scenes_in_date_range(read_indexes(spark, root), START_DAY, END_DAY)


SCENES_IN_DATE_RANGE_SQL = f"""
SELECT * FROM (
  SELECT 'l7' AS source, base_url AS url, CAST(sensing_time AS DATE) AS scene_day FROM l7_index
  UNION ALL SELECT 'l8', download_url, {day_sql('acquisitiondate')} FROM l8_index
  UNION ALL SELECT 'sentinel', base_url, {day_sql('generation_time')} FROM s2_index
) WHERE scene_day >= DATE '{START_DAY}' AND scene_day < DATE '{END_DAY}'
"""


def cloud_cover_filter(spark: SparkSession, root: str) -> DataFrame:
    """Landsat-8 rows at or under the default cloud limit."""
    l8 = SI.conform(read_table(spark, root, "l8_index"), "l8")
    return C.max_cloud_cover(l8, C.DEFAULT_CLOUD_LIMIT).select("productid", "download_url", "cloud_cover")


CLOUD_COVER_FILTER_SQL = """
SELECT productid, download_url, cloud_cover FROM l8_index WHERE cloud_cover <= 60.0
"""


def select_regions(spark: SparkSession, root: str) -> DataFrame:
    """Countries of the job's continents."""
    return C.select_regions(read_table(spark, root, "countries"), continents=CONTINENTS)


SELECT_REGIONS_SQL = """
SELECT l0_iso_code, continent, country_name, geom_wkt FROM countries WHERE continent IN ('SA')
"""


def live_fields(spark: SparkSession, root: str) -> DataFrame:
    """Live site and production fields."""
    return C.live_fields(read_table(spark, root, "fields")).select("field_id", "layer", "geom_wkt")


LIVE_FIELDS_SQL = """
SELECT field_id, layer, geom_wkt FROM fields WHERE layer IN ('site', 'production') AND deleted = 'F'
"""


def unprocessed_scenes(spark: SparkSession, root: str) -> DataFrame:
    """Landsat-8 urls whose scene is not in the legacy ledger since the default day."""
    l8 = SI.conform(read_table(spark, root, "l8_index"), "l8")
    return C.unprocessed_l8(l8, read_table(spark, root, "granule_ledger"), C.DEFAULT_SINCE)


UNPROCESSED_SCENES_SQL = f"""
WITH s AS (
  SELECT DISTINCT download_url,
         'l8' || {grid_sql()} || strftime({day_sql('acquisitiondate')}, '%Y%m%d') AS scene_id
  FROM l8_index),
done AS (
  SELECT DISTINCT substr({file_name_sql('location')}, 1, 16) AS scene_id FROM granule_ledger
  WHERE location IS NOT NULL AND capture_date >= DATE '{C.DEFAULT_SINCE}')
SELECT download_url, scene_id FROM s
WHERE NOT EXISTS (SELECT 1 FROM done WHERE done.scene_id = s.scene_id)
"""


def ledger_scene_ids(spark: SparkSession, root: str) -> DataFrame:
    """The legacy ledger with the source and scene id of each granule."""
    return C.ledger_scene_ids(read_table(spark, root, "granule_ledger"))


LEDGER_SCENE_IDS_SQL = f"""
WITH r AS (SELECT DISTINCT location, capture_date FROM granule_ledger WHERE location IS NOT NULL),
n AS (SELECT *, {file_name_sql('location')} AS file_name FROM r),
f AS (SELECT *, split_part(file_name, '_', 3) AS f2, split_part(file_name, '_', 4) AS f3 FROM n)
SELECT location, capture_date, file_name,
  CASE WHEN starts_with(file_name, 'l8') THEN 'l8'
       WHEN starts_with(file_name, 's2T') THEN 'sentinel'
       WHEN regexp_full_match(f2, '[0-9]{{6}}') AND regexp_full_match(f3, '[0-9]{{8}}') THEN 'l7' END AS source,
  CASE WHEN starts_with(file_name, 'l8') THEN substr(file_name, 1, 16)
       WHEN starts_with(file_name, 's2T') THEN 's2' || substr(file_name, 4, 5) || substr(file_name, 9, 8)
       WHEN regexp_full_match(f2, '[0-9]{{6}}') AND regexp_full_match(f3, '[0-9]{{8}}') THEN 'l7' || f2 || f3 END
    AS scene_id
FROM f
"""

# Normalised usable index rows in DuckDB, repeats kept.
USABLE_SCENES_SQL = f"""
SELECT * FROM (
  SELECT 'l7' AS source, base_url AS url,
         'l7' || {grid_sql()} || strftime(CAST(sensing_time AS DATE), '%Y%m%d') AS scene_id,
         {grid_sql()} AS grid_key, CAST(sensing_time AS DATE) AS scene_day,
         CAST(cloud_cover AS DOUBLE) AS cloud_cover, spacecraft_id AS spacecraft FROM l7_index
  UNION ALL
  SELECT 'l8', download_url, 'l8' || {grid_sql()} || strftime({day_sql('acquisitiondate')}, '%Y%m%d'),
         {grid_sql()}, {day_sql('acquisitiondate')}, cloud_cover, 'LANDSAT_8' FROM l8_index
  UNION ALL
  SELECT 'sentinel', base_url, 's2' || mgrs_tile || strftime({day_sql('generation_time')}, '%Y%m%d'),
         mgrs_tile, {day_sql('generation_time')}, cloud_cover, CAST(NULL AS VARCHAR) FROM s2_index
) WHERE url IS NOT NULL AND scene_day IS NOT NULL
"""


def distinct_scene_urls(spark: SparkSession, root: str) -> DataFrame:
    """Distinct scene urls with index row and product counts."""
    return C.distinct_scene_urls(read_indexes(spark, root))


DISTINCT_SCENE_URLS_SQL = f"""
WITH u AS ({USABLE_SCENES_SQL}),
p AS (SELECT source, url, any_value(scene_id) AS scene_id, count(*) AS index_rows FROM u GROUP BY source, url)
SELECT source, url, scene_id, index_rows,
       count(*) OVER (PARTITION BY source, scene_id) AS products_in_scene
FROM p
"""


def ingest_scene_indexes(spark: SparkSession, root: str) -> DataFrame:
    """The normalised scenes table over all three indexes, written by source; unusable rows go to quarantine."""
    scenes, quarantine = SI.ingest(read_indexes(spark, root))
    store = job_store(spark, "scene-index", root)
    SI.write_scenes(scenes, quarantine, store)
    return spark.read.schema(scenes.schema).parquet(f"{store}/scenes").select(*scenes.columns)


INGEST_SCENE_INDEXES_SQL = f"SELECT DISTINCT * FROM ({USABLE_SCENES_SQL})"
