"""Define jobs: which unprocessed scenes cover the live fields of chosen regions.

One lazy plan per source: the area of interest and its grid cells are small
(bounded by the fixed WRS / MGRS grids) and broadcast after a size check; the
scene index is scanned once and never shuffled before the final distinct.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.functions import keys as K
from verdure.operators import catalog as C
from verdure.operators import repair as RP
from verdure.operators import spatial as SP
from verdure.plans.catalog import END_DAY, START_DAY
from verdure.session import broadcast_if_small, cut_lineage, job_store
from verdure.sources import scene_index as SI
from verdure.sources.manifests import manifest_path
from verdure.sources.tables import read_table

ALL_CONTINENTS = ["AF", "AN", "AS", "EU", "NA", "OC", "SA"]
AOI_CONTINENTS = ["SA", "AF", "EU"]


def aoi_cells(fields: DataFrame, countries: DataFrame, grid: DataFrame, grid_keys: list[str],
              continents=None, iso_codes=None, points: bool = False) -> DataFrame:
    aoi = SP.build_aoi(fields, countries, continents, iso_codes)
    cells = SP.grid_for_aoi(aoi, grid, grid_keys)
    if points:
        cells = cells.unionByName(SP.grid_for_points(fields, grid)).distinct()
    # At most one row per grid cell: materialise once, so the size check and the join reuse it.
    return cut_lineage(cells)


def define_image_set(source: str, index: DataFrame, fields: DataFrame, countries: DataFrame, grid: DataFrame,
                     ledger: DataFrame, start_day: dt.date, end_day: dt.date, continents=None, iso_codes=None,
                     cloud_limit: float | None = None, since: dt.date = C.DEFAULT_SINCE) -> DataFrame:
    """Distinct download urls of unprocessed scenes over the area of interest.

    l8 applies ``cloud_limit`` (default 60) and adds the extra field points
    when the continents are exactly ['SA']; l7 and sentinel apply a cloud
    limit only when one is given.
    """
    K.check_source(source)
    C.region_predicate(continents, iso_codes)
    idx = SI.conform(index, source)
    if source == "sentinel":
        cells = aoi_cells(fields, countries, grid, ["tile_name"], continents, iso_codes)
        rows = idx.join(broadcast_if_small(cells.select(F.col("tile_name").alias("mgrs_tile"))), "mgrs_tile",
                        "left_semi")
        rows = rows.withColumn("scene_day", K.day_of_text("generation_time"))
        rows = C.in_date_range(rows, "scene_day", start_day, end_day)
        rows = C.max_cloud_cover(rows, cloud_limit)
        granule = F.lower(F.concat(F.lit("s2"), F.split_part("productid", F.lit("_"), F.lit(6)),
                                   F.substring(F.split_part("productid", F.lit("_"), F.lit(3)), 1, 8),
                                   F.lit("T000000_EVI.tif")))
        done = C.processed_file_names(ledger, since)
        rows = rows.withColumn("granule_lc", granule).join(done, "granule_lc", "left_anti")
        return rows.select(F.col("base_url").alias("download_url")).distinct()
    points = source == "l8" and continents is not None and list(continents) == ["SA"]
    cells = aoi_cells(fields, countries, grid, ["path", "row"], continents, iso_codes, points)
    rows = idx.join(broadcast_if_small(cells), ["path", "row"], "left_semi")
    if source == "l8":
        rows = C.l8_scene_ids(rows)
        rows = C.in_date_range(rows, "scene_day", start_day, end_day)
        rows = C.max_cloud_cover(rows, C.DEFAULT_CLOUD_LIMIT if cloud_limit is None else cloud_limit)
        rows = rows.join(C.processed_ids(ledger, since), "scene_id", "left_anti")
        return rows.select("download_url").distinct()
    rows = C.only_spacecraft(rows).withColumn("scene_day", F.to_date("sensing_time"))
    rows = C.in_date_range(rows, "scene_day", start_day, end_day)
    rows = C.max_cloud_cover(rows, cloud_limit)
    granule = F.lower(F.concat(K.last_segment("base_url"), F.lit("_EVI.tif")))
    rows = rows.withColumn("granule_lc", granule).join(C.processed_file_names(ledger, since), "granule_lc",
                                                       "left_anti")
    return rows.select(F.col("base_url").alias("download_url")).distinct()


def write_manifest(urls: DataFrame, out_root: str, source: str, run_day: dt.date) -> str:
    """Write a headerless one-column manifest for (source, UTC run day), replacing only that run."""
    K.check_source(source)
    path = manifest_path(out_root, source, run_day)
    urls.select("download_url").write.mode("overwrite").option("header", False).csv(path)
    return path


def utc_run_day() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


# --------------------------------------------------------------------- jobs

def _tables(spark: SparkSession, root: str, *names):
    return [read_table(spark, root, n) for n in names]


def _with_manifest(urls: DataFrame, root: str, source: str) -> DataFrame:
    """Write today's manifest of ``source`` and return its urls."""
    urls = cut_lineage(urls)
    write_manifest(urls, job_store(urls.sparkSession, "manifests", root), source, utc_run_day())
    return urls


def fields_in_regions(spark: SparkSession, root: str) -> DataFrame:
    """Every live field paired with each country it intersects."""
    fields, countries = _tables(spark, root, "fields", "countries")
    return SP.fields_in_regions(fields, countries)


def build_aoi(spark: SparkSession, root: str) -> DataFrame:
    """Area of interest over the job's continents."""
    fields, countries = _tables(spark, root, "fields", "countries")
    return SP.build_aoi(fields, countries, continents=AOI_CONTINENTS)


def repair_geometries(spark: SparkSession, root: str) -> DataFrame:
    """Valid multipolygons for every area-of-interest shape."""
    fields, countries = _tables(spark, root, "fields", "countries")
    return RP.repair_geometries(SP.build_aoi(fields, countries, continents=ALL_CONTINENTS))


def grid_for_aoi_wrs(spark: SparkSession, root: str) -> DataFrame:
    """WRS cells over the area of interest."""
    fields, countries, wrs = _tables(spark, root, "fields", "countries", "wrs_cells")
    return SP.grid_for_aoi(SP.build_aoi(fields, countries, continents=AOI_CONTINENTS), wrs, ["path", "row"])


def grid_for_aoi_mgrs(spark: SparkSession, root: str) -> DataFrame:
    """MGRS tiles over the area of interest."""
    fields, countries, mgrs = _tables(spark, root, "fields", "countries", "mgrs_tiles")
    return SP.grid_for_aoi(SP.build_aoi(fields, countries, continents=AOI_CONTINENTS), mgrs, ["tile_name"])


def grid_for_points(spark: SparkSession, root: str) -> DataFrame:
    """WRS cells holding an extra field point."""
    fields, wrs = _tables(spark, root, "fields", "wrs_cells")
    return SP.grid_for_points(fields, wrs)


def define_l8_image_set(spark: SparkSession, root: str) -> DataFrame:
    """Landsat-8 manifest for South America (points included) over the job's date range."""
    idx, fields, countries, wrs, ledger = _tables(spark, root, "l8_index", "fields", "countries", "wrs_cells",
                                                  "granule_ledger")
    urls = define_image_set("l8", idx, fields, countries, wrs, ledger, START_DAY, END_DAY, continents=["SA"])
    return _with_manifest(urls, root, "l8")


def define_l7_image_set(spark: SparkSession, root: str) -> DataFrame:
    """Landsat-7 manifest over all continents and the job's date range."""
    idx, fields, countries, wrs, ledger = _tables(spark, root, "l7_index", "fields", "countries", "wrs_cells",
                                                  "granule_ledger")
    urls = define_image_set("l7", idx, fields, countries, wrs, ledger, START_DAY, END_DAY, continents=ALL_CONTINENTS)
    return _with_manifest(urls, root, "l7")


def define_sentinel_image_set(spark: SparkSession, root: str) -> DataFrame:
    """Sentinel-2 manifest over all continents and the job's date range."""
    idx, fields, countries, mgrs, ledger = _tables(spark, root, "s2_index", "fields", "countries", "mgrs_tiles",
                                                   "granule_ledger")
    urls = define_image_set("sentinel", idx, fields, countries, mgrs, ledger, START_DAY, END_DAY,
                            continents=ALL_CONTINENTS)
    return _with_manifest(urls, root, "sentinel")


def scenes_per_field(spark: SparkSession, root: str) -> DataFrame:
    """Landsat-8 scenes covering each live field in the job's date range."""
    fields, wrs, l8 = _tables(spark, root, "fields", "wrs_cells", "l8_index")
    cells = SP.field_cells(fields, wrs)
    rows = C.l8_scene_ids(SI.conform(l8, "l8"))
    rows = C.in_date_range(rows, "scene_day", START_DAY, END_DAY).select(
        "download_url", "path", "row", "cloud_cover").distinct()
    return cells.join(rows, ["path", "row"]).select("field_id", "download_url", "path", "row",
                                                    "cloud_cover").distinct()
