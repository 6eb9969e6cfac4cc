"""Processing stage: from scene rasters to published, archived EVI granules.

Per source the stage runs radiometry (angles, saturation, reflectance), a
computed cloud mask, the masked EVI, reprojection to the global
longitude/latitude grid, 512 x 512 tiling, overviews and statistics, then
publishes granules into the month folder and the ledger and copies them to the
archive.  A scene that can't be processed is recorded with a reason while the others continue.  Intermediate tables are written to the shared store so that a
lost executor only recomputes from the last written step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.functions import keys as K
from verdure.operators import catalog as C
from verdure.operators import clouds as CL
from verdure.operators import publish as PB
from verdure.operators import radiometry as R
from verdure.operators import raster as RA
from verdure.operators import transfer as TR
from verdure.operators import validation as VAL
from verdure.operators import vegetation as V
from verdure.operators import warp as W
from verdure.session import broadcast_if_small, cut_lineage, job_store, scratch_path
from verdure.sources import geotiff as GT
from verdure.sources.tables import read_table

RUN_DAY = dt.date(2020, 1, 15)
SENTINEL_RESOLUTION = 20.0
MIRROR_BUCKET = {"l7": "orbit-l7-mirror", "l8": "orbit-l8-mirror", "sentinel": "orbit-s2-mirror"}


def evi_with_classes(pixels: DataFrame, meta: DataFrame, classes: DataFrame) -> DataFrame:
    """Masked EVI using computed cloud classes (cloud 2 and shadow 3 blanked), then the range mask."""
    raw = V.raw_evi(pixels, meta, keep=("blue",))
    j = raw.join(classes.select("scene_id", "px", "py", F.col("cloud_class").alias("fmask")),
                 ["scene_id", "px", "py"], "left")
    masked = j.select("scene_id", "px", "py", V.cloud_masked("evi", "fmask", "blue").alias("evi"))
    return V.mask_range(masked)


def to_working_grid(pixels: DataFrame, meta: DataFrame, resolution: float) -> tuple[DataFrame, DataFrame]:
    """Nearest-neighbour resampling of every scene to ``resolution`` metres (identity when already there)."""
    res = broadcast_if_small(meta.select("scene_id", F.abs("dx").alias("res")))
    cols = pixels.columns
    moved = RA.resample_nearest(pixels.join(res, "scene_id"), F.col("res"), resolution).select(*cols)
    scale = F.lit(resolution) / F.abs("dx")
    new_meta = meta.withColumn("width", F.ceil(F.col("width") / scale).cast("int")).withColumn(
        "height", F.ceil(F.col("height") / scale).cast("int")).withColumn(
        "dx", F.signum("dx") * resolution).withColumn("dy", F.signum("dy") * resolution)
    return moved, new_meta


def scene_faults(pixels: DataFrame, meta: DataFrame) -> DataFrame:
    """Scenes that can't be processed, each with the first reason that holds: (scene_id, error)."""
    lacks = lambda *names: F.greatest(*[F.col(n).isNull().cast("int") for n in names], F.lit(0)) == 1
    known = W.utm_scenes(meta).select(F.col("scene_id").alias("known")).distinct()
    seen = pixels.select(F.col("scene_id").alias("seen")).distinct()
    reason = (F.when(F.col("known").isNull(), "no UTM zone of WGS84")
              .when(lacks("x0", "y0", "dx", "dy", "width", "height") | (F.col("dx") * F.col("dy") == 0), "no raster grid")
              .when(lacks("refl_mult", "refl_add", "sun_elevation", "sun_azimuth") | (F.col("sun_elevation") <= 0), "no reflectance calibration")
              .when((F.col("source") != "sentinel") & lacks("rad_mult", "rad_add", "k1", "k2"), "no thermal calibration")
              .when(F.col("seen").isNull(), "scene has no pixel rows"))
    checked = meta.join(known, F.col("scene_id") == F.col("known"), "left").join(seen, F.col("scene_id") == F.col("seen"), "left")
    return checked.select("scene_id", reason.alias("error")).where("error IS NOT NULL")


def process_evi(pixels: DataFrame, meta: DataFrame, objects: DataFrame, source: str, run_day: dt.date,
                store: str, publish_root: str, archive_root: str) -> DataFrame:
    """Run the processing stage for one source; returns one summary row per scene.

    Published files are copied to ``archive_root``, where a rerun copies only what is missing or changed.
    Scenes that fail keep a row with their ``error`` and are listed in the table ``errors`` under ``store``.
    """
    K.check_source(source)
    every = meta.filter(F.col("source") == source)
    faults = cut_lineage(scene_faults(pixels, every))
    m = every.join(faults, "scene_id", "left_anti").select(*meta.columns)
    px = R.distinct_pixels(pixels.join(m.select("scene_id"), "scene_id", "left_semi"))
    if source == "sentinel":
        px, m = to_working_grid(px, m, SENTINEL_RESOLUTION)
    px = cut_lineage(px)
    kind = "sentinel" if source == "sentinel" else "landsat"
    classes = cut_lineage(CL.cloud_mask(px, m, kind))
    masked = cut_lineage(evi_with_classes(px, m, classes))
    fraction = classes.groupBy("scene_id").agg(
        F.count_if(F.col("cloud_class").isin(2, 3)).alias("cloud_shadow_px"),
        F.count_if(F.col("cloud_class") != 0).alias("usable_px"))
    extras = []
    if source != "sentinel":
        sat = R.saturation_mask(px, m).groupBy("scene_id").agg(F.count_if("saturated").alias("saturated_px"))
        extras.append(sat)
    angles = R.pixel_angles(px, m).groupBy("scene_id").agg(F.max("view_zenith").alias("max_view_zenith"))
    W.write_warped(W.warp_to_wgs84(masked, m), f"{store}/warped")
    # Everything that is published comes from the reprojected raster.
    warped = masked.sparkSession.read.parquet(f"{store}/warped").withColumn(
        "scene_id", F.col("scene_id").cast("string"))
    raster, placed = W.as_raster(warped, m)
    stats = V.raster_stats(raster)
    warped_n = raster.groupBy("scene_id").agg(F.count_if(F.col("evi").isNotNull()).alias("warped_valid_px"))
    blocks = RA.tile_blocks(raster, placed)
    blocks.write.mode("overwrite").partitionBy("scene_id").parquet(f"{store}/blocks")
    blocks = masked.sparkSession.read.schema(blocks.schema).parquet(f"{store}/blocks")
    # The files are in place before the ledger names them.
    paths = PB.granule_summary(raster, m, run_day, publish_root).select("scene_id", F.col("location").alias("path"))
    GT.write_geotiffs(blocks, placed, paths).write.mode("overwrite").parquet(f"{store}/files")
    block_n = blocks.groupBy("scene_id").agg(F.count(F.lit(1)).alias("blocks"))
    ov = RA.overviews(raster, placed)
    ov.write.mode("overwrite").partitionBy("level").parquet(f"{store}/overviews")
    summary, errors = PB.publish_granules(raster, m, run_day, publish_root, f"{store}/publish")
    errors = cut_lineage(errors.unionByName(faults))
    errors.write.mode("overwrite").parquet(f"{store}/errors")
    copied = TR.sync_archive(masked.sparkSession, publish_root, archive_root, suffixes=())
    copied.write.mode("overwrite").parquet(f"{store}/archive_status")
    folders = objects.filter(F.col("bucket") == MIRROR_BUCKET[source])
    bands = VAL.classify_bands(folders).select(
        F.regexp_extract("key", r"([^/]+)/[^/]+$", 1).alias("scene_id"), "band").distinct().groupBy(
        "scene_id").agg(F.count(F.lit(1)).alias("band_files_listed"))
    out = (summary.join(stats.select("scene_id", "mean_evi", "std_evi"), "scene_id", "left")
           .join(fraction, "scene_id", "left").join(angles, "scene_id", "left")
           .join(warped_n, "scene_id", "left").join(block_n, "scene_id", "left")
           .join(bands, "scene_id", "left"))
    for e in extras:
        out = out.join(e, "scene_id", "left")
    out = every.select("scene_id").join(out, "scene_id", "left").join(errors, "scene_id", "left")
    return out.withColumn("cloud_fraction", F.when(F.col("usable_px") > 0,
                                                   F.col("cloud_shadow_px") / F.col("usable_px")))


def _process_job(spark: SparkSession, root: str, source: str) -> DataFrame:
    pixels, meta, objects = (read_table(spark, root, n) for n in ("pixels", "scene_meta", "bucket_objects"))
    store = scratch_path(spark, f"process-{source}")
    return process_evi(pixels, meta, objects, source, RUN_DAY, store, f"{store}/evi", f"{store}/archive")


def process_l8_evi(spark: SparkSession, root: str) -> DataFrame:
    """The whole Landsat-8 processing stage."""
    return _process_job(spark, root, "l8")


def process_l7_evi(spark: SparkSession, root: str) -> DataFrame:
    """The whole Landsat-7 processing stage."""
    return _process_job(spark, root, "l7")


def process_sentinel_evi(spark: SparkSession, root: str) -> DataFrame:
    """The whole Sentinel-2 processing stage at 20 m."""
    return _process_job(spark, root, "sentinel")


def warp_to_wgs84(spark: SparkSession, root: str) -> DataFrame:
    """Masked EVI of every scene on the global longitude/latitude grid."""
    pixels, meta = read_table(spark, root, "pixels"), read_table(spark, root, "scene_meta")
    return W.warp_to_wgs84(V.masked_evi(pixels, meta), meta)


GRID_STEP_DEG = 0.00025


def geoprocess(masked: DataFrame, meta: DataFrame, store: str) -> DataFrame:
    """Write the raster of every scene that is published, and return where each lies and what it holds.

    ``store`` gets ``tiles`` (512 x 512 blocks, -9999 for no data), ``overviews``, ``statistics`` and ``errors``,
    the scenes without any cell on the longitude/latitude grid.
    """
    spark = masked.sparkSession
    # Both the raster and the list of scenes come from these pixels.
    masked = cut_lineage(masked)
    utm = W.utm_scenes(meta)
    warped = cut_lineage(W.warp_to_wgs84(masked, utm, GRID_STEP_DEG))
    raster, placed = W.as_raster(warped, utm, GRID_STEP_DEG)
    tiles = RA.tile_blocks(raster, placed).withColumn(
        "cells", F.transform("cells", lambda v: F.coalesce(v, F.lit(GT.NODATA).cast("float"))))
    tiles.write.mode("overwrite").partitionBy("scene_id").parquet(f"{store}/tiles")
    RA.overviews(raster, placed).write.mode("overwrite").partitionBy("level").parquet(f"{store}/overviews")
    side = lambda name: F.ceil(F.col(name) / RA.TILE)
    box = placed.select("scene_id", F.col("x0").alias("west"), F.col("y0").alias("north"), "width", "height",
                        (side("width") * side("height")).alias("tiles"))
    stats = V.raster_stats(raster).withColumnRenamed("valid_pixels", "valid_cells")
    out = masked.select("scene_id").distinct().join(box.join(stats, "scene_id"), "scene_id", "left").na.fill(
        0, ["width", "height", "valid_cells", "tiles"])
    out.select("scene_id", "west", "north", "width", "height", "valid_cells", "min_evi", "max_evi", "mean_evi", "std_evi",
               "tiles").write.mode("overwrite").parquet(f"{store}/statistics")
    done = spark.read.parquet(f"{store}/statistics")
    done.where("width = 0").select("scene_id", F.lit("no cell on the grid").alias("error")).write.mode("overwrite").parquet(
        f"{store}/errors")
    return done


def geoprocess_evi(spark: SparkSession, root: str) -> DataFrame:
    """Reprojected, tiled EVI rasters of all scenes, with overviews and statistics."""
    pixels, meta = read_table(spark, root, "pixels"), read_table(spark, root, "scene_meta")
    return geoprocess(V.masked_evi(pixels, meta), meta, job_store(spark, "geoprocess", root))


def publish_granules(spark: SparkSession, root: str) -> DataFrame:
    """Publish the masked EVI of every scene under the run's month folder and ledger."""
    pixels, meta = read_table(spark, root, "pixels"), read_table(spark, root, "scene_meta")
    store = job_store(spark, "publish", root)
    summary, _ = PB.publish_granules(V.masked_evi(pixels, meta), meta, RUN_DAY, f"{store}/evi", store)
    return summary.select("scene_id", "location", "capture_date", "pixel_rows", "valid_pixels")


def merge_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Merge this run's published granules into the imported legacy ledger."""
    pixels, meta = read_table(spark, root, "pixels"), read_table(spark, root, "scene_meta")
    ledger = read_table(spark, root, "granule_ledger")
    store = job_store(spark, "merge", root)
    summary, _ = PB.publish_granules(V.masked_evi(pixels, meta), meta, RUN_DAY, f"{store}/evi", store)
    merged = PB.merge_ledger(C.ledger_scene_ids(ledger), summary)
    PB.write_merged_ledger(merged, f"{store}/merged_ledger")
    return merged


def write_geotiffs(spark: SparkSession, root: str) -> DataFrame:
    """Write one GeoTIFF of masked EVI per scene; returns a status row per file."""
    pixels, meta = read_table(spark, root, "pixels"), read_table(spark, root, "scene_meta")
    store = scratch_path(spark, "geotiff")
    blocks = RA.tile_blocks(V.masked_evi(pixels, meta), meta)
    paths = V.granule_names(meta).select("scene_id", F.concat(F.lit(f"{store}/"), F.col("granule_name")).alias("path"))
    return GT.write_geotiffs(blocks, meta, paths)


MOSAIC_STEP_DEG = SENTINEL_RESOLUTION / W.METRES_PER_DEGREE


def mosaic_wgs84(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid EVI per cell of the global longitude/latitude grid, across all scenes and sensors.

    Every scene is warped onto the same grid step (20 m at the equator), so
    cells line up across Landsat and Sentinel-2 and the mosaic is one partial
    aggregation keyed on the cell.
    """
    pixels, meta = read_table(spark, root, "pixels"), read_table(spark, root, "scene_meta")
    # Masked pixels can't win a cell, so they need no place on the grid.
    valid = V.masked_evi(pixels, meta).where("evi IS NOT NULL")
    return W.geographic_mosaic(W.warp_to_wgs84(valid, meta, step_deg=MOSAIC_STEP_DEG), meta)
