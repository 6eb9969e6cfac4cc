"""Reprojection keeps every pixel row, also where a raster lies across its zone's central meridian."""

import datetime as dt

from pyspark.sql import functions as F

from verdure.operators import vegetation as V
from verdure.operators import warp as W
from verdure.plans import process
from verdure.session import scratch_path
from verdure.sources.tables import read_table


def test_no_row_is_cut_at_the_central_meridian(spark):
    """The raster is wide enough for its upper edge to bend by several pixels."""
    width, height, size = 900, 12, 300.0
    meta = spark.createDataFrame(
        [("s", "l8", width, height, 32633, 500_000.0 - width * size / 2, size, 4_983_000.0, -size, dt.datetime(2018, 1, 1))],
        "scene_id string, source string, width int, height int, epsg int, x0 double, dx double, y0 double, dy double, acquired_at timestamp_ntz")
    pixels = spark.range(width * height).select(
        F.lit("s").alias("scene_id"), (F.col("id") % width).cast("int").alias("px"),
        F.floor(F.col("id") / width).cast("int").alias("py"), F.floor(F.col("id") / width).cast("double").alias("evi"))
    warped = W.warp_to_wgs84(pixels, meta).cache()
    middle = warped.where(F.abs(F.col("lon") - 15) < 0.05)
    assert {r.evi for r in middle.select("evi").distinct().collect()} == set(map(float, range(height)))
    raster, placed = W.as_raster(warped, meta)
    box, m = raster.agg(F.min("px"), F.min("py"), F.max("px") + 1, F.max("py") + 1).first(), placed.first()
    assert tuple(box) == (0, 0, m.width, m.height) and raster.count() == warped.count()


def test_the_published_raster_is_complete(spark, small_root):
    """Tiles, overviews and statistics hold the same reprojected cells; a scene outside UTM is reported."""
    root = small_root
    meta = read_table(spark, root, "field_scenes").orderBy("scene_id").limit(2)
    first, second = (r.scene_id for r in meta.collect())
    meta = meta.withColumn("epsg", F.when(F.col("scene_id") == second, 3857).otherwise(F.col("epsg")))
    masked = V.masked_evi(read_table(spark, root, "field_pixels"), meta).cache()
    store = scratch_path(spark, "geoprocess")
    rows = {r.scene_id: r for r in process.geoprocess(masked, meta, store).collect()}
    warped = W.warp_to_wgs84(masked.where(F.col("scene_id") == first), meta, 0.00025)
    west, north, valid = warped.agg(F.min("gx") * 0.00025, (F.max("gy") + 1) * 0.00025, F.count("evi")).first()
    r = rows[first]
    assert abs(r.west - west) < 1e-9 and abs(r.north - north) < 1e-9 and r.valid_cells == valid > 0 and r.tiles == 1
    assert tuple(rows[second])[1:] == (None, None, 0, 0, 0, None, None, None, None, 0)
    tiles = spark.read.parquet(f"{store}/tiles")
    cells = tiles.select(F.explode("cells").alias("v"))
    assert cells.count() == r.width * r.height and cells.where("v != -9999").count() == valid
    assert [e.scene_id for e in spark.read.parquet(f"{store}/errors").collect()] == [second]
    assert {o.level for o in spark.read.parquet(f"{store}/overviews").select("level").distinct().collect()} == {2, 4, 8, 16, 32}


def test_files_of_warped_pixels_do_not_multiply_with_tasks(spark):
    """Three scenes of two blocks each, spread over many tasks, give one file per scene and block at most."""
    rows = spark.range(0, 6000, 1, 40).select(
        F.concat(F.lit("s"), F.col("id") % 3).alias("scene_id"), (F.col("id") % 1000 - 500).alias("gx"), F.lit(7).alias("gy"), F.lit(0.5).alias("evi"))
    store = scratch_path(spark, "warped")
    W.write_warped(rows, store)
    written = spark.read.parquet(store)
    assert len(written.inputFiles()) <= 6 and written.count() == 6000


def test_the_mosaic_takes_the_latest_valid_value(spark):
    """Equal times go to the smaller scene id, and a masked value never wins."""
    meta = spark.createDataFrame([("a", dt.datetime(2018, 1, 1)), ("b", dt.datetime(2019, 1, 1)), ("c", dt.datetime(2019, 1, 1))],
                                 "scene_id string, acquired_at timestamp_ntz")
    warped = spark.createDataFrame([("a", 1, 1, 0.1), ("b", 1, 1, 0.2), ("c", 1, 1, 0.3), ("a", 2, 1, 0.4), ("b", 2, 1, None), ("c", 3, 1, None)],
                                   "scene_id string, gx bigint, gy bigint, evi double")
    mosaic = W.geographic_mosaic(warped, meta)
    assert sorted(map(tuple, mosaic.collect())) == [(1, 1, 0.2, "b"), (2, 1, 0.4, "a")]
    assert "SortAggregate" not in mosaic._jdf.queryExecution().executedPlan().toString()
