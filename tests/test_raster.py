"""Round trips: tiles, resampling, band stacks, projection and GeoTIFF files."""

import math
import re
import tempfile
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from verdure.functions import projection as P
from verdure.operators import raster as RA
from verdure.operators import vegetation as V
from verdure.sources import geotiff as GT
from verdure.sources.tables import read_table


@pytest.fixture(scope="module")
def masked(spark, root):
    pixels, meta = read_table(spark, root, "pixels"), read_table(spark, root, "scene_meta")
    return V.masked_evi(pixels, meta), meta


@pytest.mark.parametrize("size", [512, 16])
def test_tiles_explode_back_to_masked_evi(spark, masked, size):
    m, meta = masked
    blocks = RA.tile_blocks(m, meta, size=size)
    got = {(r.scene_id, r.px, r.py): r.evi for r in RA.explode_blocks(blocks, size).collect()}
    want = {(r.scene_id, r.px, r.py): r.evi for r in m.filter(F.col("evi").isNotNull()).collect()}
    assert got == want
    expected_blocks = sum(math.ceil(r.width / size) * math.ceil(r.height / size) for r in meta.collect())
    assert blocks.count() == expected_blocks
    bad = blocks.filter(F.size("cells") != F.col("block_width") * F.col("block_height")).count()
    assert bad == 0


def test_resample_round_trip(spark):
    base = spark.createDataFrame([("s", x, y, x * 100 + y) for x in range(7) for y in range(5)],
                                 "scene_id string, px int, py int, value int")
    up = RA.resample_nearest(base, 20.0, 10.0)
    assert up.count() == 4 * base.count()
    down = RA.resample_nearest(up, 10.0, 20.0)
    key = ("scene_id", "px", "py", "value")
    assert sorted(tuple(r[k] for k in key) for r in down.collect()) == sorted(tuple(r[k] for k in key)
                                                                               for r in base.collect())
    coarse = RA.resample_nearest(base, 20.0, 60.0)
    got = {(r.px, r.py): r.value for r in coarse.collect()}
    assert got[(0, 0)] == 1 * 100 + 1 and got[(1, 1)] == 4 * 100 + 4


def test_stack_bands_orders_by_sensor(spark):
    rows = [("a", "l8", b, 0, 0, i) for i, b in enumerate(["B2", "B3", "B4", "B5", "B6", "B7", "B9", "B10"])]
    rows += [("c", "sentinel", "B02", 0, 0, 7)]
    bands = spark.createDataFrame(rows, "scene_id string, source string, band string, px int, py int, count int")
    got = {r.scene_id: r for r in RA.stack_bands(bands).collect()}
    assert got["a"].reflective == [None, 0, 1, 2, 3, 4, 5, 6]
    assert got["a"].thermal == [7, None]
    assert got["c"].reflective[1] == 7 and got["c"].thermal == []


def test_projection_round_trip(spark):
    pts = spark.createDataFrame([(-57.0, -20.0, 21, True), (-55.3, -21.7, 21, True), (9.5, 47.2, 32, False),
                                 (12.0, 0.5, 33, False)], "lon double, lat double, zone int, south boolean")
    fwd = P.forward_df(pts, "lon", "lat", "zone", "south")
    back = P.inverse_df(fwd, "utm_x", "utm_y", "zone", "south", "lon2", "lat2").collect()
    for r in back:
        assert r.lon2 == pytest.approx(r.lon, abs=1e-7) and r.lat2 == pytest.approx(r.lat, abs=1e-7)
    on_meridian = [r for r in back if r.lon == -57.0][0]
    assert on_meridian.utm_x == pytest.approx(500000.0, abs=1e-6)
    # On the central meridian northing is k0 times the meridian arc, here integrated numerically.
    a, f = 6378137.0, 1 / 298.257223563
    e2 = f * (2 - f)
    n, phi = 20000, math.radians(20.0)
    arc = sum(a * (1 - e2) / (1 - e2 * math.sin((i + 0.5) * phi / n) ** 2) ** 1.5 * phi / n for i in range(n))
    assert on_meridian.utm_y == pytest.approx(10000000.0 - 0.9996 * arc, abs=0.01)


def test_geotiff_round_trip(spark, masked):
    m, meta = masked
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    blocks = RA.tile_blocks(m, meta)
    paths = meta.select("scene_id", F.concat(F.lit(folder + "/"), "scene_id", F.lit(".tif")).alias("path"))
    status = GT.write_geotiffs(blocks, meta, paths).collect()
    assert len(status) == meta.count()
    decoded, geo = GT.read_rasters(spark, folder + "/*.tif")
    d = decoded.withColumn("scene_id", F.regexp_extract("path", r"([^/]+)\.tif$", 1))
    back = RA.explode_blocks(d.withColumn("cells", F.col("cells").cast("array<float>")))
    got = {(r.scene_id, r.px, r.py): r.evi for r in back.collect()}
    want = {(r.scene_id, r.px, r.py): r.evi for r in m.filter(F.col("evi").isNotNull()).collect()}
    assert got == want
    g = {r.path.rsplit("/", 1)[1][:-4]: r for r in geo.collect()}
    for r in meta.collect():
        assert (g[r.scene_id].width, g[r.scene_id].height, g[r.scene_id].epsg) == (r.width, r.height, r.epsg)
        assert (g[r.scene_id].x0, g[r.scene_id].dx, g[r.scene_id].dy) == (r.x0, r.dx, r.dy)


def test_large_images_are_decoded_a_row_of_blocks_at_a_time(tmp_path):
    meta = {"width": 1000, "height": 20_000, "epsg": 32633, "x0": 0.0, "dx": 30.0, "y0": 0.0, "dy": -30.0}
    writer = GT._SceneWriter(str(tmp_path / "tall.tif"), meta)
    writer.tile(1, 38, 488, 512, [float(k) for k in range(488 * 512)])
    writer.close()
    data = (tmp_path / "tall.tif").read_bytes()
    tracemalloc.start()
    sums = {(bx, by): float(np.nansum(cells)) for bx, by, cells in GT.decode_geotiff("tall.tif", data)}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(sums) == 80 and {k: v for k, v in sums.items() if v} == {(1, 38): float(sum(range(488 * 512)))}
    assert peak < 40e6, "the whole image takes 160 MB"


def test_bands_of_a_pixel_are_combined_before_the_shuffle(spark):
    rows = [("s", "l7", 1, 2, band, k) for k, band in enumerate(["B1", "B2", "B3", "B6_VCID_1"])]
    stacks = RA.stack_bands(spark.createDataFrame(rows, "scene_id string, source string, px int, py int, band string, count int"))
    assert [tuple(r) for r in stacks.collect()] == [("s", 1, 2, [0, 1, 2, None, None, None], [3, None])]
    shuffles = re.findall(r"hashpartitioning\([^)]*\)", stacks._jdf.queryExecution().executedPlan().toString())
    assert shuffles and "band#" not in "".join(shuffles)


def test_geographic_mosaic_takes_latest_valid(spark):
    import datetime as dt

    from verdure.operators import warp as W
    warped = spark.createDataFrame(
        [("a", 1, 1, 0.0, 0.0, 0.5), ("b", 1, 1, 0.0, 0.0, 0.7), ("c", 1, 1, 0.0, 0.0, None),
         ("a", 2, 1, 0.0, 0.0, 0.1), ("b", 2, 1, 0.0, 0.0, None), ("d", 3, 3, 0.0, 0.0, 0.3),
         ("e", 3, 3, 0.0, 0.0, 0.4)],
        "scene_id string, gx long, gy long, lon double, lat double, evi float")
    meta = spark.createDataFrame([("a", dt.datetime(2018, 1, 1)), ("b", dt.datetime(2018, 2, 1)),
                                  ("c", dt.datetime(2018, 3, 1)), ("d", dt.datetime(2018, 5, 1)),
                                  ("e", dt.datetime(2018, 5, 1))], "scene_id string, acquired_at timestamp_ntz")
    got = {(r.gx, r.gy): (r.scene_id, round(r.evi, 3)) for r in W.geographic_mosaic(warped, meta).collect()}
    assert got == {(1, 1): ("b", 0.7), (2, 1): ("a", 0.1), (3, 3): ("d", 0.3)}


def test_overviews_meet_the_pixels_in_one_join(spark):
    meta = spark.createDataFrame([("s", 5, 3)], "scene_id string, width int, height int")
    pixels = spark.createDataFrame([("s", 4, 0, 0.5), ("s", 2, 2, 0.25), ("s", 1, 0, 0.75)], "scene_id string, px int, py int, evi float")
    levels = RA.overviews(pixels, meta)
    assert levels._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    assert levels.count() == 3 * 2 + 2 + 1 + 1 + 1
    assert sorted(tuple(row) for row in levels.where("evi IS NOT NULL").collect()) == [("s", 2, 1, 1, 0.25), ("s", 2, 2, 0, 0.5), ("s", 4, 1, 0, 0.5)]
