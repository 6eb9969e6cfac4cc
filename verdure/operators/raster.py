"""Raster layout operators: grids, tiles, overviews, band stacks and resampling.

Rasters are pixel rows keyed by (scene_id, px, py).  Grids of positions are
generated from scene metadata, one row per raster row first and then spread
across tasks before the columns are exploded, so a large scene is not
generated by a single task.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdure.session import broadcast_if_small, ship_package

TILE = 512
OVERVIEW_FACTORS = (2, 4, 8, 16, 32)

# Band name of each pixel column per sensor.
BAND_OF_COLUMN = {
    "l8": {"blue": "B2", "green": "B3", "red": "B4", "nir": "B5", "swir1": "B6", "swir2": "B7",
           "cirrus": "B9", "thermal": "B10"},
    "l7": {"blue": "B1", "green": "B2", "red": "B3", "nir": "B4", "swir1": "B5", "swir2": "B7",
           "thermal": "B6_VCID_1"},
    "sentinel": {"blue": "B02", "green": "B03", "red": "B04", "nir": "B08", "swir1": "B11", "swir2": "B12",
                 "cirrus": "B10"},
}
# Processing stacks per sensor, in band order.
REFLECTIVE_STACK = {
    "l7": ["B1", "B2", "B3", "B4", "B5", "B7"],
    "l8": ["B1", "B2", "B3", "B4", "B5", "B6", "B7", "B9"],
    "sentinel": ["B01", "B02", "B03", "B04", "B05", "B06", "B07", "B08", "B8A", "B09", "B10", "B11", "B12"],
}
THERMAL_STACK = {"l7": ["B6_VCID_1", "B6_VCID_2"], "l8": ["B10", "B11"], "sentinel": []}


def position_grid(meta: DataFrame, step: int = 1, partitions: int | None = None) -> DataFrame:
    """All positions (scene_id, x, y) of each scene's raster sampled every ``step`` pixels.

    ``x`` ranges over ``ceil(width / step)`` and ``y`` over ``ceil(height / step)``.
    Rows are exploded first and redistributed, then columns.
    """
    m = meta.select("scene_id", "width", "height",
                    F.ceil(F.col("width") / step).cast("int").alias("nx"),
                    F.ceil(F.col("height") / step).cast("int").alias("ny"))
    rows = m.select("scene_id", "nx", F.explode(F.sequence(F.lit(0), F.col("ny") - 1)).alias("y"))
    rows = rows.repartition(partitions, "scene_id", "y") if partitions else rows.repartition("scene_id", "y")
    return rows.select("scene_id", F.explode(F.sequence(F.lit(0), F.col("nx") - 1)).alias("x"), "y")


BLOCK_SCHEMA = T.StructType([
    T.StructField("scene_id", T.StringType()), T.StructField("bx", T.IntegerType()),
    T.StructField("by", T.IntegerType()), T.StructField("cells", T.ArrayType(T.FloatType()))])


def _assemble_block(pdf: pd.DataFrame) -> pd.DataFrame:
    """Scatter one block's cell values into a dense row-major array (NaN, then NULL, where absent)."""
    n = int(pdf["bw"].iloc[0]) * int(pdf["bh"].iloc[0])
    arr = np.full(n, np.nan, dtype=np.float32)
    idx = (pdf["j"].to_numpy(np.int64) * int(pdf["bw"].iloc[0]) + pdf["i"].to_numpy(np.int64))
    vals = pdf["evi"].to_numpy(np.float32, na_value=np.nan)
    arr[idx] = vals
    cells = [None if v != v else float(v) for v in arr.tolist()]
    return pd.DataFrame({"scene_id": [pdf["scene_id"].iloc[0]], "bx": [int(pdf["bx"].iloc[0])],
                         "by": [int(pdf["by"].iloc[0])], "cells": [cells]})


def tile_blocks(masked: DataFrame, meta: DataFrame, size: int = TILE) -> DataFrame:
    """Cut each raster into ``size`` x ``size`` blocks of row-major cell arrays.

    Cells are grouped per block (a bounded group of at most size**2 values)
    and scattered into place with numpy; blocks without any pixel rows come
    from the block grid as all-NULL arrays, so every block exists.
    """
    ship_package(masked.sparkSession)
    m = broadcast_if_small(meta.select("scene_id", "width", "height"))
    blocks = (meta.select("scene_id", "width", "height",
                          F.explode(F.sequence(F.lit(0), F.ceil(F.col("width") / size).cast("int") - 1)).alias("bx"))
              .select("*", F.explode(F.sequence(F.lit(0), F.ceil(F.col("height") / size).cast("int") - 1)).alias("by"))
              .select("scene_id", "bx", "by",
                      F.least(F.lit(size), F.col("width") - size * F.col("bx")).alias("block_width"),
                      F.least(F.lit(size), F.col("height") - size * F.col("by")).alias("block_height")))
    bx = F.floor(F.col("px") / size).cast("int")
    by = F.floor(F.col("py") / size).cast("int")
    cells = (masked.join(m, "scene_id")
             .filter((F.col("px") >= 0) & (F.col("py") >= 0) & (F.col("px") < F.col("width"))
                     & (F.col("py") < F.col("height")))
             .select("scene_id", bx.alias("bx"), by.alias("by"),
                     (F.col("px") % size).cast("int").alias("i"), (F.col("py") % size).cast("int").alias("j"),
                     F.least(F.lit(size), F.col("width") - size * bx).alias("bw"),
                     F.least(F.lit(size), F.col("height") - size * by).alias("bh"),
                     F.col("evi").cast("float").alias("evi")))
    filled = cells.groupBy("scene_id", "bx", "by").applyInPandas(_assemble_block, BLOCK_SCHEMA)
    out = blocks.join(filled, ["scene_id", "bx", "by"], "left")
    empty = F.array_repeat(F.lit(None).cast("float"), F.col("block_width") * F.col("block_height"))
    out = out.withColumn("cells", F.coalesce(F.col("cells"), empty))
    return out.select("scene_id", "bx", "by", "block_width", "block_height",
                      F.size(F.filter("cells", lambda x: x.isNotNull())).alias("valid_cells"), "cells")


def explode_blocks(blocks: DataFrame, size: int = TILE) -> DataFrame:
    """Inverse of :func:`tile_blocks`: one row per non-NULL cell."""
    e = blocks.select("scene_id", "bx", "by", "block_width", F.posexplode("cells").alias("k", "evi"))
    return e.filter(F.col("evi").isNotNull()).select(
        "scene_id", (F.col("bx") * size + F.col("k") % F.col("block_width")).cast("int").alias("px"),
        (F.col("by") * size + F.floor(F.col("k") / F.col("block_width"))).cast("int").alias("py"), "evi")


def overviews(masked: DataFrame, meta: DataFrame, factors=OVERVIEW_FACTORS) -> DataFrame:
    """Reduced levels by nearest-neighbour sampling: each window takes its top-left pixel."""
    grids = [position_grid(meta, f).select("scene_id", F.lit(f).alias("level"), F.col("x").alias("ox"), F.col("y").alias("oy"))
             for f in factors]
    # One pass over the pixels gives the samples of all levels.
    on = {f: (F.col("px") % f == 0) & (F.col("py") % f == 0) for f in factors}
    levels = F.array_compact(F.array(*[F.when(test, F.lit(f)) for f, test in on.items()]))
    sample = masked.filter(reduce(Column.__or__, on.values())).select("scene_id", "px", "py", "evi", F.explode(levels).alias("level")).select(
        "scene_id", "level", (F.col("px") / F.col("level")).cast("int").alias("ox"),
        (F.col("py") / F.col("level")).cast("int").alias("oy"), "evi")
    out = reduce(DataFrame.unionByName, grids).join(sample, ["scene_id", "level", "ox", "oy"], "left")
    return out.select("scene_id", F.col("level").cast("int"), "ox", "oy", F.col("evi").cast("float"))


ALL_BANDS = sorted({b for stacks in (REFLECTIVE_STACK, THERMAL_STACK) for names in stacks.values() for b in names})


def _stack_expr(stacks: dict):
    expr = None
    for source, names in stacks.items():
        arr = F.array(*[F.col(f"`{n}`") for n in names]) if names else F.array().cast("array<int>")
        expr = (F.when(F.col("source") == source, arr) if expr is None
                else expr.when(F.col("source") == source, arr))
    return expr.cast("array<int>")


def stack_bands(bands: DataFrame) -> DataFrame:
    """Align single-band rows of a scene into reflective and thermal stacks in sensor order.

    One aggregation (a fixed-width buffer per pixel) puts each known band in its
    own column, so the rows of a pixel are combined before they are shuffled; the stacks
    are then arrays of those columns in the sensor's order, NULL where a band is absent.
    """
    per_px = bands.groupBy("scene_id", "source", "px", "py").agg(*[F.max(F.when(F.col("band") == b, F.col("count"))).alias(b) for b in ALL_BANDS])
    return per_px.select("scene_id", "px", "py", _stack_expr(REFLECTIVE_STACK).alias("reflective"),
                         _stack_expr(THERMAL_STACK).alias("thermal"))


def resample_nearest(band: DataFrame, src_res, dst_res) -> DataFrame:
    """Nearest-neighbour resampling of rasters from ``src_res`` to ``dst_res`` metres.

    Resolutions are numbers or columns (per-scene sizes).  Target index ``t``
    samples source index ``floor((t + 0.5) * dst / src)``; each source pixel is
    sent to the target positions that sample it: none or one when
    downsampling, a small block when upsampling.  Both axes use the same exact
    integer ranges, so the step is an explode with no join.
    """
    def col(v):
        return v if isinstance(v, Column) else F.lit(float(v))

    r = col(dst_res) / col(src_res)

    def targets(s):
        lo = F.ceil(s / r - 0.5 - 1e-9)
        hi = F.ceil((s + 1) / r - 0.5 - 1e-9) - 1
        return F.when(hi >= lo, F.sequence(lo.cast("int"), hi.cast("int"))).otherwise(F.array().cast("array<int>"))

    out = band.select("*", F.explode(targets(F.col("px"))).alias("tx"))
    out = out.select("*", F.explode(targets(F.col("py"))).alias("ty"))
    keep = [c for c in band.columns if c not in ("px", "py")]
    return out.select(*keep, F.col("tx").alias("px"), F.col("ty").alias("py"))
