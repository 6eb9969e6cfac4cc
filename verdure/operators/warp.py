"""Reprojection of UTM rasters to a global longitude/latitude grid (nearest neighbour).

Each source pixel looks for the target cells whose centres may lie in it, and keeps those that the
forward UTM formulas do map into it.  Every target cell inside a raster is thus filled exactly once,
without holes, and no pixel has to meet another one: there is no shuffle.  Target cells are
snapped to one global grid of a fixed step, so rasters of different scenes
line up and a mosaic is a plain aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdure.functions import projection as P
from verdure.operators import vegetation as V
from verdure.session import barrier, broadcast_if_small, cut_lineage

METRES_PER_DEGREE = 111320.0
# A degree of latitude at the equator, where it is shortest.
SHORTEST_DEGREE = 110570.0


def utm_scenes(meta: DataFrame) -> DataFrame:
    """Scenes in a UTM zone of WGS84, the only ones that can be reprojected."""
    return meta.where(F.col("epsg").between(32601, 32660) | F.col("epsg").between(32701, 32760))


def cells_within(centre: str, reach: str, step: str) -> Column:
    """Numbers of the grid cells whose centres lie at most ``reach`` from ``centre``, one row each; NULL if none do."""
    first = F.ceil((F.col(centre) - F.col(reach)) / F.col(step) - 0.5)
    last = F.floor((F.col(centre) + F.col(reach)) / F.col(step) - 0.5)
    return F.explode_outer(F.when(first <= last, F.sequence(first, last)))


def warp_to_wgs84(masked: DataFrame, meta: DataFrame, step_deg: float | None = None) -> DataFrame:
    """(scene_id, gx, gy, lon, lat, evi) on the global grid; NULL where the source value is masked.

    ``gx = floor(lon / step)``, ``gy = floor(lat / step)``; with ``step_deg``
    unset each scene uses its own pixel size converted at the equator.
    """
    step = F.abs("dx") / METRES_PER_DEGREE if step_deg is None else F.lit(float(step_deg))
    # A circle around the pixel, somewhat larger than the pixel for the distortion of the projection.
    radius = (F.hypot("dx", "dy") / 2 * 1.02 + 1) / SHORTEST_DEGREE
    scenes = meta.select("scene_id", "x0", "dx", "y0", "dy", step.alias("step"), radius.alias("lat_reach"),
                         P.zone_of("epsg").alias("zone"), P.is_south("epsg").alias("south")).distinct()
    cells = masked.select("scene_id", "px", "py", "evi").join(broadcast_if_small(scenes), "scene_id")
    cells = cells.select("*", (F.col("x0") + (F.col("px") + 0.5) * F.col("dx")).alias("cx"),
                         (F.col("y0") + (F.col("py") + 0.5) * F.col("dy")).alias("cy"))
    cells = P.inverse_df(cells, "cx", "cy", "zone", "south", "clon", "clat")
    cells = cells.select("*", (F.col("lat_reach") / F.cos(F.radians("clat"))).alias("lon_reach"))
    cells = cells.select("*", cells_within("clat", "lat_reach", "step").alias("gy"))
    cells = cells.select("*", cells_within("clon", "lon_reach", "step").alias("gx"))
    cells = cells.select("scene_id", "px", "py", "evi", "x0", "dx", "y0", "dy", "zone", "south", "gx", "gy",
                         ((F.col("gx") + 0.5) * F.col("step")).alias("lon"),
                         ((F.col("gy") + 0.5) * F.col("step")).alias("lat"))
    cells = P.forward_df(cells, "lon", "lat", "zone", "south")
    inside = ((F.floor((F.col("utm_x") - F.col("x0")) / F.col("dx")) == F.col("px"))
              & (F.floor((F.col("utm_y") - F.col("y0")) / F.col("dy")) == F.col("py")))
    cells = cells.select("scene_id", "gx", "gy", "lon", "lat", "evi", barrier(inside).alias("inside"))
    return cells.where("inside").drop("inside")


def write_warped(warped: DataFrame, path: str) -> None:
    """Write the warped pixels with a folder per scene (a rerun replaces them).

    The files grow in number with the rasters, not with scenes times tasks.
    """
    V.spread_by_block(warped, x="gx", y="gy").write.mode("overwrite").partitionBy("scene_id").parquet(path)


def as_raster(warped: DataFrame, meta: DataFrame, step_deg: float | None = None) -> tuple[DataFrame, DataFrame]:
    """The warped pixels as one north-up raster per scene, with the metadata of the new rasters.

    ``step_deg`` is the step that the pixels were warped with.
    """
    box = warped.groupBy("scene_id").agg(F.min("gx").alias("gx0"), F.max("gx").alias("gx1"),
                                         F.min("gy").alias("gy0"), F.max("gy").alias("gy1"))
    # One row per scene, which every use of the raster needs: the pixels are read for it once.
    box = broadcast_if_small(cut_lineage(box))
    pixels = warped.join(box, "scene_id").select("scene_id", (F.col("gx") - F.col("gx0")).cast("int").alias("px"),
                                                 (F.col("gy1") - F.col("gy")).cast("int").alias("py"), "evi")
    step = F.abs("dx") / METRES_PER_DEGREE if step_deg is None else F.lit(float(step_deg))
    placed = meta.join(box, "scene_id").withColumns({
        "epsg": F.lit(4326), "width": (F.col("gx1") - F.col("gx0") + 1).cast("int"),
        "height": (F.col("gy1") - F.col("gy0") + 1).cast("int"), "x0": F.col("gx0") * step, "dx": step,
        "y0": (F.col("gy1") + 1) * step, "dy": -step})
    return pixels, placed.select(*meta.columns)


def geographic_mosaic(warped: DataFrame, meta: DataFrame) -> DataFrame:
    """Latest valid value per global grid cell across scenes, ties to the smaller scene id.

    Scenes are numbered from the latest to the oldest, one row each.  Cells then compare
    single numbers, which Spark aggregates by hashing; times and names would have to be sorted.
    """
    age = F.row_number().over(Window.orderBy(F.desc_nulls_first("acquired_at"), "scene_id"))
    scenes = broadcast_if_small(cut_lineage(meta.select("scene_id", age.alias("age"))))
    valid = warped.filter(F.col("evi").isNotNull()).join(scenes, "scene_id")
    latest = valid.groupBy("gx", "gy").agg(F.min_by("evi", "age").alias("evi"), F.min("age").alias("age"))
    return latest.join(scenes, "age").select("gx", "gy", "evi", "scene_id")
