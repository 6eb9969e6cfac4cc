"""Spatial joins without a geometry library.

``intersecting_pairs`` finds every pair of shapes whose regions share a point:

1. explode each polygon part to the grid cells its bounding box covers;
2. equi-join on the cell, keep a candidate once (in the cell holding the
   lower-left corner of the two boxes' overlap), with the boxes overlapping;
3. test the parts exactly with integer arithmetic (``functions.geometry``).

The fixed reference layers (countries, WRS cells, MGRS tiles) are the small,
size-checked broadcast side, so the growing side (fields, area of interest)
is never shuffled for the join and hot farming regions cause no skew.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.functions import geometry as G
from verdure.operators import catalog as C
from verdure.session import BROADCAST_BYTES

CELL_DEGREES = 2.0


def shape_parts(df: DataFrame, key_cols: list[str], wkt_col: str = "geom_wkt") -> DataFrame:
    """One row per polygon part: keys, part rings, segments and bounding box."""
    parsed = df.select(*key_cols, G.parse_wkt(wkt_col).alias("parts"))
    # explode_outer infers no size/not-null filter, so the parse is not copied below the projection.
    parts = parsed.select(*key_cols, F.explode_outer("parts").alias("rings")).filter(F.col("rings").isNotNull())
    parts = parts.select(*key_cols, "rings", F.flatten("rings").alias("pts"))
    return parts.select(*key_cols, "rings", G.segments("rings").alias("segs"), G.bbox("pts").alias("box"))


def _cells(box_col: str, cell: int):
    b = F.col(box_col)
    xs = F.sequence(F.floor(b["x0"] / cell), F.floor(b["x1"] / cell))
    ys = F.sequence(F.floor(b["y0"] / cell), F.floor(b["y1"] / cell))
    return F.flatten(F.transform(xs, lambda cx: F.transform(ys, lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))))


def shape_cells(df: DataFrame, keys: list[str], prefix: str, cell: int) -> DataFrame:
    """Parts exploded to the grid cells their bounding boxes cover (``prefix`` names the columns)."""
    p = shape_parts(df, keys).select(*keys, F.col("rings").alias(f"{prefix}_rings"),
                                     F.col("segs").alias(f"{prefix}_segs"), F.col("box").alias(f"{prefix}_box"))
    return p.select("*", F.explode(_cells(f"{prefix}_box", cell)).alias("cell"))


def small_side(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast a prepared side if its size in the cache proves it small; counting it fills the cache."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    if int(str(cached.select("*")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) <= max_bytes:
        return F.broadcast(cached)
    cached.unpersist()
    return df


def intersecting_pairs(left: DataFrame, left_keys: list[str], right: DataFrame, right_keys: list[str],
                       cell_degrees: float = CELL_DEGREES, broadcast_right: bool = True) -> DataFrame:
    """Distinct (left keys, right keys) of shapes that intersect.

    ``left`` and ``right`` carry ``geom_wkt``; key names must differ between
    sides.  ``right`` is the fixed layer: broadcast when small enough,
    otherwise both sides shuffle on the cell and adaptive execution splits
    skewed cells.
    """
    cell = int(cell_degrees * G.SCALE)
    lc = shape_cells(left, left_keys, "l", cell)
    rc = shape_cells(right, right_keys, "r", cell)
    if broadcast_right:
        rc = small_side(rc)
    j = lc.join(rc, "cell")
    lb, rb = F.col("l_box"), F.col("r_box")
    overlap = ((lb["x0"] <= rb["x1"]) & (rb["x0"] <= lb["x1"]) & (lb["y0"] <= rb["y1"]) & (rb["y0"] <= lb["y1"]))
    ref_x = F.floor(F.greatest(lb["x0"], rb["x0"]) / cell)
    ref_y = F.floor(F.greatest(lb["y0"], rb["y0"]) / cell)
    once = (F.col("cell.cx") == ref_x) & (F.col("cell.cy") == ref_y)
    cand = j.filter(overlap & once)
    hit = cand.filter(G.parts_intersect("l_rings", "l_segs", "r_rings", "r_segs"))
    return hit.select(*left_keys, *right_keys).distinct()


def distinct_live_fields(fields: DataFrame) -> DataFrame:
    """Live site and production fields, each field_id once (repeated rows are copies)."""
    return C.live_fields(fields).dropDuplicates(["field_id"]).select("field_id", "geom_wkt")


def fields_in_regions(fields: DataFrame, countries: DataFrame) -> DataFrame:
    """(field_id, l0_iso_code) for every live field and each country it intersects."""
    return intersecting_pairs(distinct_live_fields(fields), ["field_id"],
                              countries.select("l0_iso_code", "geom_wkt"), ["l0_iso_code"])


def build_aoi(fields: DataFrame, countries: DataFrame, continents=None, iso_codes=None) -> DataFrame:
    """Distinct live field shapes intersecting the selected countries, with a hash id."""
    regions = countries.filter(C.region_predicate(continents, iso_codes)).select("l0_iso_code", "geom_wkt")
    shapes = C.live_fields(fields).select(F.col("geom_wkt").alias("aoi_wkt")).distinct()
    left = shapes.select("aoi_wkt", F.col("aoi_wkt").alias("geom_wkt"))
    hits = intersecting_pairs(left, ["aoi_wkt"], regions, ["l0_iso_code"])
    aoi = hits.select(F.col("aoi_wkt").alias("geom_wkt")).distinct()
    return aoi.select(F.xxhash64("geom_wkt").alias("aoi_id"), "geom_wkt")


def grid_for_aoi(aoi: DataFrame, grid: DataFrame, grid_keys: list[str]) -> DataFrame:
    """Grid cells (WRS path/row or MGRS tiles) intersecting any AOI shape."""
    pairs = intersecting_pairs(aoi.select("aoi_id", "geom_wkt"), ["aoi_id"],
                               grid.select(*grid_keys, "geom_wkt"), grid_keys)
    return pairs.select(*grid_keys).distinct()


def field_points(fields: DataFrame) -> DataFrame:
    """Extra field points: the point layer, whatever its deleted flag."""
    return fields.filter(F.col("layer") == "point").select(F.col("geom_wkt")).distinct().withColumn(
        "point_id", F.xxhash64("geom_wkt"))


def grid_for_points(fields: DataFrame, wrs: DataFrame) -> DataFrame:
    pts = field_points(fields)
    pairs = intersecting_pairs(pts, ["point_id"], wrs.select("path", "row", "geom_wkt"), ["path", "row"])
    return pairs.select("path", "row").distinct()


def field_cells(fields: DataFrame, wrs: DataFrame) -> DataFrame:
    """(field_id, path, row) for every live field and each WRS cell covering it."""
    return intersecting_pairs(distinct_live_fields(fields), ["field_id"],
                              wrs.select("path", "row", "geom_wkt"), ["path", "row"])
