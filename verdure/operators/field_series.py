"""Vegetation per field: which warped cells lie in a field, and what they say over time.

A field's shape is turned into runs of grid cells, one scan line at a time: each edge gives the
places where it crosses the centre line of a cell row, and between every second pair of crossings
the cells are inside.  Runs are cut at blocks of ``BLOCK`` cells, so that cells and runs meet in an
equi join on (row, block), and no shape is ever tested against a whole scene.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from verdure.functions import geometry as G
from verdure.operators import vegetation as V
from verdure.operators import warp as WP
from verdure.operators.spatial import distinct_live_fields

# Width of a cell in micro-degrees (0.00025 degrees); cell edges lie at whole multiples.
CELL = 250
BLOCK = 256


def evi_cells(pixels: DataFrame, scenes: DataFrame) -> DataFrame:
    """Masked EVI of all scenes in a UTM zone of WGS84, on the common grid: (scene_id, gx, gy, evi)."""
    utm = WP.utm_scenes(scenes)
    return WP.warp_to_wgs84(V.masked_evi(pixels, utm), utm, step_deg=CELL / G.SCALE).select("scene_id", "gx", "gy", "evi")


def field_runs(fields: DataFrame) -> DataFrame:
    """Cells whose centres lie inside each live field, as runs: (field_id, gy, gx0, gx1), both ends inside.

    Holes are outside by the even-odd rule.  Where parts of a shape overlap, their cells appear once.
    """
    parts = distinct_live_fields(fields).select("field_id", F.posexplode_outer(G.parse_wkt("geom_wkt")).alias("part", "rings"))
    edges = parts.select("field_id", "part", F.explode(G.segments("rings")).alias("edge")).select("field_id", "part", "edge.a", "edge.b")
    # Row gy has its centre line at gy * CELL + CELL / 2; an edge crosses it if one end is above and the other is not.
    row_from = lambda y: F.ceil((y - CELL / 2) / CELL)
    low, high = row_from(F.least("a.y", "b.y")), row_from(F.greatest("a.y", "b.y")) - 1
    crossed = edges.select("*", F.explode(F.when(low <= high, F.sequence(low, high))).alias("gy"))
    x = F.col("a.x") + (F.col("gy") * CELL + CELL / 2 - F.col("a.y")) * (F.col("b.x") - F.col("a.x")) / (F.col("b.y") - F.col("a.y"))
    lines = crossed.groupBy("field_id", "part", "gy").agg(F.sort_array(F.collect_list((x - CELL / 2) / CELL)).alias("xs"))
    runs = lines.select("field_id", "gy", F.posexplode("xs").alias("at", "x"), F.get("xs", F.col("at") + 1).alias("next")).where("at % 2 = 0")
    earlier = W.partitionBy("field_id", "gy").orderBy("gx0", "gx1").rowsBetween(W.unboundedPreceding, -1)
    return (
        runs.select("field_id", "gy", F.ceil("x").alias("gx0"), F.floor("next").alias("gx1"))
        .where("gx0 <= gx1")
        .withColumn("covered", F.max("gx1").over(earlier))
        .select("field_id", "gy", F.greatest("gx0", F.col("covered") + 1).alias("gx0"), "gx1")
        .where("gx0 <= gx1")
    )


def field_evi_stats(fields: DataFrame, cells: DataFrame) -> DataFrame:
    """Count, mean and spread of the cells inside each field, per scene that has a cell there."""
    blocks = F.sequence(F.floor(F.col("gx0") / BLOCK), F.floor(F.col("gx1") / BLOCK))
    # Runs hold far more rows than the table of shapes that they come from, so Spark would take them for a small side to broadcast.
    runs = field_runs(fields).select("*", F.explode(blocks).alias("block")).hint("merge")
    inside = cells.withColumn("block", F.floor(F.col("gx") / BLOCK)).join(runs, ["gy", "block"]).where("gx between gx0 and gx1")
    value = F.col("evi").cast("double")
    return inside.groupBy("field_id", "scene_id").agg(
        F.count("*").alias("cells"), F.count(value).alias("valid_cells"), F.avg(value).alias("mean_evi"), F.stddev_pop(value).alias("std_evi")
    )


def evi_time_series(stats: DataFrame, scenes: DataFrame) -> DataFrame:
    """Each field's scenes in order of time, with the change since the last scene that had a valid cell."""
    order = W.partitionBy("field_id").orderBy("acquired_at", "scene_id")
    clear = F.when(F.col("valid_cells") > 0, F.struct("scene_id", "mean_evi"))
    return (
        stats.join(scenes.select("scene_id", "source", "acquired_at"), "scene_id")
        .withColumn("observation", F.row_number().over(order))
        .withColumn("previous", F.last(clear, ignorenulls=True).over(order.rowsBetween(W.unboundedPreceding, -1)))
        .select(
            "field_id", "observation", "scene_id", "source", "acquired_at", "cells", "valid_cells", "mean_evi", "std_evi",
            F.col("previous.scene_id").alias("previous_scene_id"), (F.col("mean_evi") - F.col("previous.mean_evi")).alias("change"),
        )
    )


def country_report(stats: DataFrame, regions: DataFrame, scenes: DataFrame) -> DataFrame:
    """Vegetation per country and month; ``regions`` pairs each field with the countries it touches."""
    month = F.trunc("acquired_at", "month").alias("month")
    return (
        stats.where("valid_cells > 0")
        .join(scenes.select("scene_id", month), "scene_id")
        .join(regions, "field_id")
        .groupBy("l0_iso_code", "month")
        .agg(
            F.countDistinct("field_id").alias("fields"),
            F.countDistinct("scene_id").alias("scenes"),
            F.sum("valid_cells").alias("valid_cells"),
            (F.sum(F.col("mean_evi") * F.col("valid_cells")) / F.sum("valid_cells")).alias("mean_evi"),
        )
    )


def sensor_agreement(cells: DataFrame, scenes: DataFrame) -> DataFrame:
    """Least-squares line and correlation between each two satellites, over cells that both saw on one day."""
    seen = cells.where(F.col("evi").isNotNull()).join(scenes.select("scene_id", "source", F.to_date("acquired_at").alias("day")), "scene_id")
    values = seen.groupBy("gx", "gy", "day", "source").agg(F.avg(F.col("evi").cast("double")).alias("value"))
    # A cell and day has one value per satellite, so these lists stay tiny.
    both = values.groupBy("gx", "gy", "day").agg(F.collect_list(F.struct("source", "value")).alias("seen")).where(F.size("seen") > 1)
    pairs = both.select("seen", F.explode("seen").alias("a")).select("a", F.explode("seen").alias("b")).where("a.source < b.source")
    a, b = F.col("a.value"), F.col("b.value")
    slope = F.try_divide(F.covar_pop(a, b), F.var_pop(a))
    return pairs.groupBy(F.col("a.source").alias("source_a"), F.col("b.source").alias("source_b")).agg(
        F.count("*").alias("pairs"), F.avg(a).alias("mean_a"), F.avg(b).alias("mean_b"),
        slope.alias("slope"), (F.avg(b) - slope * F.avg(a)).alias("intercept"),
        F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)).alias("correlation"),
    )


def observation_gaps(field_days: DataFrame, fields: DataFrame, start_day, end_day) -> DataFrame:
    """The longest time without an observation of each live field between two days.

    ``field_days`` has (field_id, day) of each observation.  Fields without any keep the whole period as their gap.
    """
    edge = lambda day, seen: distinct_live_fields(fields).select("field_id", F.lit(day).alias("day"), F.lit(seen).alias("seen"))
    days = field_days.select("field_id", "day").distinct().withColumn("seen", F.lit(1))
    order = W.partitionBy("field_id").orderBy("day", "seen")
    gaps = days.union(edge(start_day, 0)).union(edge(end_day, 0)).withColumn("next", F.lead("day").over(order))
    length = F.datediff("next", "day")
    widest = F.max(F.when(F.col("next").isNotNull(), F.struct(length.alias("length"), (-F.unix_date("day")).alias("start"))))
    return gaps.groupBy("field_id").agg(F.sum("seen").cast("long").alias("observed_days"), widest.alias("widest")).select(
        "field_id", "observed_days", F.col("widest.length").alias("longest_gap"), F.date_from_unix_date(-F.col("widest.start")).alias("gap_start")
    )
