"""Jobs that report on fields: their vegetation over time, per country, and how well satellites cover them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.functions import keys as K
from verdure.operators import catalog as C
from verdure.operators import field_series as FS
from verdure.operators import spatial as SP
from verdure.operators import validation as VAL
from verdure.plans.catalog import END_DAY, START_DAY, read_indexes
from verdure.session import cut_lineage
from verdure.sources.tables import read_table


def _cells(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    scenes = read_table(spark, root, "field_scenes")
    return FS.evi_cells(read_table(spark, root, "field_pixels"), scenes), scenes


def field_evi_stats(spark: SparkSession, root: str) -> DataFrame:
    """EVI inside each live field, per scene."""
    cells, _ = _cells(spark, root)
    return FS.field_evi_stats(read_table(spark, root, "fields"), cells)


def evi_time_series(spark: SparkSession, root: str) -> DataFrame:
    """Each live field's EVI in order of time, with the change between clear scenes."""
    return FS.evi_time_series(field_evi_stats(spark, root), read_table(spark, root, "field_scenes"))


def country_evi_report(spark: SparkSession, root: str) -> DataFrame:
    """EVI of all live fields per country and month."""
    regions = SP.fields_in_regions(read_table(spark, root, "fields"), read_table(spark, root, "countries"))
    return FS.country_report(field_evi_stats(spark, root), regions, read_table(spark, root, "field_scenes"))


def sensor_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How the EVI of each two satellites agrees on cells that both saw on one day."""
    return FS.sensor_agreement(*_cells(spark, root))


def observing_days(indexes: dict[str, DataFrame], fields: DataFrame, wrs: DataFrame, mgrs: DataFrame,
                   start_day: dt.date, end_day: dt.date, cloud_limit: float) -> DataFrame:
    """(field_id, day) of every usable scene whose grid cell meets the field."""
    def days(source: str, day, keys: list[str]) -> DataFrame:
        rows = C.max_cloud_cover(indexes[source].withColumn("day", day), cloud_limit)
        return C.in_date_range(rows, "day", start_day, end_day).select(*keys, "day").distinct()

    landsat = days("l7", F.to_date("sensing_time"), ["path", "row"]).union(days("l8", K.day_of_text("acquisitiondate"), ["path", "row"]))
    sentinel = days("sentinel", K.day_of_text("sensing_time"), ["mgrs_tile"])
    tiles = SP.intersecting_pairs(SP.distinct_live_fields(fields), ["field_id"],
                                  mgrs.select(F.col("tile_name").alias("mgrs_tile"), "geom_wkt"), ["mgrs_tile"])
    return (SP.field_cells(fields, wrs).join(landsat.distinct(), ["path", "row"]).select("field_id", "day")
            .union(tiles.join(sentinel, "mgrs_tile").select("field_id", "day")))


def field_observation_gaps(spark: SparkSession, root: str, start_day: dt.date = START_DAY, end_day: dt.date = END_DAY,
                           cloud_limit: float = C.DEFAULT_CLOUD_LIMIT) -> DataFrame:
    """The longest time in which no satellite delivered a usable scene of each live field."""
    indexes = read_indexes(spark, root)
    indexes["l7"] = C.only_spacecraft(indexes["l7"])
    fields, wrs, mgrs = (read_table(spark, root, n) for n in ("fields", "wrs_cells", "mgrs_tiles"))
    seen = observing_days(indexes, fields, wrs, mgrs, start_day, end_day, cloud_limit)
    return FS.observation_gaps(seen, fields, start_day, end_day)


def unpublished_scenes(lines: DataFrame, objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Complete scenes of any manifest run without a published granule, with the runs that asked for them.

    A folder name too short to give a granule name counts as not published.
    """
    folder = K.last_segment(K.url_parts("url")["prefix"])
    fields = F.when(F.col("source") == "l8", 4).when(F.col("source") == "sentinel", 6).otherwise(1)
    name = F.when(F.size(F.split(folder, "_")) >= fields, F.lower(K.granule_name_by_source("source", folder)))
    asked = VAL.run_checks(lines, objects).where("valid").groupBy("source", "url").agg(
        F.min("run_day").alias("first_run_day"), F.max("run_day").alias("last_run_day"), F.countDistinct("run_day").alias("runs"))
    done = ledger.where(F.col("location").isNotNull()).select(F.lower(K.file_name("location")).alias("granule")).distinct()
    return cut_lineage(asked).withColumn("granule", name).join(done, "granule", "left_anti").drop("granule")


def scene_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Complete scenes that were asked for and never published."""
    return unpublished_scenes(*(read_table(spark, root, n) for n in ("manifest_lines", "bucket_objects", "granule_ledger")))
