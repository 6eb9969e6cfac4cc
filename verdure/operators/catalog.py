"""Catalog operators: filters over scene indexes, regions, fields and the ledger."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.functions import keys as K
from verdure.sources import scene_index as SI

DEFAULT_CLOUD_LIMIT = 60.0
DEFAULT_SINCE = dt.date(2018, 1, 1)


def only_spacecraft(l7: DataFrame, spacecraft: str = "LANDSAT_7") -> DataFrame:
    """Rows of the mixed Landsat index from one spacecraft; an unknown (NULL) spacecraft stays."""
    return l7.filter((F.col("spacecraft_id") == spacecraft) | F.col("spacecraft_id").isNull())


def in_date_range(df: DataFrame, day_col: str, start: dt.date, end: dt.date) -> DataFrame:
    """``start <= day < end``; a NULL day is dropped."""
    return df.filter((F.col(day_col) >= F.lit(start)) & (F.col(day_col) < F.lit(end)))


def max_cloud_cover(df: DataFrame, limit: float | None = DEFAULT_CLOUD_LIMIT) -> DataFrame:
    """``cloud_cover <= limit``; NULL cover fails, -1 (unknown) passes.  ``None`` disables the test."""
    if limit is None:
        return df
    return df.filter(F.col("cloud_cover") <= F.lit(float(limit)))


def region_predicate(continents: Sequence[str] | None, iso_codes: Sequence[str] | None):
    """Filter for countries given by exactly one non-empty list of codes."""
    if bool(continents) == bool(iso_codes):
        raise ValueError("give exactly one of continents or iso_codes, as a non-empty list")
    if continents:
        return F.col("continent").isin(list(continents))
    return F.col("l0_iso_code").isin(list(iso_codes))


def select_regions(countries: DataFrame, continents=None, iso_codes=None) -> DataFrame:
    return countries.filter(region_predicate(continents, iso_codes)).select(
        "l0_iso_code", "continent", "country_name", "geom_wkt")


def live_fields(fields: DataFrame) -> DataFrame:
    """Site and production fields whose deleted flag is exactly 'F'."""
    return fields.filter(F.col("layer").isin("site", "production") & (F.col("deleted") == "F"))


def l8_scene_ids(l8: DataFrame) -> DataFrame:
    """Landsat-8 index rows with their scene id ('l8', path, row, acquisition day)."""
    day = K.day_of_text("acquisitiondate")
    return l8.withColumn("scene_day", day).withColumn(
        "scene_id", K.scene_key("l8", K.grid_key("path", "row"), F.col("scene_day")))


def processed_ids(ledger: DataFrame, since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """Scene ids of the legacy ledger: first 16 characters of each granule file name.

    NULL locations and dates are ignored, so a single NULL cannot empty the
    anti join that uses this set.
    """
    return (ledger.filter(F.col("location").isNotNull() & (F.col("capture_date") >= F.lit(since)))
            .select(F.substring(K.file_name("location"), 1, 16).alias("scene_id")).distinct())


def processed_file_names(ledger: DataFrame, since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """Lower-cased granule file names of the ledger since a day."""
    return (ledger.filter(F.col("location").isNotNull() & (F.col("capture_date") >= F.lit(since)))
            .select(F.lower(K.file_name("location")).alias("granule_lc")).distinct())


def unprocessed_l8(l8: DataFrame, ledger: DataFrame, since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """Distinct Landsat-8 download urls whose scene id is not in the ledger."""
    rows = l8_scene_ids(l8).select("download_url", "scene_id")
    done = processed_ids(ledger, since)
    return rows.join(done, "scene_id", "left_anti").select("download_url", "scene_id").distinct()


def ledger_scene_ids(ledger: DataFrame) -> DataFrame:
    """Import the legacy ledger: source and scene id of each published granule."""
    rows = ledger.filter(F.col("location").isNotNull()).select("location", "capture_date").distinct()
    named = rows.withColumn("file_name", K.file_name("location"))
    parsed = named.withColumn("_p", K.ledger_source_and_scene(F.col("file_name")))
    return parsed.select("location", "capture_date", "file_name",
                         F.col("_p.source").alias("source"), F.col("_p.scene_id").alias("scene_id"))


def usable_scenes(indexes: dict[str, DataFrame]) -> DataFrame:
    """Normalised usable rows of every index, repeats kept (one row per input row)."""
    parts = [SI.normalise(SI.conform(df, src), src) for src, df in indexes.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.filter(F.col("url").isNotNull() & F.col("scene_day").isNotNull())


def distinct_scene_urls(indexes: dict[str, DataFrame]) -> DataFrame:
    """Distinct urls per source with index row counts and products per scene id."""
    rows = usable_scenes(indexes)
    per_url = rows.groupBy("source", "url").agg(
        F.first("scene_id").alias("scene_id"), F.count(F.lit(1)).alias("index_rows"))
    per_scene = per_url.groupBy("source", "scene_id").agg(F.count(F.lit(1)).alias("products_in_scene"))
    return per_url.join(per_scene, ["source", "scene_id"]).select(
        "source", "url", "scene_id", "index_rows", "products_in_scene")


def scenes_in_date_range(indexes: dict[str, DataFrame], start: dt.date, end: dt.date) -> DataFrame:
    """Index rows of every source whose scene day is in ``[start, end)``, repeats kept."""
    parts = []
    for src, df in indexes.items():
        c = SI.conform(df, src)
        parts.append(c.select(F.lit(src).alias("source"), SI.scene_url(src).alias("url"),
                              SI.scene_day(c, src).alias("scene_day")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return in_date_range(rows, "scene_day", start, end)
