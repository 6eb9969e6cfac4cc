"""Streaming jobs run to completion over the tables as they stand (``availableNow``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdure.plans.catalog import END_DAY, START_DAY
from verdure.session import scratch_path
from verdure.sources.tables import read_table
from verdure.streaming import alerts as SA
from verdure.streaming import completeness as SC
from verdure.streaming import new_scenes as NS


def stream_new_scenes(spark: SparkSession, root: str) -> DataFrame:
    """Incremental Landsat-8 selection for South America; returns the emitted manifest."""
    fields, countries, wrs = (read_table(spark, root, n) for n in ("fields", "countries", "wrs_cells"))
    base = scratch_path(spark, "new-scenes")
    q = NS.start_new_scenes_stream(spark, f"{root.rstrip('/')}/l8_index.parquet*", fields, countries, wrs,
                                   lambda: read_table(spark, root, "granule_ledger"),
                                   f"{base}/manifest", f"{base}/checkpoint", START_DAY, END_DAY, continents=["SA"])
    q.awaitTermination()
    return NS.emitted(spark, f"{base}/manifest")


def stream_scene_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Band counts and validity of every manifest url after the listing has streamed in."""
    lines = read_table(spark, root, "manifest_lines")
    base = scratch_path(spark, "completeness")
    q = SC.start_completeness_stream(spark, f"{root.rstrip('/')}/bucket_objects.parquet*", lines,
                                     f"{base}/state", f"{base}/checkpoint")
    q.awaitTermination()
    return SC.current_completeness(spark, lines, f"{base}/state")


def stream_evi_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Fields whose vegetation fell sharply between clear scenes, after all imagery has streamed in."""
    base = scratch_path(spark, "evi-alerts")
    fields, scenes = read_table(spark, root, "fields"), read_table(spark, root, "field_scenes")
    q = SA.start_alert_stream(spark, f"{root.rstrip('/')}/field_pixels.parquet*", fields, scenes, f"{base}/state", f"{base}/checkpoint")
    q.awaitTermination()
    return SA.current_alerts(spark, f"{base}/state")
