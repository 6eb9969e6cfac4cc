"""Select new Landsat-8 scenes as index files arrive.

The index is a file stream; the area-of-interest cells and the ledger are
static.  A stateful ``dropDuplicates`` on the url lets each qualifying url through once; its state
lives in the checkpoint, so a restart neither loses nor repeats urls.  The ledger is opened anew for
every micro-batch and used as it then stands.  Each batch writes a folder named by its number, which a
repeated batch overwrites, so the manifest has every url exactly once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.operators import catalog as C
from verdure.plans.define import aoi_cells
from verdure.sources.scene_index import L8_SCHEMA


def qualifying(rows: DataFrame, cells: DataFrame, start_day: dt.date, end_day: dt.date,
               cloud_limit: float = C.DEFAULT_CLOUD_LIMIT) -> DataFrame:
    """Index rows over the cells, in range and under the cloud limit (streaming-safe)."""
    r = rows.join(F.broadcast(cells), ["path", "row"], "left_semi")
    r = C.in_date_range(C.l8_scene_ids(r), "scene_day", start_day, end_day)
    return C.max_cloud_cover(r, cloud_limit).select("scene_id", "download_url")


def start_new_scenes_stream(spark: SparkSession, index_glob: str, fields: DataFrame, countries: DataFrame,
                            wrs: DataFrame, open_ledger: Callable[[], DataFrame], sink: str, checkpoint: str,
                            start_day: dt.date, end_day: dt.date, continents=None, iso_codes=None,
                            cloud_limit: float = C.DEFAULT_CLOUD_LIMIT, since: dt.date = C.DEFAULT_SINCE,
                            available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the stream; returns the ``StreamingQuery``.  Emitted urls are appended to ``sink``.

    ``open_ledger`` is called for every batch and returns the processed granules of that moment.
    """
    points = continents is not None and list(continents) == ["SA"]
    cells = aoi_cells(fields, countries, wrs, ["path", "row"], continents, iso_codes, points)
    reader = spark.readStream.schema(L8_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(index_glob)
    urls = qualifying(rows, cells, start_day, end_day, cloud_limit).dropDuplicates(["download_url"])

    def emit(batch: DataFrame, number: int) -> None:
        new = batch.join(C.processed_ids(open_ledger(), since), "scene_id", "left_anti").select("download_url")
        new.write.mode("overwrite").parquet(f"{sink}/batch={number}")

    writer = urls.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def emitted(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema("download_url string").parquet(sink).select("download_url")
