"""Keep each manifest url's band count and validity current while the listing streams in.

The object listing is a file stream; manifests are static.  Each arriving
object is matched to its scene folder by the same ancestor-folder equi join
as the batch validation, then a streaming aggregation keeps per-url band-file
counts and the metadata flag in checkpointed state.  Every trigger replaces
the current-state table, so a restart resumes from the checkpoint without
double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.operators import validation as VAL

OBJECT_SCHEMA = "bucket string, key string, size bigint, updated timestamp_ntz"


def manifest_url_table(lines: DataFrame) -> DataFrame:
    urls = VAL.manifest_urls(lines, latest_only=True)
    return urls.select("source", "run_day", "url", "bucket", "prefix").distinct()


def _flags(joined: DataFrame) -> DataFrame:
    band = F.coalesce(VAL._by_source(VAL.band_file_flag), F.lit(False))
    meta = F.coalesce(VAL._by_source(VAL.metadata_flag), F.lit(False))
    return joined.select("source", "run_day", "url", "key", band.alias("band"), meta.alias("meta"))


def start_completeness_stream(spark: SparkSession, objects_glob: str, lines: DataFrame, state_table: str,
                              checkpoint: str, available_now: bool = True,
                              max_files_per_trigger: int | None = None):
    """Start the stream; ``state_table`` always holds the per-url aggregate so far."""
    urls = manifest_url_table(lines)
    reader = spark.readStream.schema(OBJECT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    objects = reader.parquet(objects_glob)
    folders = VAL.object_folders(objects)
    ub = urls.select("source", "run_day", "url", F.col("bucket").alias("ub"), F.col("prefix"))
    joined = folders.join(F.broadcast(ub), (folders["bucket"] == ub["ub"]) & (folders["folder"] == ub["prefix"]))
    flags = _flags(joined)
    agg = flags.groupBy("source", "run_day", "url").agg(
        F.sum(F.col("band").cast("int")).alias("band_files"), F.max(F.col("meta").cast("int")).alias("meta"))

    def replace_state(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(state_table)

    writer = (agg.writeStream.outputMode("complete").foreachBatch(replace_state)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_completeness(spark: SparkSession, lines: DataFrame, state_table: str) -> DataFrame:
    """Per (source, run_day, url): band_files, has_metadata and valid from the current state."""
    urls = manifest_url_table(lines).select("source", "run_day", "url")
    state = spark.read.schema("source string, run_day string, url string, band_files bigint, meta int").parquet(
        state_table)
    out = urls.join(state, ["source", "run_day", "url"], "left")
    expected = (F.when(F.col("source") == "l7", 9).when(F.col("source") == "l8", 10)
                .when(F.col("source") == "sentinel", 13))
    bands = F.coalesce("band_files", F.lit(0)).cast("int")
    meta = F.coalesce(F.col("meta") == 1, F.lit(False))
    return out.select("source", "run_day", "url", bands.alias("band_files"), meta.alias("has_metadata"),
                      ((bands == expected) & meta).alias("valid"))
