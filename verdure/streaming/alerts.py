"""Keep alerts about sudden vegetation loss current while imagery streams in.

An alert says that a field's EVI fell sharply since the clear scene before it.  Pixels of a scene can arrive in
pieces and scenes in any order, so a late scene can raise alerts, change them or prove them wrong.

The store under ``store`` keeps, by number of the micro-batch that wrote them:

* ``pixels``, the rows received so far, by scene;
* ``stats``, the EVI of each field in each scene, counted anew for every scene that got pixels;
* ``alerts``, the whole table of alerts as it stood after the batch;
* ``versions``, one row for each batch that is complete.

A repeated batch overwrites what it wrote before, so nothing counts twice.  Readers take the alerts of the last
complete batch and never see a table that is missing or half written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from verdure.operators import field_series as FS
from verdure.operators import vegetation as V

ALERTS = ("field_id bigint, scene_id string, acquired_at timestamp_ntz, mean_evi double, "
          "previous_scene_id string, change double")
STATS = "field_id bigint, scene_id string, cells bigint, valid_cells bigint, mean_evi double, std_evi double"
DROP = 0.1


def _write(rows: DataFrame, path: str, *keys: str) -> None:
    """Replace exactly the partitions that ``rows`` has."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def last_version(spark: SparkSession, store: str, before: int | None = None) -> int | None:
    """The last complete batch, or the last one before a given batch."""
    versions = spark.read.schema("done boolean, batch bigint").parquet(f"{store}/versions")
    return versions.where(F.lit(True) if before is None else F.col("batch") < before).agg(F.max("batch")).first()[0]


def current_alerts(spark: SparkSession, store: str, before: int | None = None) -> DataFrame:
    """The alerts as they stood after the last complete batch."""
    every = spark.read.schema(f"{ALERTS}, batch bigint").parquet(f"{store}/alerts")
    return every.where(F.col("batch") == F.lit(last_version(spark, store, before))).drop("batch")


def current_stats(spark: SparkSession, store: str, number: int) -> DataFrame:
    """Per field and scene, the row that the latest batch up to ``number`` wrote for the scene."""
    rows = spark.read.schema(f"{STATS}, batch bigint").parquet(f"{store}/stats").where(F.col("batch") <= number)
    latest = F.max("batch").over(W.partitionBy("field_id", "scene_id"))
    return rows.withColumn("latest", latest).where("batch = latest").drop("batch", "latest")


def update(batch: DataFrame, number: int, fields: DataFrame, scenes: DataFrame, store: str, drop: float) -> None:
    """Take in one micro-batch of pixels and write the new state of the alerts."""
    spark = batch.sparkSession
    stamped = lambda rows: rows.withColumn("batch", F.lit(number).cast("long"))
    received = stamped(batch)
    # A scene's pixels are brought together first, or every task would write a file for each scene that it meets.
    _write(V.spread_by_block(received), f"{store}/pixels", "scene_id", "batch")
    pixels = spark.read.schema(received.schema).parquet(f"{store}/pixels").where(F.col("batch") <= number)
    # Scenes are folders of the store, so only those that this batch touched are read.
    touched = pixels.where(F.col("batch") == number).select("scene_id").distinct()
    cells = FS.evi_cells(pixels.drop("batch").join(touched, "scene_id", "left_semi"), scenes.join(touched, "scene_id", "left_semi"))
    _write(stamped(FS.field_evi_stats(fields, cells)), f"{store}/stats", "batch")

    stats = current_stats(spark, store, number)
    changed = spark.read.schema(f"{STATS}, batch bigint").parquet(f"{store}/stats").where(F.col("batch") == number).select("field_id").distinct()
    series = FS.evi_time_series(stats.join(changed, "field_id", "left_semi"), scenes)
    names = [name.split()[0] for name in ALERTS.split(", ")]
    new = series.where(F.col("change") <= -drop).select(*names)
    kept = current_alerts(spark, store, before=number).join(changed, "field_id", "left_anti").select(*names)
    _write(stamped(kept.unionByName(new)), f"{store}/alerts", "batch")
    _write(stamped(spark.range(1).select(F.lit(True).alias("done"))), f"{store}/versions", "batch")


def start_alert_stream(spark: SparkSession, pixels_glob: str, fields: DataFrame, scenes: DataFrame, store: str, checkpoint: str,
                       drop: float = DROP, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the stream over pixel files; ``current_alerts`` reads its result at any time."""
    for name, columns in (("stats", STATS), ("alerts", ALERTS), ("versions", "done boolean")):
        # Appending no rows makes the folder without touching what an earlier run left.
        spark.createDataFrame([], f"{columns}, batch bigint").write.mode("append").partitionBy("batch").parquet(f"{store}/{name}")
    reader = spark.readStream.schema(spark.read.parquet(pixels_glob).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(pixels_glob).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, number: update(batch, number, fields, scenes, store, drop)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
