"""Publishing finished granules and keeping the processed ledger.

Publishing writes granule data first (partitioned by processing month and
scene, replacing only those partitions), then appends the ledger rows that are
not there yet.  A rerun or a restart after a failure therefore rewrites the
same partitions and adds no ledger row twice, and a scene can never be in the
ledger without its data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.functions import keys as K
from verdure.operators import catalog as C
from verdure.operators import vegetation as V
from verdure.session import cut_lineage

LEDGER_COLUMNS = ("scene_id", "source", "location", "capture_date")


def granule_summary(masked: DataFrame, meta: DataFrame, run_day: dt.date, root: str) -> DataFrame:
    """One row per scene of ``meta``: ledger location, capture date and pixel counts."""
    names = V.granule_names(meta)
    counts = masked.groupBy("scene_id").agg(F.count(F.lit(1)).alias("pixel_rows"),
                                            F.count("evi").alias("valid_pixels"))
    month = f"{run_day:%Y%m}"
    m = meta.select("scene_id", F.to_date("acquired_at").alias("capture_date")).distinct()
    out = names.join(m, "scene_id").join(counts, "scene_id", "left")
    return out.select("scene_id", "source",
                      F.concat(F.lit(f"{root.rstrip('/')}/{month}/"), F.col("granule_name")).alias("location"),
                      "capture_date", F.coalesce("pixel_rows", F.lit(0)).cast("long").alias("pixel_rows"),
                      F.coalesce("valid_pixels", F.lit(0)).cast("long").alias("valid_pixels"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def publish_granules(masked: DataFrame, meta: DataFrame, run_day: dt.date, root: str,
                     store: str) -> tuple[DataFrame, DataFrame]:
    """Write granule data and ledger rows; return (summary, errors).

    ``store`` holds ``granules`` (masked EVI partitioned by month and scene), ``ledger`` and ``errors``, the
    scenes of this run without pixel rows, which get no ledger row.  The pixels are computed once: counts are
    taken from the written granules.
    """
    spark = masked.sparkSession
    month = f"{run_day:%Y%m}"
    data = masked.withColumn("month", F.lit(month))
    (V.spread_by_block(data).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month", "scene_id").parquet(f"{store}/granules"))
    written = spark.read.schema(data.schema).parquet(f"{store}/granules").where(F.col("month") == month)
    summary = cut_lineage(granule_summary(written, meta, run_day, root))
    published = summary.filter(F.col("pixel_rows") > 0).select(*LEDGER_COLUMNS)
    ledger_path = f"{store}/ledger"
    if _exists(spark, ledger_path):
        have = spark.read.parquet(ledger_path).select("scene_id", "location")
        published = published.join(have, ["scene_id", "location"], "left_anti").select(*LEDGER_COLUMNS)
    published.write.mode("append").parquet(ledger_path)
    errors = summary.filter(F.col("pixel_rows") == 0).select(
        "scene_id", F.lit("scene has no pixel rows").alias("error"))
    errors.write.mode("overwrite").parquet(f"{store}/errors")
    return summary, errors


def merge_ledger(imported: DataFrame, published: DataFrame) -> DataFrame:
    """One current row per (source, scene_id) from the imported and newly published granules.

    ``imported``: ledger_scene_ids rows; ``published``: rows with ``location``
    and ``capture_date``.  The latest capture date wins (NULL last), ties to
    the smaller location; ``publications`` counts distinct locations.
    """
    old = imported.filter(F.col("scene_id").isNotNull()).select("source", "scene_id", "location", "capture_date")
    new = published.select("location", "capture_date").withColumn(
        "_p", K.ledger_source_and_scene(K.file_name("location"))).select(
        F.col("_p.source").alias("source"), F.col("_p.scene_id").alias("scene_id"), "location", "capture_date")
    cand = old.unionByName(new.filter(F.col("scene_id").isNotNull()))
    key = F.struct(F.col("capture_date").isNull().alias("no_date"),
                   (-F.datediff(F.col("capture_date"), F.lit("1970-01-01"))).alias("neg_day"),
                   F.col("location"))
    agg = cand.groupBy("source", "scene_id").agg(
        F.min_by(F.struct("location", "capture_date"), key).alias("w"),
        F.countDistinct("location").alias("publications"))
    return agg.select("source", "scene_id", F.col("w.location").alias("location"),
                      F.col("w.capture_date").alias("capture_date"), "publications")


def write_merged_ledger(merged: DataFrame, path: str) -> None:
    """Replace the merged ledger table (keyed by source and scene); rerunning gives the same table."""
    merged.repartition("source", "scene_id").write.mode("overwrite").partitionBy("source").parquet(path)
