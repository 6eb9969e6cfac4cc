"""Scene index sources: fixed schemas, positional reads and the normalised scenes table.

Each source publishes its own index layout.  The raw exports are gzipped CSV
with a header; they are read with the source's fixed schema, columns by
position (the header names are not trusted).  Gzip is not splittable, so a
production deployment converts each export to Parquet once and reads that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdure.functions import keys as K

L7_SCHEMA = T.StructType([
    T.StructField("scene_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("spacecraft_id", T.StringType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("date_acquired", T.StringType()),
    T.StructField("collection_number", T.StringType()),
    T.StructField("collection_category", T.StringType()),
    T.StructField("sensing_time", T.TimestampNTZType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("path", T.IntegerType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("cloud_cover", T.DoubleType()),
    T.StructField("north_lat", T.DoubleType()),
    T.StructField("south_lat", T.DoubleType()),
    T.StructField("west_lon", T.DoubleType()),
    T.StructField("east_lon", T.DoubleType()),
    T.StructField("total_size", T.LongType()),
    T.StructField("base_url", T.StringType()),
])

L8_SCHEMA = T.StructType([
    T.StructField("productid", T.StringType()),
    T.StructField("entityid", T.StringType()),
    T.StructField("acquisitiondate", T.StringType()),
    T.StructField("cloud_cover", T.DoubleType()),
    T.StructField("processinglevel", T.StringType()),
    T.StructField("path", T.IntegerType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("min_lat", T.DoubleType()),
    T.StructField("min_lon", T.DoubleType()),
    T.StructField("max_lat", T.DoubleType()),
    T.StructField("max_lon", T.DoubleType()),
    T.StructField("download_url", T.StringType()),
])

S2_SCHEMA = T.StructType([
    T.StructField("granule_id", T.StringType()),
    T.StructField("productid", T.StringType()),
    T.StructField("datatake_identifier", T.StringType()),
    T.StructField("mgrs_tile", T.StringType()),
    T.StructField("sensing_time", T.StringType()),
    T.StructField("total_size", T.LongType()),
    T.StructField("cloud_cover", T.DoubleType()),
    T.StructField("geometric_quality_flag", T.StringType()),
    T.StructField("generation_time", T.StringType()),
    T.StructField("north_lat", T.DoubleType()),
    T.StructField("south_lat", T.DoubleType()),
    T.StructField("west_lon", T.DoubleType()),
    T.StructField("east_lon", T.DoubleType()),
    T.StructField("base_url", T.StringType()),
])

INDEX_SCHEMA = {"l7": L7_SCHEMA, "l8": L8_SCHEMA, "sentinel": S2_SCHEMA}
INDEX_TABLE = {"l7": "l7_index", "l8": "l8_index", "sentinel": "s2_index"}

SCENES_SCHEMA = ("source", "url", "scene_id", "grid_key", "scene_day", "cloud_cover", "spacecraft")


def conform(df: DataFrame, source: str) -> DataFrame:
    """Rename and cast columns by position to the source's fixed schema."""
    schema = INDEX_SCHEMA[K.check_source(source)]
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{source} index has {len(df.columns)} columns, expected {len(schema.fields)}")
    return df.select([F.col(f"`{c}`").try_cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])


def read_scene_index(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Read a raw index export (CSV, optionally gzipped, with a header row).

    The fixed schema is applied by position; ``enforceSchema`` ignores header names.  Values are read as
    text and then cast, which also accepts times with a zone or more than six decimals; a value that
    does not fit its type becomes NULL.
    """
    schema = ", ".join(f"`{f.name}` string" for f in INDEX_SCHEMA[K.check_source(source)])
    rows = (spark.read.schema(schema).option("header", True).option("enforceSchema", True)
            .option("mode", "PERMISSIVE").csv(path))
    return conform(rows, source)


def scene_day(df: DataFrame, source: str):
    """The day a scene is filed under: sensing (l7), acquisition (l8), generation (sentinel)."""
    K.check_source(source)
    if source == "l7":
        return F.to_date(F.col("sensing_time"))
    if source == "l8":
        return K.day_of_text("acquisitiondate")
    return K.day_of_text("generation_time")


def scene_url(source: str):
    return F.col("download_url") if K.check_source(source) == "l8" else F.col("base_url")


def scene_grid(source: str):
    return F.col("mgrs_tile") if K.check_source(source) == "sentinel" else K.grid_key("path", "row")


def normalise(df: DataFrame, source: str) -> DataFrame:
    """Index rows in the common scenes layout, one output row per input row.

    Keeps the raw columns needed downstream (path and row for Landsat) in
    ``grid_key``; rows whose url or day is missing still appear, with NULLs, so
    the caller decides whether to quarantine them.
    """
    day = scene_day(df, source)
    grid = scene_grid(source)
    spacecraft = {"l7": F.col("spacecraft_id"), "l8": F.lit("LANDSAT_8"), "sentinel": F.lit(None).cast("string")}[source]
    return df.select(
        F.lit(source).alias("source"),
        scene_url(source).alias("url"),
        F.when(day.isNotNull(), K.scene_key(source, grid, day)).alias("scene_id"),
        grid.alias("grid_key"),
        day.alias("scene_day"),
        F.col("cloud_cover").cast("double").alias("cloud_cover"),
        spacecraft.alias("spacecraft"),
    )


def usable_reason(df: DataFrame):
    """Why a normalised row cannot be used, NULL when it can."""
    return (F.when(F.col("url").isNull(), F.lit("missing url"))
            .when(F.col("scene_day").isNull(), F.lit("day does not parse")))


def ingest(indexes: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Normalise and union the indexes; return (scenes, quarantine).

    ``scenes`` has one row per distinct (source, url): exact repeats collapse,
    while two products of one scene keep their own urls.  ``quarantine`` holds
    the unusable input rows with a reason.
    """
    parts = [normalise(conform(df, src), src) for src, df in indexes.items()]
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    flagged = allrows.withColumn("reason", usable_reason(allrows))
    scenes = flagged.filter(F.col("reason").isNull()).select(*SCENES_SCHEMA).distinct()
    quarantine = flagged.filter(F.col("reason").isNotNull())
    return scenes, quarantine


def write_scenes(scenes: DataFrame, quarantine: DataFrame, out_root: str) -> None:
    """Write the scenes table partitioned by source, replacing a previous run."""
    (scenes.write.mode("overwrite").partitionBy("source").parquet(f"{out_root}/scenes"))
    (quarantine.write.mode("overwrite").parquet(f"{out_root}/quarantine"))
