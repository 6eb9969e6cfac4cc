"""Manifests and object listings as DataFrames."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.functions import keys as K
from verdure.session import ship_package


# Rows that a task holds before it passes them on, and how deep folders are opened before the tasks share them.
LISTED_ROWS = 10_000
SHARED_LEVELS = 3


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """A headerless one-column manifest (one scene url per line) as ``download_url``."""
    return spark.read.schema("download_url string").option("header", False).csv(path)


def manifest_path(root: str, source: str, run_day: dt.date) -> str:
    """Folder of a source's manifest for one UTC run day."""
    return f"{root.rstrip('/')}/{K.check_source(source)}/{run_day:%Y%m%d}"


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """(bucket, key, size, updated) of every file under ``root`` (``scheme://bucket/prefix``).

    Every file counts, also empty ones and those whose names Spark's own sources skip.  The
    tasks list the folders in parallel and pass on what they find in small batches; file contents are never read.
    """
    ship_package(spark)
    store, top = _file_system(root)
    entries = store.get_file_info(FileSelector(top))
    prefix = root.split("://")[0] + "://" if "://" in root else "file://"
    schema = "path string, single boolean, size long, updated timestamp"
    found = spark.createDataFrame([(e.path, e.is_file, e.size, e.mtime) for e in entries], schema)

    def opened(levels: int | None):
        """Replaces folders by what they hold, ``levels`` deep or down to the files."""
        def walk(batches):
            own, _ = _file_system(root)
            for pdf in batches:
                files, folders = [], []
                for row in pdf.itertuples(index=False):
                    (files if row.single else folders).append(tuple(row))
                folders = [(row[0], 0) for row in folders]
                while folders:
                    folder, depth = folders.pop()
                    for f in own.get_file_info(FileSelector(folder)):
                        if f.is_file or depth + 1 == levels:
                            files.append((f.path, f.is_file, f.size, f.mtime))
                        else:
                            folders.append((f.path, depth + 1))
                    if len(files) >= LISTED_ROWS:
                        yield pd.DataFrame(files, columns=["path", "single", "size", "updated"])
                        files = []
                yield pd.DataFrame(files, columns=["path", "single", "size", "updated"])
        return walk

    # A few top-level folders may hold everything, so the tasks share the folders some levels below.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for levels in (SHARED_LEVELS, None):
        found = found.repartition(tasks, "path").mapInPandas(opened(levels), schema)
    files = found.where("single")
    # Object stores name files bucket/key; a mounted file system has no bucket.
    bucket = F.lit("") if prefix == "file://" else F.substring_index("path", "/", 1)
    key = F.regexp_replace("path", "^/+" if prefix == "file://" else "^[^/]*/", "")
    return files.select(bucket.alias("bucket"), key.alias("key"), "size", F.col("updated").cast("timestamp_ntz").alias("updated"))


def _file_system(root: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(root if ":/" in root else f"file://{root}")
