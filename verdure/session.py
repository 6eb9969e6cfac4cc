"""Session helpers: storage folders, size-checked broadcasts, lineage cuts and values that are computed once."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Sides of at most this many bytes may be broadcast; a larger side is joined
# with a shuffle join (and adaptive execution may still broadcast it at run time).
BROADCAST_BYTES = 128 << 20


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must survive executor loss cut lineage with ``checkpoint()`` or
    write intermediate tables here.  The setting has to name storage every
    executor can reach; the library never falls back to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for the job")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def job_store(spark: SparkSession, job: str, data_root: str) -> str:
    """The folder for a job's outputs, the same in every run over one set of tables.

    A rerun meets and replaces what the run before it has written.
    """
    return f"{shared_dir(spark)}/{job}-{hashlib.sha256(data_root.encode()).hexdigest()[:12]}"


def mounted_path(path: str) -> str:
    """The path on a mounted file system; other stores are refused, as a plain copy can't reach them."""
    scheme, found, rest = path.partition(":/")
    if found and scheme != "file" and "/" not in scheme:
        raise OSError(f"no mounted file system for {path}")
    return "/" + rest.lstrip("/") if found and scheme == "file" else path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable, not local)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def barrier(value: Column) -> Column:
    """``value`` as a generated column: filters on it stay above the projections that it is computed from.

    Spark would otherwise move the filter below them and evaluate the whole formula once more for each use.
    """
    return F.explode_outer(F.array(value))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` only when the size of its rows, written as text, proves it small.

    Used for dimension-like sides (scene metadata, grid cells, countries).  The
    measurement is one cheap job over a small table; a side above the bound keeps a
    shuffle join, which adaptive execution can still turn into a broadcast or
    split for skew at run time.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("size")).first()["size"] or 0
    return F.broadcast(df) if size <= max_bytes else df


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas UDFs, ``mapInPandas``).

    Zips the installed package once per session and adds it with
    ``addPyFile``, the same mechanism as ``--py-files`` at submit time.
    """
    import os
    import tempfile
    import zipfile

    conf_key = "spark.verdure.shipped"
    if spark.conf.get(conf_key, "false") == "true":
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="verdure-pkg-")
    target = os.path.join(folder, "verdure.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for base, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(conf_key, "true")
