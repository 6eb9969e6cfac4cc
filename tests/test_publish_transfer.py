"""Publishing is rerunnable; the ledger merge is idempotent; copies log failures and continue."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from verdure.operators import catalog as C
from verdure.operators import publish as PB
from verdure.operators import vegetation as V
from verdure.plans import process
from verdure.sources.tables import read_table


def test_publish_twice_adds_no_ledger_rows(spark, root):
    pixels, meta = read_table(spark, root, "pixels"), read_table(spark, root, "scene_meta")
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    masked = V.masked_evi(pixels, meta)
    day = dt.date(2020, 2, 3)
    s1, _ = PB.publish_granules(masked, meta, day, "/pub", store)
    first = sorted(tuple(r) for r in spark.read.parquet(f"{store}/ledger").collect())
    s2, errors = PB.publish_granules(masked, meta, day, "/pub", store)
    second = sorted(tuple(r) for r in spark.read.parquet(f"{store}/ledger").collect())
    assert first == second and len(first) == meta.count()
    assert sorted(tuple(r) for r in s1.collect()) == sorted(tuple(r) for r in s2.collect())
    assert errors.count() == 0
    assert all(r.location.startswith("/pub/202002/") for r in s1.collect())
    months = os.listdir(f"{store}/granules")
    assert months == ["month=202002"]


def test_scenes_without_pixels_are_recorded_and_not_published(spark, root):
    pixels, meta = read_table(spark, root, "pixels"), read_table(spark, root, "scene_meta")
    gone = meta.agg(F.min("scene_id")).first()[0]
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    masked = V.masked_evi(pixels.where(F.col("scene_id") != gone), meta)
    for _ in range(2):
        summary, _ = PB.publish_granules(masked, meta, dt.date(2020, 2, 3), "/pub", store)
        row = summary.where(F.col("scene_id") == gone).first()
        assert (row.pixel_rows, row.valid_pixels) == (0, 0) and row.location.startswith("/pub/202002/")
        assert [tuple(r) for r in spark.read.parquet(f"{store}/errors").collect()] == [(gone, "scene has no pixel rows")]
        ledger = [r.scene_id for r in spark.read.parquet(f"{store}/ledger").collect()]
        assert len(ledger) == meta.count() - 1 and gone not in ledger


def test_a_broken_scene_does_not_stop_the_others(spark, small_root):
    """One scene lies in no UTM zone and one has no pixels; the rest is published and archived."""
    pixels, meta = read_table(spark, small_root, "pixels"), read_table(spark, small_root, "scene_meta").where("source = 'l8'")
    ids = sorted(r.scene_id for r in meta.select("scene_id").collect())
    broken = meta.withColumn("epsg", F.when(F.col("scene_id") == ids[0], 4326).otherwise(F.col("epsg")))
    empty = broken.where(F.col("scene_id") == ids[1]).withColumn("scene_id", F.lit("LC08_L1TP_001001_20180101_20180101_01_T1"))
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = lambda: process.process_evi(pixels, broken.unionByName(empty), read_table(spark, small_root, "bucket_objects"), "l8",
                                      dt.date(2020, 2, 3), f"{base}/store", f"{base}/evi", f"{base}/archive")
    rows = {r.scene_id: r for r in run().collect()}
    assert {k: r.error for k, r in rows.items() if r.error} == {ids[0]: "no UTM zone of WGS84", "LC08_L1TP_001001_20180101_20180101_01_T1": "scene has no pixel rows"}
    done = {os.path.basename(r.location) for r in rows.values() if r.error is None}
    assert len(done) == len(ids) - 1
    assert set(os.listdir(f"{base}/evi/202002")) == set(os.listdir(f"{base}/archive/202002")) == done
    assert spark.read.parquet(f"{base}/store/errors").count() == 2


def test_merge_ledger_is_idempotent(spark, root):
    ledger = read_table(spark, root, "granule_ledger")
    pub = spark.createDataFrame([("/pub/202002/l812302420181117T000000_EVI.tif", dt.date(2030, 1, 1))],
                                "location string, capture_date date")
    imported = C.ledger_scene_ids(ledger)
    once = PB.merge_ledger(imported, pub)
    twice = PB.merge_ledger(imported, pub.unionByName(pub))
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect())
    r = once.filter(F.col("scene_id") == "l812302420181117").collect()[0]
    assert r.location == "/pub/202002/l812302420181117T000000_EVI.tif" and r.publications >= 1
    keys = once.groupBy("source", "scene_id").count().filter("count > 1").count()
    assert keys == 0
