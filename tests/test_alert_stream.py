"""The alert stream gives the batch result for any order of arrival, for repeated pixels and after a restart."""

import re
import tempfile

from pyspark.sql import functions as F

from verdure.plans import fields as jobs
from verdure.sources.tables import read_table
from verdure.streaming import alerts as SA

DROP = 0.0


def rows_of(alerts):
    return sorted((r.field_id, r.scene_id, str(r.acquired_at), round(r.mean_evi, 9), r.previous_scene_id, round(r.change, 9)) for r in alerts.collect())


def test_alerts_equal_the_batch_result(spark, small_root):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pixels, scenes = read_table(spark, small_root, "field_pixels"), read_table(spark, small_root, "field_scenes")
    series = jobs.evi_time_series(spark, small_root).where(F.col("change") <= -DROP)
    expected = rows_of(series)
    assert len(expected) > 3
    # Three deliveries cut scenes apart; the last one also repeats some rows of the first.
    part = F.pmod(F.xxhash64("scene_id", F.floor(F.col("py") / 40)), F.lit(3))
    for k in range(3):
        rows = pixels.where(part == k)
        rows = rows.union(pixels.where((part == 0) & (F.col("px") % 7 == 0))) if k == 2 else rows
        rows.coalesce(1).write.mode("append").parquet(f"{base}/in/{k}.parquet")

    def run(glob):
        SA.start_alert_stream(spark, glob, read_table(spark, small_root, "fields"), scenes, f"{base}/state", f"{base}/checkpoint",
                              drop=DROP, max_files_per_trigger=1).awaitTermination()
        return rows_of(SA.current_alerts(spark, f"{base}/state"))

    first = run(f"{base}/in/[01].parquet")
    assert first != expected, "the last delivery must matter"
    assert run(f"{base}/in/*.parquet") == expected
    assert run(f"{base}/in/*.parquet") == expected


def test_batches_do_not_broadcast_field_runs(spark, small_root, monkeypatch):
    plans = []
    monkeypatch.setattr(SA, "_write", lambda rows, path, *keys, write=SA._write: (plans.append(rows._jdf.queryExecution().executedPlan().toString()), write(rows, path, *keys)))
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fields, scenes = (read_table(spark, small_root, name) for name in ("fields", "field_scenes"))
    SA.start_alert_stream(spark, f"{small_root}/field_pixels.parquet*", fields, scenes, f"{base}/state", f"{base}/checkpoint").awaitTermination()
    joins = [join for plan in plans for join in re.findall(r"(\w+) \[gy#\w+, block#", plan)]
    assert joins and set(joins) == {"SortMergeJoin"}


def test_a_scene_is_stored_in_one_file_per_batch(spark, small_root):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fields, scenes, pixels = (read_table(spark, small_root, name) for name in ("fields", "field_scenes", "field_pixels"))
    pixels.repartition(6).write.parquet(f"{base}/in")
    SA.start_alert_stream(spark, f"{base}/in", fields, scenes, f"{base}/state", f"{base}/checkpoint").awaitTermination()
    stored = spark.read.parquet(f"{base}/state/pixels").select("scene_id", F.input_file_name()).distinct().groupBy("scene_id").count()
    assert {row["count"] for row in stored.collect()} == {1}
