"""Streams: files arriving in several batches, repeated rows and a restart from the checkpoint."""

import tempfile

from pyspark.sql import functions as F

from verdure.operators import validation as VAL
from verdure.plans import define as D
from verdure.plans.catalog import END_DAY, START_DAY
from verdure.sources.tables import read_table
from verdure.streaming import completeness as SC
from verdure.streaming import new_scenes as NS


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_new_scenes_once_across_restart(spark, root):
    fields, countries, wrs, ledger, l8 = (read_table(spark, root, n) for n in
                                          ("fields", "countries", "wrs_cells", "granule_ledger", "l8_index"))
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land = f"{base}/landing"
    first = l8.filter(F.col("path") % 2 == 0)
    second = l8.filter(F.col("path") % 2 == 1).unionByName(first.limit(20))
    _land(first, land, "part1")
    args = (spark, f"{land}/*/*.parquet", fields, countries, wrs, lambda: ledger, f"{base}/sink", f"{base}/ck",
            START_DAY, END_DAY)
    NS.start_new_scenes_stream(*args, continents=["SA"], max_files_per_trigger=1).awaitTermination()
    after_first = NS.emitted(spark, f"{base}/sink").count()
    _land(second, land, "part2")
    NS.start_new_scenes_stream(*args, continents=["SA"], max_files_per_trigger=1).awaitTermination()
    got = [r.download_url for r in NS.emitted(spark, f"{base}/sink").collect()]
    want = {r.download_url for r in D.define_image_set("l8", l8, fields, countries, wrs, ledger, START_DAY, END_DAY,
                                                       continents=["SA"]).collect()}
    assert len(got) == len(set(got)), "a url was emitted twice"
    assert set(got) == want and after_first <= len(want)


def test_completeness_matches_batch_after_restart(spark, root):
    lines, objects = read_table(spark, root, "manifest_lines"), read_table(spark, root, "bucket_objects")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land = f"{base}/landing"
    _land(objects.filter(F.length("key") % 2 == 0), land, "part1")
    SC.start_completeness_stream(spark, f"{land}/*/*.parquet", lines, f"{base}/state", f"{base}/ck").awaitTermination()
    _land(objects.filter(F.length("key") % 2 == 1), land, "part2")
    SC.start_completeness_stream(spark, f"{land}/*/*.parquet", lines, f"{base}/state", f"{base}/ck").awaitTermination()
    got = {(r.source, r.run_day, r.url): (r.band_files, r.has_metadata, r.valid)
           for r in SC.current_completeness(spark, lines, f"{base}/state").collect()}
    batch = VAL.run_checks(lines, objects)
    want = {(r.source, r.run_day, r.url): (r.band_files, r.has_metadata, r.valid) for r in batch.collect()}
    assert got == want
