"""The jobs leave their tables and lists in the shared folder, and a rerun replaces them."""

from collections import Counter

from pyspark.sql import functions as F

from verdure.plans import catalog, define, imagery, validate
from verdure.session import job_store
from verdure.sources.manifests import manifest_path, read_manifest
from verdure.sources.tables import read_table


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_define_writes_the_manifest_of_the_day(spark, root):
    for job, source in ((define.define_l7_image_set, "l7"), (define.define_sentinel_image_set, "sentinel")):
        job(spark, root)
        urls = job(spark, root)
        written = read_manifest(spark, manifest_path(job_store(spark, "manifests", root), source, define.utc_run_day()))
        assert rows(written) == rows(urls) and urls.count() == urls.distinct().count() > 0


def test_validate_writes_valid_and_invalid_urls(spark, root):
    checks = validate.validate_l8_scenes(spark, root)
    store = job_store(spark, "run-lists", root)
    for name, wanted in (("valid", True), ("invalid", False)):
        written = spark.read.schema("url string").csv(f"{store}/{name}/source=l8/run_day=*")
        assert rows(written) == rows(checks.filter(F.col("valid") == wanted).select("url"))


def test_a_manifest_file_with_a_bad_line_fails(spark, root):
    lines = validate.check_manifest_lines(spark, root).collect()
    bad = {(r.source, r.run_day, r.object_generation) for r in lines if not r.valid}
    files = spark.read.parquet(job_store(spark, "manifest-files", root)).collect()
    assert {(r.source, r.run_day, r.object_generation) for r in files if not r.file_valid} == bad
    assert len(files) == len({(r.source, r.run_day, r.object_generation) for r in lines})


def test_ingest_keeps_unusable_rows_with_a_reason(spark, root):
    catalog.ingest_scene_indexes(spark, root)
    scenes = catalog.ingest_scene_indexes(spark, root)
    assert scenes.count() == scenes.select("source", "url").distinct().count() > 0
    quarantine = spark.read.parquet(f"{job_store(spark, 'scene-index', root)}/quarantine")
    assert quarantine.filter("reason is null").count() == 0


def test_masked_evi_is_written_by_scene(spark, root):
    masked = imagery.masked_evi(spark, root)
    pixels = read_table(spark, root, "pixels").select("scene_id", "px", "py").distinct()
    assert masked.count() == pixels.count()
    one = masked.select("scene_id").first()[0]
    folder = spark.read.parquet(f"{job_store(spark, 'masked-evi', root)}/scene_id={one}")
    assert folder.count() == pixels.filter(F.col("scene_id") == one).count()
