"""Validation and download-planning jobs over manifests and the object listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.operators import transfer as TR
from verdure.operators import validation as VAL
from verdure.plans.sql import trim_sql
from verdure.session import cut_lineage, job_store
from verdure.sources.tables import read_table

DATA_ROOT = "/data/scenes"
INCLUDE = r"\.TIF$"
EXCLUDE = r"_B8\.TIF$"


def _load(spark: SparkSession, root: str):
    return read_table(spark, root, "manifest_lines"), read_table(spark, root, "bucket_objects")


# ---------------------------------------------------------------- reference SQL

_STORE = r"^(gs|s3)://([^/]+)(/(.*))?$"
_WEB = r"^https://[^/]+/([^/]+)/(.+)/index\.html$"


def _urls_sql(latest_only: bool) -> str:
    src = "manifest_lines"
    if latest_only:
        src = ("(SELECT * FROM manifest_lines l WHERE object_generation = (SELECT max(object_generation) "
               "FROM manifest_lines x WHERE x.source = l.source AND x.run_day = l.run_day))")
    return f"""
SELECT source, run_day, object_generation, line_no, url,
  CASE WHEN regexp_matches(url, '{_STORE}') THEN regexp_extract(url, '{_STORE}', 1)
       WHEN regexp_matches(url, '{_WEB}') THEN 'https' END AS scheme,
  CASE WHEN regexp_matches(url, '{_STORE}') THEN regexp_extract(url, '{_STORE}', 2)
       WHEN regexp_matches(url, '{_WEB}') THEN regexp_extract(url, '{_WEB}', 1) END AS bucket,
  CASE WHEN regexp_matches(url, '{_STORE}') THEN regexp_replace(regexp_extract(url, '{_STORE}', 4), '/+$', '')
       WHEN regexp_matches(url, '{_WEB}') THEN regexp_extract(url, '{_WEB}', 2) END AS prefix
FROM (SELECT *, {trim_sql("split_part(line, ',', 1)")} AS url FROM {src})
WHERE url <> '' AND url <> 'download_url'
"""


def _checks_sql(urls: str) -> str:
    """Per (source, url) checks in DuckDB, with the band patterns applied literally."""
    return f"""
WITH u AS (SELECT DISTINCT source, url, bucket, prefix FROM ({urls})),
j AS (SELECT u.*, o.key FROM u LEFT JOIN bucket_objects o
        ON o.bucket = u.bucket AND starts_with(o.key, u.prefix || '/')),
f AS (SELECT source, url, key,
        key IS NOT NULL AND CASE source
          WHEN 'l8' THEN regexp_matches(key, 'B([1-7]|9|1[0-1]).TIF$')
          WHEN 'l7' THEN regexp_matches(key, '(B[1-5])|(B6_VCID_[1-2])|(B[7-8]).TIF$') AND NOT contains(key, '.gz')
          WHEN 'sentinel' THEN regexp_matches(key, '\\Q' || prefix || '\\E/GRANULE/.*?/IMG_DATA/.*?(B0[1-8].jp2)|(B8A.jp2)|(B09.jp2)|(B1[0-2].jp2)$')
        END AS band,
        key IS NOT NULL AND CASE source
          WHEN 'l8' THEN ends_with(key, '_MTL.txt')
          WHEN 'l7' THEN key = prefix || '/' || regexp_extract(prefix, '[^/]*$') || '_MTL.txt'
          WHEN 'sentinel' THEN key = prefix || '/INSPIRE.xml'
        END AS meta
      FROM j),
a AS (SELECT source, url, CAST(count(*) FILTER (band) AS INTEGER) AS band_files,
             coalesce(bool_or(meta), false) AS has_metadata FROM f GROUP BY source, url)
SELECT *, CASE source WHEN 'l7' THEN 9 WHEN 'l8' THEN 10 WHEN 'sentinel' THEN 13 END AS expected FROM a
"""


def _run_sql(source: str) -> str:
    urls = _urls_sql(True)
    return (f"SELECT * FROM ({urls}) WHERE source = '{source}' AND run_day = "
            f"(SELECT max(run_day) FROM ({urls}) WHERE source = '{source}')")


def _validate_sql(source: str) -> str:
    return (f"SELECT url, band_files, has_metadata, band_files = expected AND has_metadata AS valid "
            f"FROM ({_checks_sql(_run_sql(source))})")


# --------------------------------------------------------------------- jobs

def split_urls(spark: SparkSession, root: str) -> DataFrame:
    """Bucket and folder prefix of every distinct manifest url."""
    return VAL.split_urls(read_table(spark, root, "manifest_lines"))


SPLIT_URLS_SQL = f"SELECT DISTINCT url, scheme, bucket, prefix FROM ({_urls_sql(False)})"


def filter_objects(spark: SparkSession, root: str) -> DataFrame:
    """Listed GeoTIFF objects, panchromatic bands left out."""
    return VAL.filter_objects(read_table(spark, root, "bucket_objects"), INCLUDE, EXCLUDE)


FILTER_OBJECTS_SQL = f"""
SELECT bucket, key, size FROM bucket_objects
WHERE regexp_matches(key, '{INCLUDE}') AND NOT regexp_matches(key, '{EXCLUDE}')
"""


def scene_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every manifest url with the objects inside its scene folder."""
    lines, objects = _load(spark, root)
    return VAL.scene_objects(VAL.manifest_urls(lines, latest_only=False), objects)


SCENE_OBJECTS_SQL = f"""
WITH u AS (SELECT DISTINCT url, bucket, prefix FROM ({_urls_sql(False)}))
SELECT u.url, o.key, o.size FROM u LEFT JOIN bucket_objects o
  ON o.bucket = u.bucket AND starts_with(o.key, u.prefix || '/')
"""


def band_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Band-file counts of every manifest url against the expected count."""
    return VAL.band_completeness(*_load(spark, root))


BAND_COMPLETENESS_SQL = (f"SELECT source, url, band_files, expected, band_files = expected AS complete "
                         f"FROM ({_checks_sql(_urls_sql(False))})")


def has_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Whether every manifest url has its source's metadata file."""
    return VAL.has_metadata(*_load(spark, root))


HAS_METADATA_SQL = f"SELECT source, url, has_metadata FROM ({_checks_sql(_urls_sql(False))})"


def missing_bands(spark: SparkSession, root: str) -> DataFrame:
    """Missing bands and stray band copies of every manifest url."""
    return VAL.missing_bands(*_load(spark, root))


def split_valid(spark: SparkSession, root: str) -> DataFrame:
    """Valid and invalid url counts per manifest run."""
    return VAL.split_valid(*_load(spark, root))


SPLIT_VALID_SQL = f"""
WITH r AS (SELECT DISTINCT source, run_day, url FROM ({_urls_sql(True)})),
c AS ({_checks_sql(_urls_sql(True))})
SELECT r.source, r.run_day, count(*) AS distinct_urls,
       count(*) FILTER (c.band_files = c.expected AND c.has_metadata) AS valid_urls,
       count(*) FILTER (NOT (c.band_files = c.expected AND c.has_metadata)) AS invalid_urls
FROM r JOIN c USING (source, url) GROUP BY r.source, r.run_day
"""


def classify_bands(spark: SparkSession, root: str) -> DataFrame:
    """Band, role and stack position of every listed band file."""
    return VAL.classify_bands(read_table(spark, root, "bucket_objects"))


def check_manifest_lines(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of every manifest line for the 'url,cloud_cover' form.

    The verdict of each file goes to the table ``manifest-files``: a file fails if one of its lines does.
    """
    checked = VAL.check_manifest_lines(read_table(spark, root, "manifest_lines"))
    VAL.manifest_file_verdicts(checked).write.mode("overwrite").parquet(job_store(spark, "manifest-files", root))
    return checked


CHECK_MANIFEST_LINES_SQL = f"""
WITH s AS (SELECT *, string_split(line, ',') AS parts FROM manifest_lines),
v AS (SELECT *, len(parts) = 2 AS two,
        coalesce(regexp_full_match({trim_sql('parts[2]')}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
          AS num FROM s)
SELECT source, run_day, object_generation, line_no, two AND num AS valid,
       CASE WHEN NOT two THEN 'fields' WHEN NOT num THEN 'number' END AS reason FROM v
"""


def _validated(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Check the latest run of ``source`` and write its lists of valid and invalid urls."""
    lines, objects = _load(spark, root)
    checks = cut_lineage(VAL.validate_run(lines, objects, source))
    urls = VAL.manifest_urls(lines.filter(F.col("source") == source), latest_only=True)
    run_day = urls.agg(F.max("run_day")).first()[0]
    if run_day is not None:
        write_run_lists(checks, job_store(spark, "run-lists", root), source, run_day)
    return checks


def validate_l8_scenes(spark: SparkSession, root: str) -> DataFrame:
    """Checks of the latest Landsat-8 manifest run."""
    return _validated(spark, root, "l8")


def validate_l7_scenes(spark: SparkSession, root: str) -> DataFrame:
    """Checks of the latest Landsat-7 manifest run."""
    return _validated(spark, root, "l7")


def validate_sentinel_scenes(spark: SparkSession, root: str) -> DataFrame:
    """Checks of the latest Sentinel-2 manifest run."""
    return _validated(spark, root, "sentinel")


VALIDATE_L8_SCENES_SQL = _validate_sql("l8")
VALIDATE_L7_SCENES_SQL = _validate_sql("l7")
VALIDATE_SENTINEL_SCENES_SQL = _validate_sql("sentinel")


def _plan_sql(source: str) -> str:
    run = _run_sql(source)
    valid = f"SELECT url FROM ({_checks_sql(run)}) WHERE band_files = expected AND has_metadata"
    base = f"""
WITH s AS (SELECT DISTINCT url, bucket, prefix FROM ({run}) WHERE url IN ({valid})),
o AS (SELECT s.url, s.prefix, b.bucket, b.key, b.size FROM s JOIN bucket_objects b
        ON b.bucket = s.bucket AND starts_with(b.key, s.prefix || '/'))
"""
    if source == "l8":
        return base + f"""
SELECT url, bucket, key, size,
       '{DATA_ROOT}/l8/' || string_split(url, '/')[-2] || '/' || regexp_extract(key, '[^/]*$') AS dest_path
FROM o WHERE NOT regexp_matches(key, '{TR.L8_NO_DOWNLOAD}')
"""
    return base + f"""
SELECT url, bucket, key, size,
       '{DATA_ROOT}/{source}/' || CASE WHEN contains(prefix, '/')
         THEN substr(key, length(regexp_extract(prefix, '^(.*)/[^/]*$', 1)) + 2) ELSE key END AS dest_path
FROM o
"""


def plan_l8_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Destinations of the valid Landsat-8 scene files of the latest run."""
    return TR.plan_run(*_load(spark, root), "l8", DATA_ROOT)


def plan_l7_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Destinations of the valid Landsat-7 scene files of the latest run."""
    return TR.plan_run(*_load(spark, root), "l7", DATA_ROOT)


def plan_sentinel_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Destinations of the valid Sentinel-2 product files of the latest run."""
    return TR.plan_run(*_load(spark, root), "sentinel", DATA_ROOT)


PLAN_L8_DOWNLOADS_SQL = _plan_sql("l8")
PLAN_L7_DOWNLOADS_SQL = _plan_sql("l7")
PLAN_SENTINEL_DOWNLOADS_SQL = _plan_sql("sentinel")


def reconcile_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Expected against planned scenes per manifest run."""
    return TR.reconcile(*_load(spark, root), DATA_ROOT)


def write_run_lists(checks: DataFrame, out_root: str, source: str, run_day: str) -> None:
    """Write the valid and invalid url lists of a run as headerless one-column manifests."""
    valid, invalid = VAL.split_valid_lists(checks)
    for name, df in (("valid", valid), ("invalid", invalid)):
        (df.withColumnRenamed("url", "download_url").write.mode("overwrite")
         .csv(f"{out_root}/{name}/source={source}/run_day={run_day}"))

