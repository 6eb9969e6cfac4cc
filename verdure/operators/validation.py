"""Validation: which manifest scenes have all their band files and metadata.

The reference lists each scene folder remotely, one call per URL.  Here the
whole object listing is one DataFrame: every object key is expanded to its
ancestor folders and equi-joined to the manifest's (bucket, folder) pairs, so
a folder matches only on a '/' boundary and the work is one join and one
aggregation however many scenes a run holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.functions import keys as K
from verdure.session import broadcast_if_small

EXPECTED_BANDS = {"l7": 9, "l8": 10, "sentinel": 13}
# Band-file patterns as the validation stage applies them (unanchored search).
L8_BAND_PATTERN = r"B([1-7]|9|1[0-1]).TIF$"
L7_BAND_PATTERN = r"(B[1-5])|(B6_VCID_[1-2])|(B[7-8]).TIF$"
L7_EXCLUDE = ".gz"
# Sentinel-2: "<prefix>/GRANULE/.*?/IMG_DATA/.*?(B0[1-8].jp2)|(B8A.jp2)|(B09.jp2)|(B1[0-2].jp2)$",
# split into its four alternatives; the first carries the scene folder.
S2_FIRST_ALT_TAIL = r"/IMG_DATA/.*B0[1-8].jp2"
S2_OTHER_ALTS = r"(B8A.jp2)|(B09.jp2)|(B1[0-2].jp2)$"

REQUIRED_BANDS = {
    "l8": ["B1", "B2", "B3", "B4", "B5", "B6", "B7", "B9", "B10", "B11"],
    "l7": ["B1", "B2", "B3", "B4", "B5", "B6_VCID_1", "B6_VCID_2", "B7", "B8"],
    "sentinel": ["B01", "B02", "B03", "B04", "B05", "B06", "B07", "B08", "B09", "B10", "B11", "B12", "B8A"],
}

MIRROR_SOURCE = {"orbit-l7-mirror": "l7", "orbit-l8-mirror": "l8", "orbit-s2-mirror": "sentinel"}


def manifest_urls(lines: DataFrame, latest_only: bool) -> DataFrame:
    """Urls of manifest lines with their bucket and folder prefix.

    ``latest_only`` keeps, per (source, run_day), the file with the largest
    object_generation (a later write replaces the manifest).  Empty urls and
    the header word are skipped.
    """
    df = lines
    if latest_only:
        latest = lines.groupBy("source", "run_day").agg(F.max("object_generation").alias("object_generation"))
        df = lines.join(latest, ["source", "run_day", "object_generation"], "left_semi")
    u = df.select("source", "run_day", "object_generation", "line_no", K.manifest_url("line").alias("url"))
    u = u.filter((F.col("url") != "") & (F.col("url") != "download_url"))
    return u.withColumn("_p", K.url_parts("url")).select(
        "source", "run_day", "object_generation", "line_no", "url",
        F.col("_p.scheme").alias("scheme"), F.col("_p.bucket").alias("bucket"), F.col("_p.prefix").alias("prefix"))


def split_urls(lines: DataFrame) -> DataFrame:
    return manifest_urls(lines, latest_only=False).select("url", "scheme", "bucket", "prefix").distinct()


def object_folders(objects: DataFrame) -> DataFrame:
    """Every object once per ancestor folder: (bucket, folder, key, size)."""
    parts = F.split(F.col("key"), "/")
    depth = F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1)))
    e = objects.select("bucket", "key", "size", parts.alias("parts"),
                       F.explode(depth).alias("d"), (F.size(parts) > 1).alias("nested"))
    return e.filter("nested").select("bucket", F.array_join(F.slice("parts", 1, F.col("d")), "/").alias("folder"),
                                     "key", "size")


def scene_objects(urls: DataFrame, objects: DataFrame) -> DataFrame:
    """Each url (bucket, prefix) with the objects under ``prefix + '/'``; urls without objects get NULLs."""
    u = urls.select("url", "bucket", "prefix").distinct()
    ub = u.filter(F.col("bucket").isNotNull()).select("url", F.col("bucket").alias("ub"), F.col("prefix").alias("up"))
    of = object_folders(objects)
    hits = of.join(broadcast_if_small(ub), (of["bucket"] == ub["ub"]) & (of["folder"] == ub["up"])).select(
        "url", "key", "size")
    return u.select("url").join(hits, "url", "left").select("url", "key", "size")


def band_file_flag(source: str):
    """Whether a scene object key counts as a band file of ``source``."""
    key = F.col("key")
    if source == "l8":
        return key.rlike(L8_BAND_PATTERN)
    if source == "l7":
        return key.rlike(L7_BAND_PATTERN) & ~key.contains(L7_EXCLUDE)
    at = F.expr("instr(key, concat(prefix, '/GRANULE/'))")
    tail = F.expr("substr(key, instr(key, concat(prefix, '/GRANULE/')) + length(prefix) + 9)")
    first = (at > 0) & tail.rlike(S2_FIRST_ALT_TAIL)
    return first | key.rlike(S2_OTHER_ALTS)


def metadata_flag(source: str):
    key = F.col("key")
    if source == "l8":
        return key.endswith("_MTL.txt")
    if source == "l7":
        return key == F.concat(F.col("prefix"), F.lit("/"), K.last_segment("prefix"), F.lit("_MTL.txt"))
    return key == F.concat(F.col("prefix"), F.lit("/INSPIRE.xml"))


def _by_source(fn):
    src = F.col("source")
    return (F.when(src == "l7", fn("l7")).when(src == "l8", fn("l8")).when(src == "sentinel", fn("sentinel")))


def url_checks(urls: DataFrame, objects: DataFrame) -> DataFrame:
    """Per distinct (source, url): band_files, has_metadata and valid under the source's rules."""
    u = urls.select("source", "url", "bucket", "prefix").distinct()
    so = scene_objects(u, objects)
    joined = u.join(so, "url", "left")
    band = F.coalesce(_by_source(band_file_flag), F.lit(False)) & F.col("key").isNotNull()
    meta = F.coalesce(_by_source(metadata_flag), F.lit(False)) & F.col("key").isNotNull()
    agg = joined.groupBy("source", "url").agg(F.count_if(band).cast("int").alias("band_files"),
                                              F.bool_or(meta).alias("has_metadata"))
    expected = (F.when(F.col("source") == "l7", F.lit(9)).when(F.col("source") == "l8", F.lit(10))
                .when(F.col("source") == "sentinel", F.lit(13)))
    return agg.select("source", "url", "band_files", F.coalesce("has_metadata", F.lit(False)).alias("has_metadata"),
                      ((F.col("band_files") == expected) & F.coalesce("has_metadata", F.lit(False))).alias("valid"),
                      expected.alias("expected"))


def validate_run(lines: DataFrame, objects: DataFrame, source: str, run_day: str | None = None) -> DataFrame:
    """Check one manifest run of ``source``; ``run_day=None`` takes the source's latest run."""
    K.check_source(source)
    urls = manifest_urls(lines.filter(F.col("source") == source), latest_only=True)
    if run_day is None:
        last = urls.agg(F.max("run_day").alias("run_day"))
        urls = urls.join(last, "run_day", "left_semi")
    else:
        urls = urls.filter(F.col("run_day") == run_day)
    return url_checks(urls, objects).select("url", "band_files", "has_metadata", "valid")


def split_valid_lists(checks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid and invalid url lists of a checked run; together they are its distinct urls."""
    return checks.filter("valid").select("url"), checks.filter(~F.col("valid")).select("url")


def run_checks(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Checks of every (source, run_day) manifest, latest write of each."""
    urls = manifest_urls(lines, latest_only=True)
    checks = url_checks(urls, objects)
    runs = urls.select("source", "run_day", "url").distinct()
    return runs.join(checks, ["source", "url"])


def split_valid(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Urls, valid and invalid ones of every run; a run whose manifest holds no url has zeros."""
    counts = run_checks(lines, objects).groupBy("source", "run_day").agg(
        F.count(F.lit(1)).alias("distinct_urls"), F.count_if("valid").alias("valid_urls"),
        F.count_if(~F.col("valid")).alias("invalid_urls"))
    runs = lines.select("source", "run_day").distinct()
    return runs.join(counts, ["source", "run_day"], "left").na.fill(0, ["distinct_urls", "valid_urls", "invalid_urls"])


def band_completeness(lines: DataFrame, objects: DataFrame) -> DataFrame:
    urls = manifest_urls(lines, latest_only=False)
    c = url_checks(urls, objects)
    return c.select("source", "url", "band_files", "expected",
                    (F.col("band_files") == F.col("expected")).alias("complete"))


def has_metadata(lines: DataFrame, objects: DataFrame) -> DataFrame:
    urls = manifest_urls(lines, latest_only=False)
    return url_checks(urls, objects).select("source", "url", "has_metadata")


def _band_name(source: str):
    key = F.col("key")
    if source in ("l7", "l8"):
        return F.regexp_extract(key, r"_(B[0-9]+(_VCID_[12])?)\.TIF$", 1)
    under = F.expr(r"substr(key, length(prefix) + 2) rlike '^GRANULE/[^/]+/IMG_DATA/'")
    return F.when(key.startswith(F.concat(F.col("prefix"), F.lit("/GRANULE/"))) & under,
                  F.regexp_extract(key, r"_(B(0[1-9]|1[0-2]|8A))\.jp2$", 1))


def missing_bands(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Per (source, url): required bands without a file, and band files beyond the first per band."""
    urls = manifest_urls(lines, latest_only=False).select("source", "url", "bucket", "prefix").distinct()
    joined = urls.join(scene_objects(urls, objects), "url", "left")
    band = _by_source(_band_name)
    req = {s: F.array(*[F.lit(b) for b in names]) for s, names in REQUIRED_BANDS.items()}
    required = (F.when(F.col("source") == "l7", req["l7"]).when(F.col("source") == "l8", req["l8"])
                .when(F.col("source") == "sentinel", req["sentinel"]))
    named = joined.withColumn("band", F.when(F.array_contains(required, band), band)).withColumn("required", required)
    agg = named.groupBy("source", "url").agg(
        F.collect_set("band").alias("present"), F.count("band").alias("band_named"),
        F.first("required").alias("required"))
    return agg.select("source", "url",
                      F.filter("required", lambda b: ~F.array_contains(F.col("present"), b)).alias("missing"),
                      (F.col("band_named") - F.size("present")).cast("int").alias("extra_files"))


OLDER_L7 = {"B10": "B1", "B20": "B2", "B30": "B3", "B40": "B4", "B50": "B5", "B61": "B6_VCID_1",
            "B62": "B6_VCID_2", "B70": "B7", "B80": "B8"}
CURRENT_L7 = ["B1", "B2", "B3", "B4", "B5", "B6_VCID_1", "B6_VCID_2", "B7", "B8"]


def classify_bands(objects: DataFrame) -> DataFrame:
    """Sensor band, role, stack position and (Landsat-7) naming layout of every band file."""
    from verdure.operators.raster import REFLECTIVE_STACK, THERMAL_STACK

    src_map = F.create_map(*[x for k, v in MIRROR_SOURCE.items() for x in (F.lit(k), F.lit(v))])
    df = objects.select("bucket", "key", F.try_element_at(src_map, F.col("bucket")).alias("source"))
    key = F.col("key")
    l8_raw = F.regexp_extract(key, r"_(B[0-9]+)\.TIF$", 1)
    l7_raw = F.regexp_extract(key, r"_(B([0-9]+|6_VCID_[12]))\.TIF$", 1)
    older = F.create_map(*[x for k, v in OLDER_L7.items() for x in (F.lit(k), F.lit(v))])
    l7_current = F.array_contains(F.array(*[F.lit(b) for b in CURRENT_L7]), l7_raw)
    l7_older = F.try_element_at(older, l7_raw)
    s2_raw = F.when(key.rlike(r"(^|/)IMG_DATA/"), F.regexp_extract(key, r"_(B([0-9]{2}|8A))\.jp2$", 1))
    band = (F.when(F.col("source") == "l8", F.when(l8_raw != "", l8_raw))
            .when(F.col("source") == "l7", F.when(l7_current, l7_raw).otherwise(l7_older))
            .when(F.col("source") == "sentinel", F.when(s2_raw != "", s2_raw)))
    layout = F.when(F.col("source") == "l7", F.when(l7_current, F.lit("current"))
                    .when(l7_older.isNotNull(), F.lit("older")))
    df = df.select("bucket", "key", "source", band.alias("band"), layout.alias("layout")).filter(
        F.col("band").isNotNull())
    thermal = ((F.col("source") == "l8") & F.col("band").isin("B10", "B11")) | (
        (F.col("source") == "l7") & F.col("band").isin("B6_VCID_1", "B6_VCID_2"))
    pan = F.col("source").isin("l7", "l8") & (F.col("band") == "B8")
    role = F.when(thermal, F.lit("thermal")).when(pan, F.lit("pan")).otherwise(F.lit("reflective"))

    def position(stacks):
        expr = None
        for s, names in stacks.items():
            arr = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
            p = F.array_position(arr, F.col("band")).cast("int")
            expr = F.when(F.col("source") == s, p) if expr is None else expr.when(F.col("source") == s, p)
        return F.when(expr > 0, expr)

    pos = F.when(pan, F.lit(None).cast("int")).when(thermal, position(THERMAL_STACK)).otherwise(
        position(REFLECTIVE_STACK))
    return df.select("bucket", "key", "source", "band", role.alias("role"), pos.cast("int").alias("stack_position"),
                     "layout")


def check_manifest_lines(lines: DataFrame) -> DataFrame:
    """Verdict per manifest line for the two-column 'url,cloud_cover' form."""
    parts = F.split(F.col("line"), ",", -1)
    second = K.trim_ws(F.element_at(parts, 2))
    number = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    two = F.size(parts) == 2
    numeric = second.rlike(number)
    valid = two & numeric
    reason = F.when(~two, F.lit("fields")).when(~numeric, F.lit("number"))
    return lines.select("source", "run_day", "object_generation", "line_no", valid.alias("valid"),
                        reason.alias("reason"))


def manifest_file_verdicts(checked: DataFrame) -> DataFrame:
    """Per manifest file: whether every line is valid (the file check fails otherwise)."""
    return checked.groupBy("source", "run_day", "object_generation").agg(
        F.bool_and("valid").alias("file_valid"), F.count_if(~F.col("valid")).alias("bad_lines"))


def filter_objects(objects: DataFrame, include: str | None, exclude: str | None) -> DataFrame:
    """Objects whose key contains a match of ``include`` and none of ``exclude`` (NULL: no test)."""
    df = objects
    if include is not None:
        df = df.filter(F.col("key").rlike(include))
    if exclude is not None:
        df = df.filter(~F.col("key").rlike(exclude))
    return df.select("bucket", "key", "size")
