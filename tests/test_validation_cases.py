"""Hand-built listings: missing and stray bands, sibling folders, empty scenes, manifest line verdicts."""

import pytest
from verdure.operators import validation as VAL

LINES = "source string, run_day string, object_generation bigint, line_no int, line string"
OBJ = "bucket string, key string, size bigint"

L8_BANDS = ["B1", "B2", "B3", "B4", "B5", "B6", "B7", "B9", "B10", "B11"]


def l8_url(p):
    return f"https://host.example/l8b/c1/L8/001/002/{p}/index.html"


@pytest.fixture()
def listing(spark):
    # Made-up scene folders for the test.
    full, short, sib = "LC08_A_001002_20180101_20180102_01_T1", "LC08_B_001002_20180101_20180102_01_T1", \
        "LC08_A_001002_20180101_20180102_01_T1X"
    objs = [("l8b", f"c1/L8/001/002/{full}/{full}_{b}.TIF", 10) for b in L8_BANDS]
    objs += [("l8b", f"c1/L8/001/002/{full}/{full}_MTL.txt", 1), ("l8b", f"c1/L8/001/002/{full}/{full}_B8.TIF", 5)]
    objs += [("l8b", f"c1/L8/001/002/{full}/{full}_B2.TIF.ovr", 3)]
    objs += [("l8b", f"c1/L8/001/002/{short}/{short}_{b}.TIF", 10) for b in L8_BANDS if b != "B5"]
    objs += [("l8b", f"c1/L8/001/002/{short}/copy/{short}_B4.TIF", 10)]
    objs += [("l8b", f"c1/L8/001/002/{sib}/{sib}_MTL.txt", 1)]
    lines = [("l8", "20190101", 1, 1, "download_url"), ("l8", "20190101", 1, 2, l8_url(full)),
             ("l8", "20190101", 1, 3, "  " + l8_url(short) + "\t"), ("l8", "20190101", 1, 4, ""),
             ("l8", "20190101", 1, 5, l8_url("LC08_NONE")), ("l8", "20190101", 0, 1, l8_url("OLD")),
             ("l8", "20190101", 1, 6, l8_url(full))]
    return spark.createDataFrame(lines, LINES), spark.createDataFrame(objs, OBJ), full, short


def test_validate_counts_and_boundaries(listing):
    lines, objects, full, short = listing
    got = {r.url: r for r in VAL.validate_run(lines, objects, "l8", "20190101").collect()}
    assert set(got) == {l8_url(full), l8_url(short), l8_url("LC08_NONE")}
    assert (got[l8_url(full)].band_files, got[l8_url(full)].has_metadata, got[l8_url(full)].valid) == (10, True, True)
    # A stray copy hides the missing B5: ten files are counted, but the metadata is missing.
    assert got[l8_url(short)].band_files == 10 and not got[l8_url(short)].has_metadata
    assert got[l8_url("LC08_NONE")].band_files == 0 and not got[l8_url("LC08_NONE")].valid


def test_missing_bands_names_the_gap(listing):
    lines, objects, full, short = listing
    got = {r.url: r for r in VAL.missing_bands(lines, objects).collect()}
    assert got[l8_url(full)].missing == [] and got[l8_url(full)].extra_files == 0
    assert got[l8_url(short)].missing == ["B5"] and got[l8_url(short)].extra_files == 1
    assert got[l8_url("LC08_NONE")].missing == L8_BANDS


def test_split_valid_adds_up(listing):
    lines, objects, _, _ = listing
    r = VAL.split_valid(lines, objects).collect()[0]
    assert (r.distinct_urls, r.valid_urls, r.invalid_urls) == (3, 1, 2)


def test_scene_objects_respect_folder_boundaries(spark, listing):
    lines, objects, full, _ = listing
    urls = VAL.manifest_urls(lines, latest_only=False)
    rows = VAL.scene_objects(urls, objects).filter(f"url = '{l8_url(full)}'").collect()
    assert all(f"/{full}/" in r.key for r in rows) and len(rows) == 13


@pytest.mark.parametrize("line,valid,reason", [
    ("gs://b/p,12.5", True, None), ("gs://b/p, 12.5 ", True, None), ("gs://b/p,\t-1e5", True, None),
    ("gs://b/p,.5", True, None), ("gs://b/p,5.", True, None), ("gs://b/p,½", False, "number"),
    ("gs://b/p,NaN", False, "number"), ("gs://b/p,inf", False, "number"), ("gs://b/p,١٢", False, "number"),
    ("gs://b/p", False, "fields"), ("", False, "fields"), ("gs://b/p,1,2", False, "fields"),
    ("gs://b/p,", False, "number"),
])
def test_manifest_line_verdicts(spark, line, valid, reason):
    df = spark.createDataFrame([("l8", "20190101", 1, 1, line)], LINES)
    r = VAL.check_manifest_lines(df).collect()[0]
    assert (r.valid, r.reason) == (valid, reason)


def test_url_parts(spark):
    from verdure.functions import keys as K
    df = spark.createDataFrame([("gs://bk/a/b/c/",), ("s3://bk/x",), ("https://h/b/p/q/index.html",), ("ftp://x/y",)],
                               "url string")
    got = [tuple(r) for r in df.select(K.url_parts("url").alias("p")).select("p.*").collect()]
    assert got == [("gs", "bk", "a/b/c"), ("s3", "bk", "x"), ("https", "b", "p/q"), (None, None, None)]


def test_classify_older_landsat7_names(spark):
    objs = [("orbit-l7-mirror", "x/LE07_A_B10.TIF", 1), ("orbit-l7-mirror", "x/LE07_A_B61.TIF", 1),
            ("orbit-l7-mirror", "x/LE07_A_B6_VCID_2.TIF", 1), ("orbit-l8-mirror", "y/LC08_A_B8.TIF", 1),
            ("orbit-s2-mirror", "z/GRANULE/g/IMG_DATA/T1_B8A.jp2", 1), ("orbit-s2-mirror", "z/T1_B8A.jp2", 1)]
    df = spark.createDataFrame(objs, OBJ)
    got = {r.key: (r.band, r.role, r.stack_position, r.layout) for r in VAL.classify_bands(df).collect()}
    assert got["x/LE07_A_B10.TIF"] == ("B1", "reflective", 1, "older")
    assert got["x/LE07_A_B61.TIF"] == ("B6_VCID_1", "thermal", 1, "older")
    assert got["x/LE07_A_B6_VCID_2.TIF"] == ("B6_VCID_2", "thermal", 2, "current")
    assert got["y/LC08_A_B8.TIF"] == ("B8", "pan", None, None)
    assert got["z/GRANULE/g/IMG_DATA/T1_B8A.jp2"] == ("B8A", "reflective", 9, None)
    assert "z/T1_B8A.jp2" not in got


def test_run_lists_are_written_and_add_up(spark, listing):
    import tempfile

    from verdure.plans.validate import write_run_lists
    from verdure.sources.manifests import read_manifest
    lines, objects, full, _ = listing
    checks = VAL.validate_run(lines, objects, "l8", "20190101")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_run_lists(checks, out, "l8", "20190101")
    valid = {r.download_url for r in read_manifest(spark, f"{out}/valid/source=l8/run_day=20190101").collect()}
    invalid = {r.download_url for r in read_manifest(spark, f"{out}/invalid/source=l8/run_day=20190101").collect()}
    assert valid == {l8_url(full)} and not valid & invalid
    assert len(valid) + len(invalid) == checks.count() == 3
