import datetime as dt

import pytest
from sqlcheck import assert_matches_sql
from pyspark.sql import functions as F

from verdure.operators import catalog as C
from verdure.plans import catalog as P


@pytest.mark.parametrize("job,sql", [
    (P.l7_spacecraft_filter, P.L7_SPACECRAFT_FILTER_SQL),
    (P.scenes_in_date_range, P.SCENES_IN_DATE_RANGE_SQL),
    (P.cloud_cover_filter, P.CLOUD_COVER_FILTER_SQL),
    (P.select_regions, P.SELECT_REGIONS_SQL),
    (P.live_fields, P.LIVE_FIELDS_SQL),
    (P.unprocessed_scenes, P.UNPROCESSED_SCENES_SQL),
    (P.ledger_scene_ids, P.LEDGER_SCENE_IDS_SQL),
    (P.distinct_scene_urls, P.DISTINCT_SCENE_URLS_SQL),
    (P.ingest_scene_indexes, P.INGEST_SCENE_INDEXES_SQL),
])
def test_job_matches_reference_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), sql, root)


def test_cloud_limit_edges(spark):
    df = spark.createDataFrame([(60.0,), (60.01,), (-1.0,), (None,)], "cloud_cover double")
    got = sorted(r[0] for r in C.max_cloud_cover(df).collect())
    assert got == [-1.0, 60.0]


def test_spacecraft_keeps_null_and_repeats(spark):
    df = spark.createDataFrame([("LANDSAT_7",), ("LANDSAT_7",), (None,), ("landsat_7",), ("LANDSAT_8",)],
                               "spacecraft_id string")
    assert C.only_spacecraft(df).count() == 3


def test_regions_need_exactly_one_list(spark):
    df = spark.createDataFrame([("RO", "EU", "x", "POINT(0 0)")], "l0_iso_code string, continent string, "
                               "country_name string, geom_wkt string")
    with pytest.raises(ValueError):
        C.select_regions(df, continents=["EU"], iso_codes=["RO"])
    with pytest.raises(ValueError):
        C.select_regions(df)
    assert C.select_regions(df, iso_codes=["RO", "DE"]).count() == 1


def test_null_ledger_location_does_not_empty_result(spark):
    l8 = spark.createDataFrame(
        [("p1", "e", "2018-05-01 10:00:00.000000", 1.0, "L1TP", 1, 2, 0.0, 0.0, 1.0, 1.0, "u1"),
         ("p2", "e", "2018-05-02 10:00:00.000000", 1.0, "L1TP", 1, 2, 0.0, 0.0, 1.0, 1.0, "u2")],
        "productid string, entityid string, acquisitiondate string, cloud_cover double, "
        "processinglevel string, path int, row int, min_lat double, min_lon double, max_lat double, "
        "max_lon double, download_url string")
    ledger = spark.createDataFrame(
        [(None, dt.date(2019, 1, 1)), ("/a/b/l800100220180501T000000_EVI.tif", dt.date(2019, 1, 1))],
        "location string, capture_date date")
    got = {r.download_url: r.scene_id for r in C.unprocessed_l8(l8, ledger).collect()}
    assert got == {"u2": "l800100220180502"}


def test_ledger_names(spark):
    ledger = spark.createDataFrame(
        [("/x/l812302420181117T000000_EVI.tif", None),
         ("/x/y/s2T38KQV20180105T000000_EVI.TIF", None),
         ("/x/LE07_L1TP_210090_20170807_20170809_01_T1_EVI.tif", None),
         ("/x/other.tif", None), (None, None)], "location string, capture_date date")
    got = {r.file_name: (r.source, r.scene_id) for r in C.ledger_scene_ids(ledger).collect()}
    assert got["l812302420181117T000000_EVI.tif"] == ("l8", "l812302420181117")
    assert got["s2T38KQV20180105T000000_EVI.TIF"] == ("sentinel", "s238KQV20180105")
    assert got["LE07_L1TP_210090_20170807_20170809_01_T1_EVI.tif"] == ("l7", "l721009020170807")
    assert got["other.tif"] == (None, None)
    assert len(got) == 4


def test_raw_csv_index_read_by_position(spark, tmp_path):
    import gzip
    p = tmp_path / "l8.csv.gz"
    with gzip.open(p, "wt") as fh:
        fh.write("a,b,c,d,e,f,g,h,i,j,k,l\n")
        fh.write("LC08_X,LC8E,2018-01-02 10:00:00.1,12.5,L1TP,7,9,1,2,3,4,https://h/b/p/index.html\n")
    from verdure.sources.scene_index import read_scene_index
    df = read_scene_index(spark, str(p), "l8")
    r = df.collect()[0]
    assert (r.productid, r.path, r.row, r.cloud_cover) == ("LC08_X", 7, 9, 12.5)
    scenes = C.l8_scene_ids(df).select("scene_id").collect()[0][0]
    assert scenes == "l800700920180102"
    assert df.filter(F.col("download_url").isNotNull()).count() == 1


def test_granule_name_examples(spark):
    from verdure.functions import keys as K
    df = spark.createDataFrame([("LC08_L1TP_139045_20170304_20170316_01_T1",
                                 "S2A_MSIL1C_20180105T070251_N0206_R120_T38KQV_20180106T091500.SAFE",
                                 "LE07_L1TP_210090_20170807_20170809_01_T1")], "l8 string, s2 string, l7 string")
    r = df.select(K.granule_name("l8", "l8").alias("a"), K.granule_name("sentinel", "s2").alias("b"),
                  K.granule_name("l7", "l7").alias("c")).collect()[0]
    assert (r.a, r.b, r.c) == ("l813904520170304T000000_EVI.tif", "s2T38KQV20180105T000000_EVI.tif",
                               "LE07_L1TP_210090_20170807_20170809_01_T1_EVI.tif")


def test_ingest_writes_by_source_and_rerun_replaces(spark, root):
    import os
    import tempfile

    from verdure.sources import scene_index as SI
    scenes, quarantine = SI.ingest(P.read_indexes(spark, root))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    SI.write_scenes(scenes, quarantine, out)
    SI.write_scenes(scenes, quarantine, out)
    folders = sorted(n for n in os.listdir(f"{out}/scenes") if n.startswith("source="))
    assert folders == ["source=l7", "source=l8", "source=sentinel"]
    assert spark.read.parquet(f"{out}/scenes").count() == scenes.count()
    assert quarantine.filter(F.col("reason").isNull()).count() == 0
