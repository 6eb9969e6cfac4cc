"""Manifests, listings and metadata files round-trip through their readers."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from verdure.operators import metadata as MD
from verdure.plans.define import write_manifest
from verdure.sources.scene_index import INDEX_SCHEMA, read_scene_index
from verdure.sources.manifests import list_objects, manifest_path, read_manifest


def test_manifest_round_trip_replaces_only_its_run(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    a = spark.createDataFrame([("u1",), ("u2",)], "download_url string")
    b = spark.createDataFrame([("u3",)], "download_url string")
    write_manifest(a, root, "l8", dt.date(2019, 1, 1))
    write_manifest(b, root, "l8", dt.date(2019, 1, 2))
    write_manifest(b, root, "l8", dt.date(2019, 1, 1))
    assert [r.download_url for r in read_manifest(spark, manifest_path(root, "l8", dt.date(2019, 1, 1))).collect()] == ["u3"]
    assert [r.download_url for r in read_manifest(spark, manifest_path(root, "l8", dt.date(2019, 1, 2))).collect()] == ["u3"]


def test_list_objects_reads_names_and_sizes_only(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/scene/GRANULE")
    for name, size in (("scene/a_B1.TIF", 3), ("scene/GRANULE/b.jp2", 5), ("scene/_hidden", 1), ("scene/empty", 0), ("top", 2)):
        with open(f"{root}/{name}", "wb") as fh:
            fh.write(b"x" * size)
    got = {r.key.split(root.strip("/") + "/", 1)[-1]: r.size for r in list_objects(spark, f"file://{root}").collect()}
    assert got == {"scene/a_B1.TIF": 3, "scene/GRANULE/b.jp2": 5, "scene/_hidden": 1, "scene/empty": 0, "top": 2}


def test_listing_opens_one_deep_folder_in_many_tasks(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = {f"one/a/b/{k}/{n}" for k in range(6) for n in range(5)}
    for name in names:
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        open(f"{root}/{name}", "w").close()
    for place in (f"file://{root}", f"//{root}"):
        assert {r.key.removeprefix(root.strip("/") + "/") for r in list_objects(spark, place).collect()} == names
    shared = list_objects(spark, root).select(F.spark_partition_id().alias("task")).distinct()
    assert shared.count() > 1


def test_granule_xml_sun_angles(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A granule metadata document made up for the test, cut down to the fields that are read.
    xml = ("<n1:Level-1C_Tile_ID><General_Info><TILE_ID>L1C_T38KQV_A013171_20180105T070251</TILE_ID>"
           "<SENSING_TIME>2018-01-05T07:02:51.123456Z</SENSING_TIME></General_Info><Geometric_Info><Tile_Angles>"
           "<Mean_Sun_Angle><ZENITH_ANGLE unit='deg'>30.5</ZENITH_ANGLE><AZIMUTH_ANGLE unit='deg'>110.25"
           "</AZIMUTH_ANGLE></Mean_Sun_Angle></Tile_Angles></Geometric_Info></n1:Level-1C_Tile_ID>")
    with open(f"{folder}/MTD_TL.xml", "w") as fh:
        fh.write(xml)
    r = MD.parse_granule_xml(MD.read_metadata_files(spark, f"{folder}/*.xml")).collect()[0]
    assert (r.tile_id, r.sun_elevation, r.sun_azimuth) == ("L1C_T38KQV_A013171_20180105T070251", 59.5, 110.25)
    assert r.acquired_at == dt.datetime(2018, 1, 5, 7, 2, 51, 123456)


def test_index_times_with_zone_and_long_fractions(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = [f.name for f in INDEX_SCHEMA["l7"].fields]
    row = {"scene_id": "LE7", "sensing_time": "2018-01-02T10:00:00.1234567Z", "path": "12", "row": "not a number"}
    with open(f"{folder}/index.csv", "w") as fh:
        fh.write(",".join(names) + "\n" + ",".join(row.get(name, "") for name in names) + "\n")
    got = read_scene_index(spark, folder, "l7").first()
    assert (got.sensing_time, got.path, got.row) == (dt.datetime(2018, 1, 2, 10, 0, 0, 123456), 12, None)


# Granule metadata made up for the test, cut down to what is read, with another prefix and attribute order than usual.
GRANULE = """<?xml version="1.0"?><x:Tile xmlns:x="urn:t"><x:Geometric_Info><Tile_Geocoding>
  <HORIZONTAL_CS_CODE> EPSG:32738 </HORIZONTAL_CS_CODE><!-- <Size resolution="20"><NROWS>1</NROWS></Size> -->
  <Size resolution="10"><NROWS>8</NROWS><NCOLS>6</NCOLS></Size><Size metadata="b" resolution="20"><NCOLS>3</NCOLS><NROWS>4</NROWS></Size>
  <Geoposition resolution="60"><ULX>9</ULX><ULY>9</ULY><XDIM>60</XDIM><YDIM>-60</YDIM></Geoposition>
  <Geoposition resolution="20"><ULX>399960</ULX><ULY>7800040.5</ULY><XDIM>20</XDIM><YDIM>-20</YDIM></Geoposition></Tile_Geocoding>
  <Tile_Angles><Sun_Angles_Grid><Zenith><VALUES>1 2</VALUES></Zenith></Sun_Angles_Grid><Mean_Sun_Angle>
  <ZENITH_ANGLE unit="deg">30.5</ZENITH_ANGLE><AZIMUTH_ANGLE unit="deg">110.25</AZIMUTH_ANGLE></Mean_Sun_Angle></Tile_Angles>
  </x:Geometric_Info></x:Tile>"""


def test_broken_granule_files_go_to_quarantine(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {
        "good.SAFE": GRANULE, "cut.SAFE": GRANULE[:600], "trailing.SAFE": GRANULE + "<more/>", "no-angle.SAFE": GRANULE.replace("ZENITH", "OTHER"),
        "text.SAFE": GRANULE.replace("7800040.5", "north"), "endless.SAFE": GRANULE.replace("399960", "inf"), "other": GRANULE,
        "no-grid.SAFE": GRANULE.replace('b" resolution="20"', 'b" resolution="60"'),
    }
    for folder, text in files.items():
        os.makedirs(f"{root}/scenes/{folder}/GRANULE/A")
        with open(f"{root}/scenes/{folder}/GRANULE/A/MTD_TL.xml", "w") as fh:
            fh.write(text)
    rows = MD.granule_metadata(spark, f"{root}/scenes", f"{root}/parsed").collect()
    assert [tuple(r) for r in rows] == [("good.SAFE", 32738, 3, 4, 399960.0, 7800040.5, 20.0, -20.0, 30.5, 110.25)]
    problems = {r.path.split("/scenes/")[1].split("/")[0]: r.problem for r in spark.read.parquet(f"{root}/parsed").where("not usable").collect()}
    assert set(problems) == set(files) - {"good.SAFE"}
    assert problems["cut.SAFE"].startswith("not well-formed") and problems["trailing.SAFE"].startswith("not well-formed")
    assert problems["no-angle.SAFE"] == "ZENITH_ANGLE is missing" and problems["text.SAFE"] == "ULY is no number"
    assert problems["no-grid.SAFE"] == "NCOLS is missing" and problems["other"] == "not in a product folder"
