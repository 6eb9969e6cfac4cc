"""Scene metadata parsed from the delivered side files, as a job over many files.

Landsat MTL files are ``KEY = VALUE`` text and are parsed with ``regexp_extract``.
Sentinel-2 granule metadata is XML, where one broken file must not end a run,
so a small parser in the workers gives a value or a reason for each file.  Both
give the georeferencing, calibration and sun values that the radiometry operators use.
"""

from __future__ import annotations

import math
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.session import ship_package

# MTL keys of the values the processing uses: reflective band 1, the first thermal band.
MTL_KEYS = {
    "sun_elevation": "SUN_ELEVATION", "sun_azimuth": "SUN_AZIMUTH",
    "refl_mult": "REFLECTANCE_MULT_BAND_1", "refl_add": "REFLECTANCE_ADD_BAND_1",
    "rad_mult": "RADIANCE_MULT_BAND_{t}", "rad_add": "RADIANCE_ADD_BAND_{t}",
    "k1": "K1_CONSTANT_BAND_{t}", "k2": "K2_CONSTANT_BAND_{t}", "qcal_max": "QUANTIZE_CAL_MAX_BAND_1",
}
THERMAL_BAND = {"l7": "6_VCID_1", "l8": "10"}


def _mtl_value(key: str):
    return F.regexp_extract(F.col("value"), rf"(?m)^\s*{key}\s*=\s*\"?([^\"\r\n]*)\"?\s*$", 1)


def parse_mtl(texts: DataFrame) -> DataFrame:
    """(path, value) rows of whole MTL files to one metadata row per scene."""
    product = _mtl_value("LANDSAT_PRODUCT_ID")
    sc = _mtl_value("SPACECRAFT_ID")
    source = F.when(sc == "LANDSAT_8", F.lit("l8")).when(sc == "LANDSAT_7", F.lit("l7"))
    df = texts.select("path", "value", product.alias("scene_id"), source.alias("source"))
    cols = []
    for name, key in MTL_KEYS.items():
        if "{t}" in key:
            v = (F.when(F.col("source") == "l8", _mtl_value(key.format(t=THERMAL_BAND["l8"])))
                 .when(F.col("source") == "l7", _mtl_value(key.format(t=THERMAL_BAND["l7"]))))
        else:
            v = _mtl_value(key)
        cols.append(F.when(v != "", v).try_cast("int" if name == "qcal_max" else "double").alias(name))
    acquired = F.try_to_timestamp(F.concat(_mtl_value("DATE_ACQUIRED"), F.lit(" "),
                                           F.regexp_replace(_mtl_value("SCENE_CENTER_TIME"), "Z$", "")),
                                  F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS")).cast("timestamp_ntz")
    return df.select("scene_id", "source", *cols, acquired.alias("acquired_at"), "path")


def parse_granule_xml(texts: DataFrame) -> DataFrame:
    """(path, value) rows of Sentinel-2 granule XML to sun angles per granule."""
    zen = F.expr("xpath_double(value, '//Mean_Sun_Angle/ZENITH_ANGLE/text()')")
    azi = F.expr("xpath_double(value, '//Mean_Sun_Angle/AZIMUTH_ANGLE/text()')")
    tile = F.expr("xpath_string(value, '//TILE_ID/text()')")
    sensing = F.expr("xpath_string(value, '//SENSING_TIME/text()')")
    return texts.select(tile.alias("tile_id"), F.lit("sentinel").alias("source"),
                        (F.lit(90.0) - zen).alias("sun_elevation"), azi.alias("sun_azimuth"),
                        F.try_to_timestamp(F.regexp_replace(sensing, "Z$", ""),
                                           F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSS")).cast("timestamp_ntz")
                        .alias("acquired_at"), "path")


GRANULE_FILE = "MTD_TL.xml"
GRANULE_COLUMNS = {"epsg": "int", "width": "int", "height": "int", "x0": "double", "y0": "double", "dx": "double", "dy": "double",
                   "sun_zenith": "double", "sun_azimuth": "double"}


def granule_values(content: bytes, resolution: int = 20) -> dict:
    """Georeferencing of the grid with ``resolution`` metres and the mean sun angles; raises ValueError with a reason."""
    try:
        root = ElementTree.fromstring(content)
    except (ElementTree.ParseError, LookupError, ValueError) as problem:
        raise ValueError(f"not well-formed: {problem}") from None
    for node in root.iter():  # {name space}Tag to Tag
        node.tag = node.tag.rpartition("}")[2]

    def value(path: str, kind):
        text = (root.findtext(path) or "").strip()
        try:
            number = kind(text)
        except ValueError:
            number = math.nan
        if not math.isfinite(number):
            raise ValueError(f"{path.split('/')[-1]} is {'no number' if text else 'missing'}")
        return number

    size, place = (f".//Tile_Geocoding/{name}[@resolution='{resolution}']" for name in ("Size", "Geoposition"))
    return {
        "epsg": value(".//Tile_Geocoding/HORIZONTAL_CS_CODE", lambda code: int(code.upper().removeprefix("EPSG:"))),
        "width": value(f"{size}/NCOLS", int), "height": value(f"{size}/NROWS", int),
        "x0": value(f"{place}/ULX", float), "y0": value(f"{place}/ULY", float),
        "dx": value(f"{place}/XDIM", float), "dy": value(f"{place}/YDIM", float),
        "sun_zenith": value(".//Mean_Sun_Angle/ZENITH_ANGLE", float), "sun_azimuth": value(".//Mean_Sun_Angle/AZIMUTH_ANGLE", float),
    }


def parse_granules(files: DataFrame, resolution: int = 20) -> DataFrame:
    """(path, content) rows of granule metadata files to one row each: scene_id, its values, path and problem.

    The scene is the product folder (``.SAFE``) that holds the file.  ``problem`` is null for usable files.
    """
    ship_package(files.sparkSession)
    fields = {**GRANULE_COLUMNS, "problem": "string"}
    kinds = pa.struct([(name, {"int": pa.int32(), "double": pa.float64(), "string": pa.string()}[kind]) for name, kind in fields.items()])

    def found(content: bytes | None) -> dict:
        try:
            return granule_values(content or b"", resolution)
        except ValueError as problem:
            return {"problem": str(problem)}

    @F.arrow_udf(", ".join(f"{name} {kind}" for name, kind in fields.items()))
    def parse(contents: pa.Array) -> pa.Array:
        return pa.array([found(content.as_py()) for content in contents], kinds)

    scene = F.regexp_extract("path", r"([^/]+\.SAFE)/", 1)
    rows = files.select(scene.alias("scene_id"), parse("content").alias("v"), "path").select("scene_id", "v.*", "path")
    return rows.withColumn("problem", F.coalesce("problem", F.when(F.col("scene_id") == "", "not in a product folder")))


def read_granule_files(spark: SparkSession, root: str) -> DataFrame:
    """All granule metadata files under ``root`` as (path, content) rows."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", GRANULE_FILE).load(root)
    return files.select("path", "content")


def granule_metadata(spark: SparkSession, root: str, quarantine: str) -> DataFrame:
    """One row per Sentinel-2 scene under ``root``; unusable files go to the table ``quarantine`` with a reason.

    The files are parsed once: both results are read back from what was written.
    """
    parsed = parse_granules(read_granule_files(spark, root)).withColumn("usable", F.col("problem").isNull())
    parsed.write.mode("overwrite").partitionBy("usable").parquet(quarantine)
    return spark.read.schema(parsed.schema).parquet(quarantine).where("usable").select("scene_id", *GRANULE_COLUMNS)


def read_metadata_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Whole files as (path, value) rows, one row per file."""
    return (spark.read.text(path_glob, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"), "value"))


def scene_metadata(spark: SparkSession, mtl_glob: str) -> DataFrame:
    return parse_mtl(read_metadata_files(spark, mtl_glob))
