"""Scalar column functions for scene keys, days, URLs and granule names.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and push into scans where Catalyst can use them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SOURCES = ("l7", "l8", "sentinel")
# Prefix of scene ids and granule names per source.
SCENE_PREFIX = {"l7": "l7", "l8": "l8", "sentinel": "s2"}


def check_source(source: str) -> str:
    if source not in SOURCES:
        raise ValueError(f"unknown source {source!r}; expected one of {SOURCES}")
    return source


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Trim ASCII white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


def parse_day(text) -> Column:
    """``YYYY-MM-DD`` text to a date, NULL when it does not parse (no time-zone shift)."""
    t = _c(text)
    return F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd")).cast("date"),
    )


def day_of_text(text) -> Column:
    """The day given by the first 10 characters of a timestamp text."""
    return parse_day(F.substring(_c(text), 1, 10))


def day_key(day) -> Column:
    """A date as ``YYYYMMDD`` text."""
    return F.date_format(_c(day), "yyyyMMdd")


def grid_key(path, row) -> Column:
    """WRS path and row, each zero-padded to three digits."""
    return F.concat(F.lpad(_c(path).cast("string"), 3, "0"), F.lpad(_c(row).cast("string"), 3, "0"))


def scene_key(source: str, grid, day) -> Column:
    """Scene id: source prefix, grid key, day as ``YYYYMMDD``."""
    return F.concat(F.lit(SCENE_PREFIX[check_source(source)]), _c(grid), day_key(day))


def file_name(path) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(_c(path), "/", -1)


def last_segment(path) -> Column:
    return F.substring_index(_c(path), "/", -1)


def manifest_url(line) -> Column:
    """URL of a manifest line: text before the first comma, trimmed."""
    return trim_ws(F.substring_index(_c(line), ",", 1))


def url_parts(url) -> Column:
    """Struct of scheme, bucket and folder prefix of a scene URL.

    ``gs://B/P`` and ``s3://B/P`` give their bucket and prefix (trailing '/'
    removed); ``https://HOST/B/P/index.html`` gives bucket B and prefix P.  The
    rules are anchored patterns, so nothing is cut from the middle of a prefix.
    """
    u = _c(url)
    store = r"^(gs|s3)://([^/]+)(/(.*))?$"
    web = r"^https://[^/]+/([^/]+)/(.+)/index\.html$"
    is_store = u.rlike(store)
    is_web = u.rlike(web)
    store_prefix = F.regexp_replace(F.regexp_extract(u, store, 4), "/+$", "")
    return F.struct(
        F.when(is_store, F.regexp_extract(u, store, 1)).when(is_web, F.lit("https")).alias("scheme"),
        F.when(is_store, F.regexp_extract(u, store, 2)).when(is_web, F.regexp_extract(u, web, 1)).alias("bucket"),
        F.when(is_store, store_prefix).when(is_web, F.regexp_extract(u, web, 2)).alias("prefix"),
    )


def granule_name(source: str, folder) -> Column:
    """Published EVI granule file name of a scene folder.

    l7 keeps the folder name; l8 uses '_' fields 2 and 3; sentinel uses field 5
    (the tile) and the first 8 characters of field 2 (the sensing day).
    """
    f = _c(folder)
    if check_source(source) == "l7":
        return F.concat(f, F.lit("_EVI.tif"))
    if source == "l8":
        return F.concat(F.lit("l8"), F.split_part(f, F.lit("_"), F.lit(3)),
                        F.split_part(f, F.lit("_"), F.lit(4)), F.lit("T000000_EVI.tif"))
    return F.concat(F.lit("s2"), F.split_part(f, F.lit("_"), F.lit(6)),
                    F.substring(F.split_part(f, F.lit("_"), F.lit(3)), 1, 8), F.lit("T000000_EVI.tif"))


def granule_name_by_source(source_col, folder) -> Column:
    src = _c(source_col)
    return (F.when(src == "l7", granule_name("l7", folder))
            .when(src == "l8", granule_name("l8", folder))
            .when(src == "sentinel", granule_name("sentinel", folder)))


def ledger_source_and_scene(name) -> Column:
    """Source and scene id a published granule file name stands for.

    ``l8...``: the first 16 characters.  ``s2T...``: 's2', the tile and the
    sensing day.  Otherwise a Landsat-7 folder name whose '_' fields 2 and 3
    are the 6-digit path/row and the 8-digit day.  Anything else is NULL.
    """
    n = _c(name)
    f2 = F.split_part(n, F.lit("_"), F.lit(3))
    f3 = F.split_part(n, F.lit("_"), F.lit(4))
    is_l8 = n.startswith("l8")
    is_s2 = n.startswith("s2T")
    is_l7 = f2.rlike(r"^[0-9]{6}$") & f3.rlike(r"^[0-9]{8}$")
    source = F.when(is_l8, F.lit("l8")).when(is_s2, F.lit("sentinel")).when(is_l7, F.lit("l7"))
    scene = (F.when(is_l8, F.substring(n, 1, 16))
             .when(is_s2, F.concat(F.lit("s2"), F.substring(n, 4, 5), F.substring(n, 9, 8)))
             .when(is_l7, F.concat(F.lit("l7"), f2, f3)))
    return F.struct(source.alias("source"), scene.alias("scene_id"))
