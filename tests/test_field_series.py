"""Field vegetation against a count of every cell, and field reports on rows made for the test."""

import datetime as dt
import math
import re
from collections import defaultdict

import numpy as np

from verdure.operators import field_series as FS
from verdure.operators import vegetation as V
from verdure.plans import fields as jobs
from verdure.sources.tables import read_table


def utm(lon, lat, epsg):
    """Krueger's series to the third order, which shares no formula with the library's projection."""
    f, a = 1 / 298.257223563, 6378137.0
    n = f / (2 - f)
    radius = a / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    alpha = [n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16, 13 * n**2 / 48 - 3 * n**3 / 5, 61 * n**3 / 240]
    lat, lon = np.radians(lat), np.radians(lon - (epsg % 100 * 6 - 183))
    e = 2 * math.sqrt(n) / (1 + n)
    t = np.sinh(np.arctanh(np.sin(lat)) - e * np.arctanh(e * np.sin(lat)))
    xi, eta = np.arctan2(t, np.cos(lon)), np.arctanh(np.sin(lon) / np.sqrt(1 + t**2))
    x = eta + sum(c * np.cos(2 * j * xi) * np.sinh(2 * j * eta) for j, c in enumerate(alpha, 1))
    y = xi + sum(c * np.sin(2 * j * xi) * np.cosh(2 * j * eta) for j, c in enumerate(alpha, 1))
    return 500_000 + 0.9996 * radius * x, 0.9996 * radius * y + (10_000_000 if epsg > 32700 else 0)


def inside(rings, x, y):
    odd = np.zeros(x.shape, bool)
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
            if y1 != y2:
                odd ^= ((y1 > y) != (y2 > y)) & (x < x1 + (y - y1) * (x2 - x1) / (y2 - y1))
    return odd


def cells_in(parts):
    """Centres of all cells inside a shape given as parts of rings."""
    xs, ys = zip(*[p for rings in parts for ring in rings for p in ring])
    gx, gy = np.meshgrid(*[np.arange(math.floor(min(v) / 0.00025), math.ceil(max(v) / 0.00025) + 1) for v in (xs, ys)])
    lon, lat = (gx + 0.5) * 0.00025, (gy + 0.5) * 0.00025
    hit = np.any([inside(rings, lon, lat) for rings in parts], axis=0)
    return gx[hit], gy[hit], lon[hit], lat[hit]


def parsed(wkt):
    multi = wkt.startswith("MULTI")
    body = wkt[wkt.index("(") :].replace(", ", ",")
    texts = body[3:-3].split(")),((") if multi else [body[2:-2]]
    return [[[tuple(map(float, p.split())) for p in ring.split(",")] for ring in part.split("),(")] for part in texts]


def test_stats_match_a_count_of_every_cell(spark, small_root):
    root = small_root
    scenes = read_table(spark, root, "field_scenes")
    evi = defaultdict(dict)
    for r in V.masked_evi(read_table(spark, root, "field_pixels"), scenes).collect():
        evi[r.scene_id][r.px, r.py] = r.evi
    live = read_table(spark, root, "fields").where("deleted = 'F' and layer in ('site', 'production')").dropDuplicates(["field_id"])
    expected = {}
    for field in live.collect():
        if field.geom_wkt.startswith("POINT"):
            continue
        _, _, lon, lat = cells_in(parsed(field.geom_wkt))
        for s in scenes.collect():
            if not (32601 <= s.epsg <= 32660 or 32701 <= s.epsg <= 32760) or abs(lon.mean() - (s.epsg % 100 * 6 - 183)) > 10:
                continue
            x, y = utm(lon, lat, s.epsg)
            at = zip(np.floor((x - s.x0) / s.dx).astype(int).tolist(), np.floor((y - s.y0) / s.dy).astype(int).tolist())
            found = [evi[s.scene_id][p] for p in at if p in evi[s.scene_id]]
            valid = [v for v in found if v is not None]
            if found:
                expected[field.field_id, s.scene_id] = len(found), len(valid), np.mean(valid) if valid else None
    got = {(r.field_id, r.scene_id): r for r in jobs.field_evi_stats(spark, root).collect()}
    assert expected and got.keys() == expected.keys()
    for key, (cells, valid, mean) in expected.items():
        # A centre within a centimetre of an edge may fall on either side.
        assert abs(got[key].cells - cells) <= 1 and abs(got[key].valid_cells - valid) <= 1
        assert (mean is None and got[key].mean_evi is None) or abs(got[key].mean_evi - mean) < 1e-3


def test_holes_and_overlapping_parts(spark):
    """No edge passes through a cell's centre, where both answers would be right."""
    shape = ("MULTIPOLYGON(((0 0, 0.01 0, 0.01 0.01, 0 0.01, 0 0), (0.00213 0.00207, 0.00411 0.00219, 0.00397 0.00403, 0.00213 0.00207)),"
             " ((0.00811 0.00503, 0.02003 0.00107, 0.01507 0.02011, 0.00811 0.00503)))")
    rows = [(1, "site", "F", shape), (1, "site", "F", shape), (2, "site", "T", shape), (3, "site", "F", "POINT(1 1)")]
    fields = spark.createDataFrame(rows, "field_id long, layer string, deleted string, geom_wkt string")
    runs = FS.field_runs(fields).collect()
    cells = [(r.field_id, gx, r.gy) for r in runs for gx in range(r.gx0, r.gx1 + 1)]
    gx, gy, _, _ = cells_in(parsed(shape.replace(", (", ",(").replace(", ((", ",((")))
    assert sorted(cells) == sorted((1, x, y) for x, y in zip(gx.tolist(), gy.tolist()))


def made_scenes(spark):
    rows = [("a", "l7", dt.datetime(2018, 1, 5)), ("b", "l8", dt.datetime(2018, 1, 5)), ("c", "l8", dt.datetime(2018, 2, 1))]
    return spark.createDataFrame(rows, "scene_id string, source string, acquired_at timestamp_ntz")


def test_series_skips_clouded_scenes_and_countries_weigh_by_cells(spark):
    stats = spark.createDataFrame([(1, "a", 4, 2, 0.25, 0.0), (1, "b", 4, 0, None, None), (1, "c", 4, 4, 0.75, 0.1), (2, "a", 6, 6, 0.5, 0.0)],
                                  "field_id long, scene_id string, cells long, valid_cells long, mean_evi double, std_evi double")
    series = FS.evi_time_series(stats, made_scenes(spark)).where("field_id = 1").orderBy("observation")
    assert [(r.scene_id, r.previous_scene_id, r.change) for r in series.collect()] == [("a", None, None), ("b", "a", None), ("c", "a", 0.5)]
    regions = spark.createDataFrame([(1, "X"), (2, "X"), (2, "Y")], "field_id long, l0_iso_code string")
    report = {tuple(r)[:2]: tuple(r)[2:] for r in FS.country_report(stats, regions, made_scenes(spark)).collect()}
    january, february = dt.date(2018, 1, 1), dt.date(2018, 2, 1)
    assert report == {("X", january): (2, 1, 8, 0.4375), ("X", february): (1, 1, 4, 0.75), ("Y", january): (1, 1, 6, 0.5)}


def test_agreement_of_two_satellites(spark):
    rows = [(s, x, 0, v) for x, (a, b) in enumerate([(0.25, 0.5), (0.5, 1.0), (0.5, None)]) for s, v in (("a", a), ("b", b), ("c", 0.9))]
    cells = spark.createDataFrame(rows, "scene_id string, gx long, gy long, evi float")
    (row,) = FS.sensor_agreement(cells, made_scenes(spark)).collect()
    assert row[:3] == ("l7", "l8", 2) and np.allclose(row[3:], (0.375, 0.75, 2, 0, 1))
    (flat,) = FS.sensor_agreement(cells.where("gx = 0"), made_scenes(spark)).collect()
    assert flat.pairs == 1 and flat.slope is flat.intercept is flat.correlation is None


def test_longest_gap(spark):
    fields = spark.createDataFrame([(k, "site", "F", "POINT(0 0)") for k in (1, 2)], "field_id long, layer string, deleted string, geom_wkt string")
    day = lambda d: dt.date(2018, 1, d)
    seen = spark.createDataFrame([(1, day(1)), (1, day(6)), (1, day(6)), (1, day(11))], "field_id long, day date")
    rows = {r.field_id: tuple(r)[1:] for r in FS.observation_gaps(seen, fields, day(1), day(16)).collect()}
    assert rows == {1: (3, 5, day(1)), 2: (0, 15, day(1))}


def test_backlog_keeps_complete_unpublished_scenes(spark):
    """A run asks twice for one Landsat-8 scene; the listing is made up for the test."""
    folder = "LC08_L1TP_139045_20170304_20170316_01_T1"
    url = f"https://store.example/bucket/c1/{folder}/index.html"
    lines = spark.createDataFrame([("l8", d, 1, 1, url) for d in ("2019-01-01", "2019-01-02")],
                                  "source string, run_day string, object_generation long, line_no int, line string")
    names = [f"_B{b}.TIF" for b in (1, 2, 3, 4, 5, 6, 7, 9, 10, 11)] + ["_MTL.txt"]
    objects = spark.createDataFrame([("bucket", f"c1/{folder}/{folder}{n}", 1) for n in names], "bucket string, key string, size long")
    ledger = lambda location: spark.createDataFrame([(location,), (None,)], "location string")
    (row,) = jobs.unpublished_scenes(lines, objects, ledger("x/other_EVI.tif")).collect()
    assert tuple(row) == ("l8", url, "2019-01-01", "2019-01-02", 2)
    assert jobs.unpublished_scenes(lines, objects, ledger("x/L813904520170304T000000_evi.tif")).isEmpty()


def block_join(stats):
    """How the plan joins cells with the runs of fields."""
    return re.search(r"(\w+) \[gy#\w+, block#", stats._jdf.queryExecution().executedPlan().toString()).group(1)


def test_field_runs_are_not_broadcast(spark, small_root):
    assert block_join(jobs.field_evi_stats(spark, small_root)) == "SortMergeJoin"


def test_country_report_does_not_broadcast_field_runs(spark, small_root):
    assert block_join(jobs.country_evi_report(spark, small_root)) == "SortMergeJoin"


def test_time_series_does_not_broadcast_field_runs(spark, small_root):
    assert block_join(jobs.evi_time_series(spark, small_root)) == "SortMergeJoin"
