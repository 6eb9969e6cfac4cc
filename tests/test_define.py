"""The define stage against an independent computation: brute-force cells, then DuckDB for the rest."""

import duckdb
import pandas as pd
from test_spatial import intersects, parse

from verdure.operators import spatial as SP
from verdure.plans import define as D
from verdure.plans.catalog import END_DAY, START_DAY
from verdure.plans.sql import day_sql, file_name_sql, grid_sql
from verdure.sources.tables import read_table


def _box(wkt):
    pts = [p for part in parse(wkt) for ring in part for p in ring]
    xs, ys = [p[0] for p in pts], [p[1] for p in pts]
    return min(xs), min(ys), max(xs), max(ys)


def _cells(shapes, grid):
    boxes = [(k, w, _box(w)) for k, w in grid]
    out = set()
    for s in shapes:
        b = _box(s)
        for k, w, g in boxes:
            if g[0] <= b[2] and b[0] <= g[2] and g[1] <= b[3] and b[1] <= g[3] and intersects(s, w):
                out.add(k)
    return out


def test_define_l8_matches_independent_computation(spark, root):
    fields, countries, wrs = (read_table(spark, root, n) for n in ("fields", "countries", "wrs_cells"))
    aoi = [r.geom_wkt for r in SP.build_aoi(fields, countries, continents=["SA"]).collect()]
    live = [r.geom_wkt for r in fields.filter("layer in ('site', 'production') and deleted = 'F'").collect()]
    sa = [r.geom_wkt for r in countries.filter("continent = 'SA'").collect()]
    assert set(aoi) == {w for w in set(live) if any(intersects(w, c) for c in sa)}
    grid = [((r.path, r.row), r.geom_wkt) for r in wrs.collect()]
    points = [r.geom_wkt for r in fields.filter("layer = 'point'").collect()]
    cells = _cells(aoi, grid) | _cells(set(points), grid)
    con = duckdb.connect()
    for t in ("l8_index", "granule_ledger"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    con.register("cells", pd.DataFrame(sorted(cells), columns=["path", "row"]))
    want = {r[0] for r in con.execute(f"""
        WITH s AS (SELECT download_url, cloud_cover, {day_sql('acquisitiondate')} AS d,
                          'l8' || {grid_sql()} || strftime({day_sql('acquisitiondate')}, '%Y%m%d') AS scene_id
                   FROM l8_index WHERE (path, row) IN (SELECT (path, row) FROM cells)),
             done AS (SELECT substr({file_name_sql('location')}, 1, 16) AS scene_id FROM granule_ledger
                      WHERE location IS NOT NULL AND capture_date >= DATE '2018-01-01')
        SELECT DISTINCT download_url FROM s
        WHERE d >= DATE '{START_DAY}' AND d < DATE '{END_DAY}' AND cloud_cover <= 60
          AND NOT EXISTS (SELECT 1 FROM done WHERE done.scene_id = s.scene_id)""").fetchall()}
    got = {r.download_url for r in D.define_l8_image_set(spark, root).collect()}
    assert got == want
