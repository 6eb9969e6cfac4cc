"""Compare a Spark DataFrame with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df, digits=6):
    cols = df.columns
    return Counter(tuple(_norm(r[c], digits) for c in cols) for r in df.collect())


def duck_rows(sql, root, tables, digits=6):
    import duckdb
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    out = Counter(tuple(_norm(v, digits) for v in r) for r in res.fetchall())
    return cols, out


TABLES = ["l7_index", "l8_index", "s2_index", "countries", "wrs_cells", "mgrs_tiles", "fields",
          "granule_ledger", "bucket_objects", "manifest_lines", "scene_meta", "pixels"]


def assert_matches_sql(df, sql, root, digits=6):
    cols, expected = duck_rows(sql, root, TABLES, digits)
    got = rows_of(df, digits)
    assert list(df.columns) == cols, (df.columns, cols)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
