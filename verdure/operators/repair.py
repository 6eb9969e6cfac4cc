"""Geometry repair of area-of-interest shapes.

Validity is tested with Spark expressions on every shape; only invalid rows
reach the Python repair (a pandas UDF), which closes rings, drops repeated
vertices and degenerate rings, and splits self-crossing rings into their
simple loops so that every lobe of a bow tie survives.  Every result is a
MULTIPOLYGON of polygon parts only.
"""

from __future__ import annotations

import re
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdure.functions import geometry as G
from verdure.session import ship_package


def _ring_invalid(r):
    """Ring problems: unclosed, repeated consecutive vertices, too few vertices or self-crossing."""
    n = F.size(r)
    unclosed = (r[0]["x"] != r[n - 1]["x"]) | (r[0]["y"] != r[n - 1]["y"])
    repeated = F.exists(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                        lambda i: (n > 1) & (r[i]["x"] == r[i - 1]["x"]) & (r[i]["y"] == r[i - 1]["y"]))
    segs = F.transform(F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))),
                       lambda i: F.struct(r[i].alias("a"), r[i + 1].alias("b")))
    m = F.size(segs)
    crossing = F.exists(F.sequence(F.lit(0), m - 1), lambda i: F.exists(
        F.sequence(F.lit(0), m - 1),
        lambda j: (j > i + 1) & ~((i == 0) & (j == m - 1)) & G.segments_meet(segs[i], segs[j])))
    return (n < 4) | unclosed | repeated | crossing


def invalid_flag(wkt_col: str = "geom_wkt"):
    parts = G.parse_wkt(wkt_col)
    return F.exists(parts, lambda rings: F.exists(rings, _ring_invalid))


_NUM = re.compile(r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?")


def _parse(wkt: str):
    kind = wkt.strip().split("(", 1)[0].strip().upper()
    body = wkt.strip()[len(kind):].strip()
    if kind == "POINT":
        return []
    if kind == "POLYGON":
        parts_txt = [body]
    else:
        parts_txt = re.split(r"\)\s*\)\s*,\s*\(\s*\(", body[1:-1])
    parts = []
    for pt in parts_txt:
        rings = []
        for rt in re.split(r"\)\s*,\s*\(", pt):
            nums = [Fraction(x) for x in _NUM.findall(rt)]
            rings.append(list(zip(nums[0::2], nums[1::2])))
        parts.append(rings)
    return parts


def _clean(ring):
    out = []
    for p in ring:
        if not out or out[-1] != p:
            out.append(p)
    if len(out) > 1 and out[0] == out[-1]:
        out.pop()
    return out


def _area2(loop):
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(loop, loop[1:] + loop[:1]))


def _cross(p, q, r, s):
    """Intersection parameters of segments pq and rs when they cross at a single point."""
    d = (q[0] - p[0]) * (s[1] - r[1]) - (q[1] - p[1]) * (s[0] - r[0])
    if d == 0:
        return None
    t = ((r[0] - p[0]) * (s[1] - r[1]) - (r[1] - p[1]) * (s[0] - r[0])) / d
    u = ((r[0] - p[0]) * (q[1] - p[1]) - (r[1] - p[1]) * (q[0] - p[0])) / d
    if 0 <= t <= 1 and 0 <= u <= 1:
        return t, u
    return None


def _split_loops(ring):
    """Split a closed vertex cycle at its self-crossings into simple loops."""
    n = len(ring)
    segs = [(ring[i], ring[(i + 1) % n]) for i in range(n)]
    cuts = {i: [] for i in range(n)}
    for i in range(n):
        for j in range(i + 2, n):
            if i == 0 and j == n - 1:
                continue
            hit = _cross(*segs[i], *segs[j])
            if hit:
                t, u = hit
                p = (segs[i][0][0] + t * (segs[i][1][0] - segs[i][0][0]),
                     segs[i][0][1] + t * (segs[i][1][1] - segs[i][0][1]))
                cuts[i].append((t, p))
                cuts[j].append((u, p))
    walk = []
    for i in range(n):
        walk.append(segs[i][0])
        for _, p in sorted(cuts[i]):
            if p != walk[-1]:
                walk.append(p)
    walk = _clean(walk)
    loops, stack, seen = [], [], {}
    for p in walk + walk[:1]:
        if p in seen:
            k = seen[p]
            loop = stack[k:]
            stack = stack[:k + 1]
            seen = {q: i for i, q in enumerate(stack)}
            if len(loop) >= 3 and _area2(loop) != 0:
                loops.append(loop)
        else:
            seen[p] = len(stack)
            stack.append(p)
    if len(stack) >= 3 and _area2(stack) != 0:
        loops.append(stack)
    return loops


def _inside(pt, loop):
    x, y = pt
    c = False
    for (x1, y1), (x2, y2) in zip(loop, loop[1:] + loop[:1]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            c = not c
    return c


def _fmt(v: Fraction) -> str:
    f = float(v)
    return repr(f) if f != int(f) else f"{f:.1f}"


def repair_wkt(wkt: str) -> str | None:
    """Valid MULTIPOLYGON text for a shape, or None when nothing with area is left."""
    polys = []
    for rings in _parse(wkt):
        shells = []
        holes = []
        for k, ring in enumerate(rings):
            loops = _split_loops(_clean(ring))
            (shells if k == 0 else holes).extend(loops)
        for sh in shells:
            own = [h for h in holes if _inside(h[0], sh)]
            polys.append([sh] + own)
    if not polys:
        return None
    txt = ", ".join("(" + ", ".join("(" + ", ".join(f"{_fmt(x)} {_fmt(y)}" for x, y in r + r[:1]) + ")"
                                    for r in poly) + ")" for poly in polys)
    return f"MULTIPOLYGON({txt})"


def _wrap(wkt: str) -> str | None:
    w = wkt.strip()
    kind = w.split("(", 1)[0].strip().upper()
    if kind == "POLYGON":
        return "MULTIPOLYGON(" + w[len(kind):].strip() + ")"
    if kind == "MULTIPOLYGON":
        return "MULTIPOLYGON" + w[len(kind):].strip()
    return None


def _repair_series(wkts: pd.Series) -> pd.Series:
    return wkts.map(lambda w: repair_wkt(w) if w is not None else None)


def repair_geometries(aoi: DataFrame) -> DataFrame:
    """(aoi_id, geom_wkt, was_valid, repaired_wkt) with every shape as a valid multipolygon."""
    ship_package(aoi.sparkSession)
    flagged = aoi.select("aoi_id", "geom_wkt", (~invalid_flag("geom_wkt")).alias("was_valid"))
    wrapped = F.regexp_replace(F.regexp_replace(F.trim("geom_wkt"), r"^POLYGON\s*", "MULTIPOLYGON("),
                               r"^(MULTIPOLYGON\(\(\(.*\)\)\))$", "$1")
    polygon = F.upper(F.trim("geom_wkt")).startswith("POLYGON")
    valid_out = F.when(polygon, F.concat(wrapped, F.lit(")"))).otherwise(F.trim("geom_wkt"))
    good = flagged.filter("was_valid").withColumn("repaired_wkt", valid_out)
    repair = F.pandas_udf(_repair_series, T.StringType())
    bad = flagged.filter(~F.col("was_valid")).withColumn("repaired_wkt", repair("geom_wkt"))
    return good.unionByName(bad)

