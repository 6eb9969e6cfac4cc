"""Spatial join: hand cases and an independent brute-force check over real tables."""

import re
from fractions import Fraction

import pytest

from verdure.operators import repair as RP
from verdure.operators import spatial as SP
from verdure.sources.tables import read_table

NUM = re.compile(r"[-+]?(?:\d+\.?\d*|\.\d+)")


def parse(wkt):
    kind = wkt.split("(", 1)[0].strip().upper()
    if kind == "POINT":
        x, y = NUM.findall(wkt)
        return [[[(Fraction(x), Fraction(y))]]]
    body = wkt[len(kind):].strip()
    parts = [body] if kind == "POLYGON" else re.split(r"\)\s*\)\s*,\s*\(\s*\(", body[1:-1])
    out = []
    for p in parts:
        rings = []
        for r in re.split(r"\)\s*,\s*\(", p):
            n = [Fraction(v) for v in NUM.findall(r)]
            rings.append(list(zip(n[0::2], n[1::2])))
        out.append(rings)
    return out


def segs(rings):
    return [(r[i], r[(i + 1) % len(r)]) for r in rings for i in range(len(r))]


def orient(p, q, r):
    v = (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])
    return (v > 0) - (v < 0)


def on(p, q, r):
    return min(p[0], q[0]) <= r[0] <= max(p[0], q[0]) and min(p[1], q[1]) <= r[1] <= max(p[1], q[1])


def meet(s, t):
    a, b = s
    c, d = t
    o1, o2, o3, o4 = orient(a, b, c), orient(a, b, d), orient(c, d, a), orient(c, d, b)
    if o1 * o2 < 0 and o3 * o4 < 0:
        return True
    return ((o1 == 0 and on(a, b, c)) or (o2 == 0 and on(a, b, d)) or (o3 == 0 and on(c, d, a))
            or (o4 == 0 and on(c, d, b)))


def inside(pt, rings):
    x, y = pt
    c = False
    for (x1, y1), (x2, y2) in segs(rings):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            c = not c
    return c


def intersects(wa, wb):
    for pa in parse(wa):
        for pb in parse(wb):
            if any(meet(s, t) for s in segs(pa) for t in segs(pb)):
                return True
            if any(inside(r[0], pb) for r in pa) or any(inside(r[0], pa) for r in pb):
                return True
    return False


def test_fields_in_regions_matches_brute_force(spark, root):
    fields, countries = read_table(spark, root, "fields"), read_table(spark, root, "countries")
    got = {(r.field_id, r.l0_iso_code) for r in SP.fields_in_regions(fields, countries).collect()}
    live = {r.field_id: r.geom_wkt for r in SP.distinct_live_fields(fields).collect()}
    cs = [(r.l0_iso_code, r.geom_wkt) for r in countries.collect()]
    want = {(f, c) for f, w in live.items() for c, cw in cs if intersects(w, cw)}
    assert got == want


CASES = [
    ("POLYGON((2 0, 3 0, 3 1, 2 1, 2 0))", True),        # shares an edge
    ("POLYGON((2 2, 3 2, 3 3, 2 2))", True),             # touches a corner
    ("POLYGON((0.8 0.8, 1.2 0.8, 1.2 1.2, 0.8 0.8))", False),  # inside the hole
    ("POINT(1 1)", False),                               # point in the hole
    ("POINT(0.5 1)", True),                              # point on the hole's edge
    ("POLYGON((2.5 2.5, 3 2.5, 3 3, 2.5 2.5))", False),  # boxes apart
    ("POLYGON((1.9 -1, 2.1 -1, 2.1 -0.5, 1.9 -1))", False),  # overlapping box only below
    ("POLYGON((-1 -1, 3 3, 3 -1, -1 3, -1 -1))", True),  # bow tie over the square
    ("MULTIPOLYGON(((9 9, 10 9, 10 10, 9 9)), ((1.6 1.6, 1.7 1.6, 1.7 1.7, 1.6 1.6)))", True),
    ("POLYGON((-5 -5, 5 -5, 5 5, -5 5, -5 -5))", True),  # contains the square
]


@pytest.mark.parametrize("wkt,expected", CASES)
def test_hand_cases(spark, wkt, expected):
    square = "POLYGON((0 0, 2 0, 2 2, 0 2, 0 0),(0.5 0.5, 1.5 0.5, 1.5 1.5, 0.5 1.5, 0.5 0.5))"
    a = spark.createDataFrame([(1, square)], "k int, geom_wkt string")
    b = spark.createDataFrame([("x", wkt)], "name string, geom_wkt string")
    got = SP.intersecting_pairs(a, ["k"], b, ["name"]).count() == 1
    assert got == expected == intersects(square, wkt)


def test_repair_splits_bow_tie_and_output_is_valid(spark):
    fixed = RP.repair_wkt("POLYGON((0 0, 2 2, 2 0, 0 2, 0 0))")
    assert fixed.startswith("MULTIPOLYGON") and fixed.count("((") == 2
    rows = [(1, "POLYGON((0 0, 2 2, 2 0, 0 2, 0 0))"), (2, "POLYGON((0 0, 1 0, 1 0, 1 1, 0 0))"),
            (3, "POLYGON((0 0, 1 0, 1 1, 0 1, 0 0))")]
    df = spark.createDataFrame(rows, "aoi_id long, geom_wkt string")
    out = {r.aoi_id: r for r in RP.repair_geometries(df).collect()}
    assert out[3].was_valid and out[3].repaired_wkt == "MULTIPOLYGON((0 0, 1 0, 1 1, 0 1, 0 0))".replace(
        "MULTIPOLYGON(", "MULTIPOLYGON((") + ")"
    assert not out[1].was_valid and not out[2].was_valid
    check = spark.createDataFrame([(r.repaired_wkt,) for r in out.values()], "geom_wkt string")
    assert check.filter(RP.invalid_flag("geom_wkt")).count() == 0
    # The repaired bow tie covers the same points as the even-odd reading of the original.
    assert intersects(out[1].repaired_wkt, "POINT(1.5 1)") and not intersects(out[1].repaired_wkt, "POINT(1 1.5)")
