"""Planar geometry as Spark columns: WKT parsing and exact intersection tests.

Shapes are ``array<array<array<struct<x:bigint, y:bigint>>>>``: polygon parts,
their rings, their vertices.  Coordinates are stored in micro-degrees as
integers so that orientation and crossing tests are exact (products stay
below 2**63).  A POINT is a part with one ring of one vertex.

Rules (planar longitude/latitude, never wrapped):

* a polygon's region is its ring segments plus the points inside by the
  even-odd rule over all its rings (holes are outside; a self-crossing ring
  covers its lobes); a multipolygon is the union of its parts;
* two shapes intersect when their regions share a point, touching included.

For one part against another the test is exact: some segments touch or
cross, or the first vertex of some ring of one part lies inside the other.
If no boundaries meet, each ring lies wholly inside or outside the other
region, so one vertex per ring decides.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 1_000_000  # micro-degrees per degree

def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ring_points(ring_text: Column) -> Column:
    """Vertices of one ring's text ``x y,x y,...`` (white space already normalised)."""
    pts = F.filter(F.split(F.regexp_replace(ring_text, r"[()]", ""), ","), lambda p: p != "")
    return F.transform(pts, lambda p: F.struct(
        F.round(F.split(p, " ")[0].cast("double") * SCALE).cast("long").alias("x"),
        F.round(F.split(p, " ")[1].cast("double") * SCALE).cast("long").alias("y")))


def _part_rings(part_text: Column) -> Column:
    return F.transform(F.split(F.regexp_replace(part_text, r"^\(+|\)+$", ""), r"\),\("), _ring_points)


def parse_wkt(wkt) -> Column:
    """WKT POINT, POLYGON or MULTIPOLYGON text to parts of rings of integer vertices.

    White space is normalised once per row (single spaces, none next to
    brackets and commas) so the splits inside the lambdas are plain literals.
    """
    w = F.regexp_replace(F.regexp_replace(F.trim(_c(wkt)), r"\s+", " "), r" ?([(),]) ?", "$1")
    kind = F.upper(F.regexp_extract(w, r"^([A-Za-z]+)", 1))
    body = F.regexp_replace(w, r"^[A-Za-z]+", "")
    multi_parts = F.split(F.regexp_replace(body, r"^\(\(\(|\)\)\)$", ""), r"\)\),\(\(")
    return (F.when(kind == "POINT", F.array(F.array(_ring_points(body))))
            .when(kind == "POLYGON", F.array(_part_rings(body)))
            .when(kind == "MULTIPOLYGON", F.transform(multi_parts, _part_rings)))


def bbox(points) -> Column:
    """Bounding box struct of a flat vertex array."""
    pts = _c(points)
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return F.struct(F.array_min(xs).alias("x0"), F.array_min(ys).alias("y0"),
                    F.array_max(xs).alias("x1"), F.array_max(ys).alias("y1"))


def segments(rings) -> Column:
    """All segments of a part's rings, each ring closed (last vertex back to the first)."""
    def ring_segs(r):
        n = F.size(r)
        return F.transform(F.sequence(F.lit(0), n - 1),
                           lambda i: F.struct(r[i].alias("a"), r[(i + 1) % n].alias("b")))
    return F.flatten(F.transform(F.filter(_c(rings), lambda r: F.size(r) > 0), ring_segs))


def _orient(p, q, r) -> Column:
    return F.signum((q["x"] - p["x"]) * (r["y"] - p["y"]) - (q["y"] - p["y"]) * (r["x"] - p["x"]))


def _on_box(p, q, r) -> Column:
    return ((F.least(p["x"], q["x"]) <= r["x"]) & (r["x"] <= F.greatest(p["x"], q["x"]))
            & (F.least(p["y"], q["y"]) <= r["y"]) & (r["y"] <= F.greatest(p["y"], q["y"])))


def segments_meet(s, t) -> Column:
    """Exact test that two closed segments share a point (degenerate segments included)."""
    a, b, c, d = s["a"], s["b"], t["a"], t["b"]
    o1, o2, o3, o4 = _orient(a, b, c), _orient(a, b, d), _orient(c, d, a), _orient(c, d, b)
    proper = (o1 * o2 < 0) & (o3 * o4 < 0)
    return (proper | ((o1 == 0) & _on_box(a, b, c)) | ((o2 == 0) & _on_box(a, b, d))
            | ((o3 == 0) & _on_box(c, d, a)) | ((o4 == 0) & _on_box(c, d, b)))


def _crosses_ray(s, pt) -> Column:
    """Whether segment ``s`` crosses the ray from ``pt`` towards +x (half-open rule)."""
    x1, y1, x2, y2 = s["a"]["x"], s["a"]["y"], s["b"]["x"], s["b"]["y"]
    straddles = (y1 > pt["y"]) != (y2 > pt["y"])
    dy = y2 - y1
    lhs = (pt["x"] - x1) * dy
    rhs = (pt["y"] - y1) * (x2 - x1)
    return straddles & F.when(dy > 0, lhs < rhs).otherwise(lhs > rhs)


def point_in_part(pt, segs) -> Column:
    """Even-odd test of a vertex against a part's segments (strict interior)."""
    n = F.aggregate(segs, F.lit(0), lambda acc, s: acc + F.when(_crosses_ray(s, pt), 1).otherwise(0))
    return n % 2 == 1


def parts_intersect(rings_a, segs_a, rings_b, segs_b) -> Column:
    """Exact intersection of two parts given their rings and precomputed segments."""
    edge = F.exists(segs_a, lambda s: F.exists(segs_b, lambda t: segments_meet(s, t)))
    a_in_b = F.exists(F.filter(rings_a, lambda r: F.size(r) > 0), lambda r: point_in_part(r[0], segs_b))
    b_in_a = F.exists(F.filter(rings_b, lambda r: F.size(r) > 0), lambda r: point_in_part(r[0], segs_a))
    return edge | a_in_b | b_in_a


def point_wkt(x, y) -> Column:
    return F.format_string("POINT(%s %s)", _c(x), _c(y))
