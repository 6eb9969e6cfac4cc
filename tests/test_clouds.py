"""Cloud objects against a brute-force flood fill, block independence, classifier quality law."""

import re
from collections import deque
from verdure.operators import vegetation as V


def brute_force_objects(cells):
    """8-connected flood fill over a set of (scene, px, py)."""
    todo = set(cells)
    out = {}
    while todo:
        start = todo.pop()
        comp = [start]
        q = deque([start])
        while q:
            s, x, y = q.popleft()
            for dx in (-1, 0, 1):
                for dy in (-1, 0, 1):
                    n = (s, x + dx, y + dy)
                    if n in todo:
                        todo.remove(n)
                        comp.append(n)
                        q.append(n)
        first = min(comp, key=lambda c: (c[2], c[1]))
        for c in comp:
            out[c] = (first[2], first[1], len(comp))
    return out


SHADOW_META = "scene_id string, dx double, sun_elevation double, sun_azimuth double, width int, height int"


def shuffles_pixels(rows):
    """Whether the plan shuffles one row per pixel."""
    return "px#" in "".join(re.findall(r"hashpartitioning\([^)]*\)", rows._jdf.queryExecution().executedPlan().toString()))


def test_cloud_fraction_counts_repeated_pixels_once_without_shuffling_them(spark):
    rows = [("s", x, 0, x % 8 if x % 8 < 7 else None) for x in range(160)]
    out = V.scene_cloud_fraction(spark.createDataFrame(rows + rows[:70], "scene_id string, px int, py int, fmask int"))
    r = out.first()
    assert (r.fill_px, r.clear_px, r.cloud_px, r.shadow_px, r.snow_px, r.water_px, r.unknown_px, r.cloud_fraction) == (20, 20, 20, 20, 20, 20, 40, 0.4)
    assert not shuffles_pixels(out)
