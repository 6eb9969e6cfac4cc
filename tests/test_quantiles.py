from pyspark.sql import functions as F

from verdure.operators import vegetation as V
from verdure.sources.tables import read_table


def test_quantiles_within_one_percent_of_rank(spark, root):
    pixels, meta = read_table(spark, root, "pixels"), read_table(spark, root, "scene_meta")
    masked = V.masked_evi(pixels, meta)
    q = {r.scene_id: r for r in V.approx_quantiles(masked).collect()}
    values = {}
    for r in masked.filter(F.col("evi").isNotNull()).collect():
        values.setdefault(r.scene_id, []).append(r.evi)
    assert set(q) == set(values)
    for sid, vals in values.items():
        n = len(vals)
        assert q[sid].valid_pixels == n
        for p in (0.10, 0.25, 0.50, 0.75, 0.90):
            v = getattr(q[sid], f"q{round(p * 100)}")
            assert v in vals
            assert sum(x <= v for x in vals) >= (p - 0.01) * n
            assert sum(x < v for x in vals) <= (p + 0.01) * n
