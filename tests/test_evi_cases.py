"""Hand-computed EVI cases: raw index, cloud/fill mask and range mask."""

import datetime as dt

import pytest

from verdure.operators import vegetation as V

META = ("scene_id string, source string, width int, height int, epsg int, x0 double, dx double, y0 double, "
        "dy double, sun_elevation double, sun_azimuth double, refl_mult double, refl_add double, rad_mult double, "
        "rad_add double, k1 double, k2 double, qcal_max int, acquired_at timestamp_ntz")
PIX = ("scene_id string, px int, py int, blue int, green int, red int, nir int, swir1 int, swir2 int, "
       "cirrus int, thermal int, fmask tinyint")

# (blue, red, nir, mask, raw evi, final evi)
CASES = [
    (500, 800, 4000, 1, 0.531561, 0.531561),
    (500, 800, 4000, 2, 0.531561, None),
    (500, 800, 4000, 3, 0.531561, None),
    (500, 800, 4000, 5, 0.531561, 0.531561),
    (1000, 1000, 1000, 1, 0.0, None),
    (400, 300, 9000, 1, 1.221910, None),
    (500, 2000, 1000, 1, -0.129870, None),
    (2000, 500, 2000, 1, None, None),
    (0, 3000, 1000, 1, 0.0, None),
    (500, 800, 4000, None, 0.531561, 0.531561),
]


@pytest.fixture()
def scene(spark):
    meta = spark.createDataFrame([("S2X", "sentinel", 10, 1, 32722, 0.0, 20.0, 0.0, -20.0, 40.0, 120.0, 0.0001,
                                   0.0, None, None, None, None, 65535, dt.datetime(2018, 1, 1))], META)
    rows = [("S2X", i, 0, b, 600, r, n, 900, 800, 10, None, m) for i, (b, r, n, m, _, _) in enumerate(CASES)]
    rows.append(rows[0])  # a pixel delivered twice
    return spark.createDataFrame(rows, PIX), meta


def test_raw_evi(scene):
    pixels, meta = scene
    got = {r.px: r.evi for r in V.raw_evi(pixels, meta).collect()}
    assert len(got) == len(CASES)
    for i, case in enumerate(CASES):
        expect = case[4] if case[0] != 0 else None
        if expect is None:
            assert got[i] is None, (i, got[i])
        else:
            assert got[i] == pytest.approx(expect, abs=1e-6), i


def test_masked_evi(scene):
    pixels, meta = scene
    got = {r.px: r.evi for r in V.masked_evi(pixels, meta).collect()}
    for i, case in enumerate(CASES):
        if case[5] is None:
            assert got[i] is None, (i, got[i])
        else:
            assert got[i] == pytest.approx(case[5], abs=1e-6)


def test_landsat_reflectance_uses_sun_elevation(spark):
    meta = spark.createDataFrame([("LC8", "l8", 1, 1, 32621, 0.0, 30.0, 0.0, -30.0, 30.0, 120.0, 2e-5, -0.1, 3.342e-4,
                                   0.1, 774.89, 1321.08, 65535, dt.datetime(2018, 1, 1))], META)
    pixels = spark.createDataFrame([("LC8", 0, 0, 10000, 11000, 12000, 20000, 9000, 8000, 5000, 30000, 1)], PIX)
    from verdure.operators import radiometry as R
    r = R.toa_reflectance(pixels, meta).collect()[0]
    assert r.blue == pytest.approx(10000 * (2e-5 * 10000 - 0.1) / 0.5)
    bt = R.brightness_temperature(pixels, meta).collect()[0].bt_celsius
    radiance = 3.342e-4 * 30000 + 0.1
    import math
    assert bt == pytest.approx(1321.08 / math.log(774.89 / radiance + 1) - 273.15)


def test_pixel_angles_geometry(spark):
    import math

    from verdure.operators import radiometry as R
    meta = spark.createDataFrame([("LC8", "l8", 11, 1, 32621, 0.0, 30.0, 0.0, -30.0, 35.0, 140.0, 2e-5, -0.1, 3.3e-4,
                                   0.1, 774.89, 1321.08, 65535, dt.datetime(2018, 1, 1))], META)
    pixels = spark.createDataFrame([("LC8", x, 0, 1, 1, 1, 1, 1, 1, 1, 1, 1) for x in range(11)], PIX)
    rows = {r.px: r for r in R.pixel_angles(pixels, meta).collect()}
    assert all(r.sun_zenith == pytest.approx(55.0) and r.sun_azimuth == 140.0 for r in rows.values())
    vz = [rows[x].view_zenith for x in range(11)]
    assert vz[5] == min(vz) and vz[0] > vz[2] > vz[4]
    assert vz[0] == pytest.approx(vz[10])
    assert vz[0] == pytest.approx(math.degrees(math.atan(5 * 30.0 / 705000.0)), rel=1e-9)
    assert rows[0].view_azimuth == 90.0 and rows[10].view_azimuth == 270.0
