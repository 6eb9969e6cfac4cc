import pytest
from sqlcheck import assert_matches_sql

from verdure.plans import imagery as P


@pytest.mark.parametrize("job,sql", [
    (P.toa_reflectance, P.TOA_REFLECTANCE_SQL),
    (P.brightness_temperature, P.BRIGHTNESS_TEMPERATURE_SQL),
    (P.saturation_mask, P.SATURATION_MASK_SQL),
    (P.raw_evi, P.RAW_EVI_ONLY_SQL),
    (P.apply_cloud_mask, P.APPLY_CLOUD_MASK_SQL),
    (P.mask_range, P.MASK_RANGE_SQL),
    (P.masked_evi, P.MASKED_EVI_SQL),
    (P.raster_stats, P.RASTER_STATS_SQL),
    (P.scene_cloud_fraction, P.SCENE_CLOUD_FRACTION_SQL),
    (P.granule_names, P.GRANULE_NAMES_SQL),
    (P.mosaic_latest_valid, P.MOSAIC_LATEST_VALID_SQL),
    (P.potential_cloud_pixels, P.POTENTIAL_CLOUD_PIXELS_SQL),
    (P.water_snow_test, P.WATER_SNOW_TEST_SQL),
    (P.cloud_temperature_thresholds, P.CLOUD_TEMPERATURE_THRESHOLDS_SQL),
    (P.majority_filter_3x3, P.MAJORITY_FILTER_3X3_SQL),
    (P.overviews, P.OVERVIEWS_SQL),
])
def test_job_matches_reference_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), sql, root, digits=5)
