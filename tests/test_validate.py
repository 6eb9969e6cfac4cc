import pytest
from sqlcheck import assert_matches_sql

from verdure.plans import validate as P


@pytest.mark.parametrize("job,sql", [
    (P.split_urls, P.SPLIT_URLS_SQL),
    (P.filter_objects, P.FILTER_OBJECTS_SQL),
    (P.scene_objects, P.SCENE_OBJECTS_SQL),
    (P.band_completeness, P.BAND_COMPLETENESS_SQL),
    (P.has_metadata, P.HAS_METADATA_SQL),
    (P.split_valid, P.SPLIT_VALID_SQL),
    (P.check_manifest_lines, P.CHECK_MANIFEST_LINES_SQL),
    (P.validate_l8_scenes, P.VALIDATE_L8_SCENES_SQL),
    (P.validate_l7_scenes, P.VALIDATE_L7_SCENES_SQL),
    (P.validate_sentinel_scenes, P.VALIDATE_SENTINEL_SCENES_SQL),
    (P.plan_l8_downloads, P.PLAN_L8_DOWNLOADS_SQL),
    (P.plan_l7_downloads, P.PLAN_L7_DOWNLOADS_SQL),
    (P.plan_sentinel_downloads, P.PLAN_SENTINEL_DOWNLOADS_SQL),
])
def test_job_matches_reference_sql(spark, root, job, sql):
    assert_matches_sql(job(spark, root), sql, root)
