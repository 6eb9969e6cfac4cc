"""The jobs with reference SQL also agree on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest
from sqlcheck import assert_matches_sql

from verdure.plans import catalog as C
from verdure.plans import imagery as I
from verdure.plans import validate as V

PAIRS = [
    (C.l7_spacecraft_filter, C.L7_SPACECRAFT_FILTER_SQL), (C.scenes_in_date_range, C.SCENES_IN_DATE_RANGE_SQL),
    (C.cloud_cover_filter, C.CLOUD_COVER_FILTER_SQL), (C.live_fields, C.LIVE_FIELDS_SQL),
    (C.unprocessed_scenes, C.UNPROCESSED_SCENES_SQL), (C.ledger_scene_ids, C.LEDGER_SCENE_IDS_SQL),
    (C.distinct_scene_urls, C.DISTINCT_SCENE_URLS_SQL), (C.ingest_scene_indexes, C.INGEST_SCENE_INDEXES_SQL),
    (V.check_manifest_lines, V.CHECK_MANIFEST_LINES_SQL), (V.band_completeness, V.BAND_COMPLETENESS_SQL),
    (V.has_metadata, V.HAS_METADATA_SQL), (V.split_valid, V.SPLIT_VALID_SQL),
    (V.validate_l7_scenes, V.VALIDATE_L7_SCENES_SQL), (V.plan_sentinel_downloads, V.PLAN_SENTINEL_DOWNLOADS_SQL),
    (I.masked_evi, I.MASKED_EVI_SQL), (I.raster_stats, I.RASTER_STATS_SQL),
    (I.scene_cloud_fraction, I.SCENE_CLOUD_FRACTION_SQL), (I.cloud_temperature_thresholds,
                                                           I.CLOUD_TEMPERATURE_THRESHOLDS_SQL),
    (I.majority_filter_3x3, I.MAJORITY_FILTER_3X3_SQL), (I.mosaic_latest_valid, I.MOSAIC_LATEST_VALID_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_odd_tables(spark, job, sql):
    root = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/odd"
    assert_matches_sql(job(spark, root), sql, root, digits=5)
