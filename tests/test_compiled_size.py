"""Formulas over pixels are computed once, in methods short enough for the JVM to compile."""

import re

import pytest
from verdure.plans import imagery, process

# The JVM interprets longer methods, which takes many times as long.
LONGEST = 8000


def longest_method(df, capsys) -> int:
    capsys.readouterr()
    df.explain("codegen")
    return max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))


@pytest.fixture
def whole_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("job", [imagery.cloud_temperature_thresholds, imagery.mosaic_latest_valid, process.mosaic_wgs84])
def test_filters_do_not_repeat_the_formulas(spark, small_root, whole_plans, capsys, job):
    assert longest_method(job(spark, small_root), capsys) < LONGEST
