"""Results of the reports do not depend on how the input is partitioned or ordered."""

import pytest
from pyspark.sql import functions as F

from soundframe.operators import charts as chart_ops
from soundframe.operators import quality, reports
from soundframe.plans.catalogue import load_catalogue
from soundframe.plans.charts import load_charts
from tests.conftest import data_dir

CATALOGUE_REPORTS = [
    reports.top_song_per_decade,
    reports.popularity_rank,
    reports.top_genre_per_decade,
    reports.usa_artist_popularity,
    reports.decade_profile,
]
CHART_REPORTS = [chart_ops.position_top_tracks, chart_ops.capped_interactions, quality.chart_quality_counts]


def _text(v):
    # Means may differ in the last bits with the summation order.
    return f"{v:.10g}" if isinstance(v, float) else str(v)


def _rows(df):
    return sorted(tuple(_text(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("report", CATALOGUE_REPORTS, ids=lambda f: f.__name__)
def test_catalogue_reports_ignore_partitioning(spark, report):
    cat = load_catalogue(spark, data_dir("odd"))
    shuffled = cat.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3))
    assert _rows(report(cat)) == _rows(report(shuffled))


@pytest.mark.parametrize("report", CHART_REPORTS, ids=lambda f: f.__name__)
def test_chart_reports_ignore_partitioning(spark, report):
    charts = load_charts(spark, data_dir("odd"))
    shuffled = charts.repartition(11, F.rand(5))
    assert _rows(report(charts)) == _rows(report(shuffled))
