import math

import numpy as np
from pyspark.sql import functions as F

from soundframe.operators import reports, sketches
from soundframe.plans.catalogue import load_catalogue
from soundframe.plans.charts import load_charts
from soundframe.sources import clean_chart_entries
from tests.conftest import data_dir


def test_heavy_hitters_within_bounds(spark):
    charts = load_charts(spark, data_dir("sf0.01"))
    clean = clean_chart_entries(charts)
    n = clean.count()
    exact = {r.track: r["count"] for r in clean.groupBy("track").count().collect()}
    got = {r.track: r.appearances_estimate for r in sketches.approx_top_tracks(charts).collect()}
    for track, c in exact.items():
        if c >= 0.01 * n:
            assert track in got
        if c < 0.009 * n:
            assert track not in got
    for track, est in got.items():
        assert abs(est - exact[track]) <= 0.001 * n


def test_distinct_estimates_within_five_percent(spark):
    charts = load_charts(spark, data_dir("sf0.01"))
    exact = {
        r.position: r.n
        for r in clean_chart_entries(charts).groupBy("position").agg(F.count_distinct("track").alias("n")).collect()
    }
    for r in sketches.approx_distinct_tracks_per_position(charts).collect():
        assert abs(r.tracks_estimate - exact[r.position]) <= 0.05 * exact[r.position]
    cat = load_catalogue(spark, data_dir("sf0.01"))
    want = reports.distinct_song_count(cat).first()[0]
    assert abs(reports.approx_distinct_songs(cat).first()[0] - want) <= 0.05 * want


def test_quantiles_within_rank_error(spark):
    cat = load_catalogue(spark, data_dir("sf0.01"))
    got = sketches.approx_popularity_quantiles_by_decade(cat).toPandas()
    values = (
        reports.with_decade(cat)
        .where(F.col("decade").isNotNull() & F.col("popularity").isNotNull())
        .select("decade", "popularity")
        .toPandas()
    )
    for r in got.itertuples():
        v = np.sort(values[values.decade == r.decade]["popularity"].to_numpy())
        assert r.rows == len(v)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(v))
            ranks = np.nonzero(v == est)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - target)) <= 0.01 * len(v) + 1
