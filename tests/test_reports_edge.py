import datetime

from soundframe import session
from soundframe.operators import charts as chart_ops
from soundframe.operators import features, reports
from tests.helpers import typed_catalogue

D = datetime.date


def test_peak_is_numeric_and_title_artist_from_one_row(spark):
    cat = typed_catalogue(
        spark,
        [
            dict(row_id=1, title="a", artist="z", usa=1, popularity=9.5, release_date=D(1971, 1, 1)),
            dict(row_id=2, title="b", artist="y", usa=1, popularity=20.125, release_date=D(1972, 1, 1)),
            dict(row_id=3, title="c", artist="x", usa=1, popularity=100.0, release_date=D(1973, 1, 1)),
            dict(row_id=4, title="a", artist="z", usa=1, popularity=50.0, release_date=D(1990, 1, 1)),
            dict(row_id=5, title="b", artist="y", usa=1, popularity=50.0, release_date=D(1991, 1, 1)),
            dict(row_id=6, title="q", artist="q", usa=0, popularity=900.0, release_date=D(1990, 1, 1)),
        ],
    )
    got = [tuple(r) for r in reports.top_song_per_decade(cat).collect()]
    assert got == [(1970, 100.0, "c", "x"), (1990, 50.0, "b", "y")]


def test_artists_ranked_by_mean_not_total(spark):
    cat = typed_catalogue(
        spark,
        [dict(row_id=i, artist="A", usa=1, popularity=10.0) for i in range(3)]
        + [dict(row_id=9, artist="B", usa=1, popularity=20.0)],
    )
    got = [(r.artist, r.total_popularity) for r in reports.usa_artist_popularity(cat).collect()]
    assert got == [("B", 20.0), ("A", 30.0)]


def test_distinct_songs_count_null_pairs(spark):
    cat = typed_catalogue(
        spark,
        [dict(row_id=1, title="a", artist=None), dict(row_id=2, title="a", artist="x"), dict(row_id=3, title="a", artist="x")],
    )
    assert reports.distinct_song_count(cat).first()[0] == 2


def test_null_genre_counts_zero_and_ties_go_to_lower_genre(spark):
    rows = [dict(row_id=i, genre=None, release_date=D(1980, 1, 1)) for i in range(3)]
    rows += [dict(row_id=10 + i, genre="pop", release_date=D(1980, 1, 1)) for i in range(2)]
    rows += [dict(row_id=20 + i, genre="rap", release_date=D(1980, 1, 1)) for i in range(2)]
    cat = typed_catalogue(spark, rows)
    counts = {r.genre: r.counts for r in reports.genre_counts_by_decade(cat).collect()}
    assert counts == {None: 0, "pop": 2, "rap": 2}
    assert [tuple(r) for r in reports.top_genre_per_decade(cat).collect()] == [(1980, "pop", 2)]


def test_first_complete_row_skips_incomplete_first_row(spark):
    cat = typed_catalogue(
        spark,
        [
            dict(row_id=1, title="s", artist="a", genre="pop", tempo=None),
            dict(row_id=2, title="s", artist="a", genre="pop", tempo=100.0),
            dict(row_id=3, title="s", artist="a", genre="pop", tempo=110.0),
        ],
    )
    assert [r.row_id for r in features.similarity_corpus(cat).collect()] == [2]


def test_cohorts_keep_a_row_in_both(spark):
    cat = typed_catalogue(spark, [dict(row_id=1, title="t", artist="a", rap=1, k_pop=1)])
    got = sorted((r.cohort, r.is_rap, r.is_kpop) for r in features.rap_kpop_cohorts(cat).collect())
    assert got == [("kpop", 0, 1), ("rap", 1, 0)]


def test_popularity_is_rounded_once_and_may_be_very_large(spark):
    rows = [
        dict(row_id=1, title="a", artist="x", usa=1, popularity=1.0049999, release_date=datetime.date(1990, 1, 1)),
        dict(row_id=2, title="b", artist="y", usa=1, popularity=2.005, release_date=datetime.date(2000, 1, 1)),
        dict(row_id=3, title="c", artist="z", usa=1, popularity=1e30),
        dict(row_id=4, title="d", artist="z", usa=1, popularity=3e30),
    ]
    cat = typed_catalogue(spark, rows)
    assert [r.popularity for r in reports.top_song_per_decade(cat).collect()] == [1.0, 2.01]
    best = reports.usa_artist_popularity(cat).collect()
    assert [(r.artist, r.total_popularity, r.avg_popularity) for r in best] == [("z", 4e30, 2e30), ("y", 2.01, 2.005), ("x", 1.0, 1.0049999)]
    assert {r.artist: r.total_popularity for r in reports.artist_profile(cat).collect()} == {"z": 4e30, "y": 2.01, "x": 1.0}


def test_chart_runs_are_numbered_by_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    day = "date_add(date '2020-01-01', cast(id % 10 as int) * 2) date"
    rows = spark.range(2000).selectExpr("1 position", "'t' track", day, "concat('c', id div 10 % 2) country", "concat('u', id div 10) uri")
    runs = chart_ops.chart_runs(rows)
    assert runs.rdd.getNumPartitions() == 20
    assert runs.groupBy("run", "days", "days_away").count().count() == 10 and runs.count() == 2000
