"""Values at which careless parsing, ordering or summing would give other results."""

import pytest

from soundframe.operators.quality import chart_quality_counts
from soundframe.operators.reports import find_song, usa_artist_popularity
from soundframe.sources import read_chart_entries, read_lookups
from tests.helpers import typed_catalogue


def test_chart_csv_is_read_by_column_name(spark, tmp_path):
    (tmp_path / "feed.csv").write_text("date,country,position,uri,track\n2019-01-02,us,3,mus:track:x,Song\n,,n/a,,Other\n")
    first, second = read_chart_entries(spark, str(tmp_path / "feed.csv"), "csv").orderBy("track").collect()[::-1]
    assert (first.position, first.track, str(first.date), first.country, first.loaded_at) == (3, "Song", "2019-01-02", "us", None)
    assert (second.position, second.track, second.date) == (None, "Other", None)


def test_lookup_csv_has_a_header(spark, tmp_path):
    (tmp_path / "asked.csv").write_text("title,lookup_id,artist,asked_at\nSong,7,A,2021-01-02 03:04:05\n")
    row = read_lookups(spark, str(tmp_path / "asked.csv"), "csv").first()
    assert (row.lookup_id, row.title, row.artist, str(row.asked_at)) == (7, "Song", "A", "2021-01-02 03:04:05")


def test_equal_means_tie_by_artist(spark):
    rows = [("B", 0.1), ("B", 0.2), ("B", 0.3), ("A", 0.2)]
    catalogue = typed_catalogue(spark, [{"row_id": i, "artist": a, "popularity": p, "usa": 1} for i, (a, p) in enumerate(rows)])
    found = usa_artist_popularity(catalogue).orderBy("rank").collect()
    assert [(r.artist, r.avg_popularity) for r in found] == [("A", 0.2), ("B", 0.2)]


@pytest.mark.parametrize(("listed", "asked"), [("ΟΔΟΣ", "οδοσ"), ("İstanbul", "istanbul")])
def test_titles_match_in_any_case(spark, listed, asked):
    catalogue = typed_catalogue(spark, [{"row_id": 1, "title": listed, "artist": "A"}])
    lookups = spark.createDataFrame([(5, asked, "A")], "lookup_id long, title string, artist string")
    assert [tuple(r) for r in find_song(catalogue, lookups).collect()] == [(5, 1)]


def test_empty_feed_counts_zero_rows(spark):
    empty = spark.createDataFrame(
        [], "position int, track string, date date, country string, uri string, loaded_at timestamp_ntz"
    )
    assert set(chart_quality_counts(empty).first()) == {0}
