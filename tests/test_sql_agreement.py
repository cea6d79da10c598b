"""Every job with a SQL statement of its result agrees with DuckDB on small and odd tables."""

import pytest

from soundframe.plans import catalogue, charts, features
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = {
    "ingest_song_catalogue": (catalogue.ingest_song_catalogue, catalogue.INGEST_SONG_CATALOGUE_SQL),
    "catalogue_quality_counts": (catalogue.catalogue_quality_counts, catalogue.CATALOGUE_QUALITY_COUNTS_SQL),
    "catalogue_shape": (catalogue.catalogue_shape, catalogue.CATALOGUE_SHAPE_SQL),
    "distinct_song_count": (catalogue.distinct_song_count, catalogue.DISTINCT_SONG_COUNT_SQL),
    "market_flag_summary": (catalogue.market_flag_summary, catalogue.MARKET_FLAG_SUMMARY_SQL),
    "top_artists_by_rows": (catalogue.top_artists_by_rows, catalogue.TOP_ARTISTS_BY_ROWS_SQL),
    "usa_artist_popularity": (catalogue.usa_artist_popularity, catalogue.USA_ARTIST_POPULARITY_SQL),
    "artist_track_peaks": (catalogue.artist_track_peaks, catalogue.ARTIST_TRACK_PEAKS_SQL),
    "artist_prefix_search": (catalogue.artist_prefix_search, catalogue.ARTIST_PREFIX_SEARCH_SQL),
    "artist_profile": (catalogue.artist_profile, catalogue.ARTIST_PROFILE_SQL),
    "top_song_per_decade": (catalogue.top_song_per_decade, catalogue.TOP_SONG_PER_DECADE_SQL),
    "top_song_per_market": (catalogue.top_song_per_market, catalogue.TOP_SONG_PER_MARKET_SQL),
    "genre_popularity_by_decade": (
        catalogue.genre_popularity_by_decade,
        catalogue.GENRE_POPULARITY_BY_DECADE_SQL,
    ),
    "genre_tally": (catalogue.genre_tally, catalogue.GENRE_TALLY_SQL),
    "genre_counts_by_decade": (catalogue.genre_counts_by_decade, catalogue.GENRE_COUNTS_BY_DECADE_SQL),
    "top_genre_per_decade": (catalogue.top_genre_per_decade, catalogue.TOP_GENRE_PER_DECADE_SQL),
    "songs_released_in_year": (catalogue.songs_released_in_year, catalogue.SONGS_RELEASED_IN_YEAR_SQL),
    "decade_sound_trends": (catalogue.decade_sound_trends, catalogue.DECADE_SOUND_TRENDS_SQL),
    "decade_sound_trends_sampled": (
        catalogue.decade_sound_trends_sampled,
        catalogue.DECADE_SOUND_TRENDS_SAMPLED_SQL,
    ),
    "decade_sound_trends_long": (catalogue.decade_sound_trends_long, catalogue.DECADE_SOUND_TRENDS_LONG_SQL),
    "decade_profile": (catalogue.decade_profile, catalogue.DECADE_PROFILE_SQL),
    "popularity_rank": (catalogue.popularity_rank, catalogue.POPULARITY_RANK_SQL),
    "find_song": (catalogue.find_song, catalogue.FIND_SONG_SQL),
    "catalogue_duplicates": (catalogue.catalogue_duplicates, catalogue.CATALOGUE_DUPLICATES_SQL),
    "catalogue_market_coverage": (catalogue.catalogue_market_coverage, catalogue.CATALOGUE_MARKET_COVERAGE_SQL),
    "catalogue_song_master": (catalogue.catalogue_song_master, catalogue.CATALOGUE_SONG_MASTER_SQL),
    "chart_runs": (charts.chart_runs, charts.CHART_RUNS_SQL),
    "chart_week_over_week": (charts.chart_week_over_week, charts.CHART_WEEK_OVER_WEEK_SQL),
    "catalogue_chart_popularity": (charts.catalogue_chart_popularity, charts.CATALOGUE_CHART_POPULARITY_SQL),
    "ingest_chart_entries": (charts.ingest_chart_entries, charts.INGEST_CHART_ENTRIES_SQL),
    "chart_shape": (charts.chart_shape, charts.CHART_SHAPE_SQL),
    "chart_quality_counts": (charts.chart_quality_counts, charts.CHART_QUALITY_COUNTS_SQL),
    "interaction_counts": (charts.interaction_counts, charts.INTERACTION_COUNTS_SQL),
    "capped_interactions": (charts.capped_interactions, charts.CAPPED_INTERACTIONS_SQL),
    "position_top_tracks": (charts.position_top_tracks, charts.POSITION_TOP_TRACKS_SQL),
    "track_appearances": (charts.track_appearances, charts.TRACK_APPEARANCES_SQL),
    "chart_label_index": (charts.chart_label_index, charts.CHART_LABEL_INDEX_SQL),
    "chart_ratings": (charts.chart_ratings, charts.CHART_RATINGS_SQL),
    "ratings_split": (charts.ratings_split, charts.RATINGS_SPLIT_SQL),
    "genre_cohort_sample": (features.genre_cohort_sample, features.GENRE_COHORT_SAMPLE_SQL),
    "rap_kpop_cohorts": (features.rap_kpop_cohorts, features.RAP_KPOP_COHORTS_SQL),
    "first_complete_row_per_song": (
        features.first_complete_row_per_song,
        features.FIRST_COMPLETE_ROW_PER_SONG_SQL,
    ),
    "scaled_feature_vectors": (features.scaled_feature_vectors, features.SCALED_FEATURE_VECTORS_SQL),
    "cohort_scaled_features": (features.cohort_scaled_features, features.COHORT_SCALED_FEATURES_SQL),
    "artist_genre_one_hot": (features.artist_genre_one_hot, features.ARTIST_GENRE_ONE_HOT_SQL),
    "all_songs_nearest_neighbour": (
        features.all_songs_nearest_neighbour,
        features.ALL_SONGS_NEAREST_NEIGHBOUR_SQL,
    ),
    "nearest_song_lookup": (features.nearest_song_lookup, features.NEAREST_SONG_LOOKUP_SQL),
    "cohort_pair_similarity": (features.cohort_pair_similarity, features.COHORT_PAIR_SIMILARITY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_agrees_with_sql(spark, name, scale):
    job, sql = CASES[name]
    tables = data_dir(scale)
    assert_same(job(spark, tables), sql, tables)
