"""Catalogue jobs: ingest, quality, shape and the reports over the typed catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundframe.operators import drivers, duplicates, quality, reports, sketches, songs
from soundframe.session import fresh_path
from soundframe.sources import read_catalogue, read_lookups, table_path, type_catalogue, write_table
from soundframe.operators.quality import CHECKED_COLUMNS
from soundframe.sources.catalogue import (
    FLAG_COLUMNS,
    NUMERIC_FEATURES,
    SENTIMENT_COLUMNS,
    TEXT_COLUMNS,
    TYPED_CATALOGUE_SQL,
    TYPED_COLUMNS,
)

# Defaults of the parameterised reports.
TRACK_PEAKS_ARTIST = "Mirelo Tavask"
ARTIST_PREFIX = "Radio"
RELEASE_YEAR = 1970


def load_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed catalogue of ``<tables_dir>/song_catalogue.parquet``."""
    return type_catalogue(read_catalogue(spark, table_path(tables_dir, "song_catalogue")))


def ingest_song_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the export, write the typed catalogue table and return it as stored."""
    typed = load_catalogue(spark, tables_dir)
    return write_table(typed, fresh_path(spark, "typed_catalogue"))


def catalogue_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every catalogue row, the row kept for its song and market, and whether both are identical.

    Writes one table whose partition ``removed=false`` is the catalogue without repeats, and
    ``removed=true`` the removed rows, each with the row it repeats.
    """
    found = duplicates.catalogue_duplicates(spark.read.parquet(table_path(tables_dir, "song_catalogue")))
    path = fresh_path(spark, "catalogue_duplicates")
    found.withColumn("removed", F.col("row_id") != F.col("kept_row_id")).write.partitionBy("removed").parquet(path)
    return spark.read.schema(found.schema).parquet(path).select("row_id", "kept_row_id", "identical")


def catalogue_song_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One merged record per song, written as a table and returned as stored."""
    catalogue, tracks = (spark.read.parquet(table_path(tables_dir, name)) for name in ("song_catalogue", "catalogue_tracks"))
    return write_table(songs.song_master(catalogue, tracks), fresh_path(spark, "song_master"))


def popularity_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each feature goes with popularity, alone and beside the others."""
    return drivers.popularity_drivers(load_catalogue(spark, tables_dir))


def catalogue_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per checked catalogue column: NULL values, present but unreadable values, and the row count."""
    return quality.catalogue_quality_counts(read_catalogue(spark, table_path(tables_dir, "song_catalogue")))


def catalogue_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column count of the typed catalogue; the row count comes from SQL over a view."""
    return reports.catalogue_shape(load_catalogue(spark, tables_dir))


def distinct_song_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct (title, artist) songs, exact text, NULL equal to NULL."""
    return reports.distinct_song_count(load_catalogue(spark, tables_dir))


def approx_distinct_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct song count, for catalogues too large to count exactly."""
    return reports.approx_distinct_songs(load_catalogue(spark, tables_dir))


def approx_popularity_quantiles_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade: row count and approximate 50th, 90th and 99th popularity percentiles."""
    return sketches.approx_popularity_quantiles_by_decade(load_catalogue(spark, tables_dir))


def market_flag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market: rows and rows flagged US, rap and k-pop."""
    return reports.market_flag_summary(load_catalogue(spark, tables_dir))


def top_artists_by_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten artists with the most catalogue rows."""
    return reports.top_artists_by_rows(load_catalogue(spark, tables_dir))


def usa_artist_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten US-market artists with the highest mean popularity, with their totals."""
    return reports.usa_artist_popularity(load_catalogue(spark, tables_dir))


def artist_track_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak popularity per (title, release day) of one artist, top ten."""
    return reports.artist_track_peaks(load_catalogue(spark, tables_dir), TRACK_PEAKS_ARTIST)


def artist_prefix_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (artist, title) whose artist starts with the prefix, matched literally."""
    return reports.artist_prefix_search(load_catalogue(spark, tables_dir), ARTIST_PREFIX)


def artist_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per artist: rows, songs, markets, popularity, first release and genres."""
    return reports.artist_profile(load_catalogue(spark, tables_dir))


def top_song_per_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report: the most popular US-market row of every decade."""
    return reports.top_song_per_decade(load_catalogue(spark, tables_dir))


def top_song_per_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most popular row of every market."""
    return reports.top_song_per_market(load_catalogue(spark, tables_dir))


def genre_popularity_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean popularity per decade and genre."""
    return reports.genre_popularity_by_decade(load_catalogue(spark, tables_dir))


def genre_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five genres with the most rows."""
    return reports.genre_tally(load_catalogue(spark, tables_dir))


def genre_counts_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per decade and genre (the NULL genre counts 0)."""
    return reports.genre_counts_by_decade(load_catalogue(spark, tables_dir))


def top_genre_per_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading genre of every decade."""
    return reports.top_genre_per_decade(load_catalogue(spark, tables_dir))


def songs_released_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct songs released in the configured year.

    Only text starting with ``"<year>-"`` can parse to a day of that year, so that prefix is
    applied to the raw column first, where the Parquet scan can use it to skip data.
    """
    raw = read_catalogue(spark, table_path(tables_dir, "song_catalogue"))
    narrowed = raw.where(F.col("release_date").startswith(f"{RELEASE_YEAR:04d}-"))
    return reports.songs_released_in_year(type_catalogue(narrowed), RELEASE_YEAR)


def decade_sound_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the seven sound features per decade."""
    return reports.decade_sound_trends(load_catalogue(spark, tables_dir))


def decade_sound_trends_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same means over a keyed 20% sample of rows."""
    return reports.decade_sound_trends_sampled(load_catalogue(spark, tables_dir))


def decade_sound_trends_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decade means unpivoted to (decade, variable, value) for line charts."""
    return reports.melt_features(reports.decade_sound_trends(load_catalogue(spark, tables_dir)))


def decade_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per decade: size, songs, leading genre, top US song, mean sound."""
    return reports.decade_profile(load_catalogue(spark, tables_dir))


def popularity_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with a popularity, ranked globally (highest first, ties by row_id)."""
    return reports.popularity_rank(load_catalogue(spark, tables_dir))


def find_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each song lookup resolved to its catalogue row."""
    lookups = read_lookups(spark, table_path(tables_dir, "song_lookups"))
    return reports.find_song(load_catalogue(spark, tables_dir), lookups)


def catalogue_market_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markets of every song, and the spread of its popularity across them."""
    return reports.catalogue_market_coverage(load_catalogue(spark, tables_dir))


# ---------------------------------------------------------------------------------------
# The same results stated in SQL (DuckDB), over a view ``song_catalogue`` of the raw export.

_TYPED = f"typed AS ({TYPED_CATALOGUE_SQL})"
_DECADED = f"""{_TYPED},
decaded AS (SELECT *, CAST(round(year(release_date), -1) AS INTEGER) AS decade FROM typed)"""
_SOUND = ("danceability", "energy", "instrumentalness", "valence", "liveliness", "speechiness", "acoustics")

INGEST_SONG_CATALOGUE_SQL = f"WITH {_TYPED} SELECT * FROM typed"

def _quality_rows() -> str:
    parts = []
    for c in CHECKED_COLUMNS:
        if c in TEXT_COLUMNS:
            bad = "0"
        elif c in ("release_date", "popularity") or c in FLAG_COLUMNS:
            bad = f"count(*) FILTER (WHERE r.{c} IS NOT NULL AND t.{c} IS NULL)"
        else:
            bad = f"count(*) FILTER (WHERE r.{c} IS NOT NULL AND NOT (isfinite(r.{c}) OR isinf(r.{c})))"
        parts.append(
            f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE r.{c} IS NULL) AS BIGINT) AS null_count, "
            f"CAST({bad} AS BIGINT) AS bad_count, CAST(count(*) AS BIGINT) AS total_rows "
            f"FROM song_catalogue r JOIN typed t USING (row_id)"
        )
    return "\nUNION ALL\n".join(parts)


CATALOGUE_QUALITY_COUNTS_SQL = f"WITH {_TYPED}\n{_quality_rows()}"

CATALOGUE_SHAPE_SQL = "SELECT CAST(count(*) AS BIGINT) AS rows, 22 AS columns FROM song_catalogue"

DISTINCT_SONG_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS distinct_songs
FROM (SELECT DISTINCT title, artist FROM song_catalogue)
"""

MARKET_FLAG_SUMMARY_SQL = f"""
WITH {_TYPED}
SELECT country, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE usa = 1) AS BIGINT) AS usa_rows,
  CAST(count(*) FILTER (WHERE rap = 1) AS BIGINT) AS rap_rows,
  CAST(count(*) FILTER (WHERE k_pop = 1) AS BIGINT) AS kpop_rows
FROM typed GROUP BY country
"""

TOP_ARTISTS_BY_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, artist ASC NULLS FIRST) AS INTEGER) AS rank,
  artist, rows
FROM (SELECT artist, CAST(count(*) AS BIGINT) AS rows FROM song_catalogue GROUP BY artist)
ORDER BY rows DESC, artist ASC NULLS FIRST LIMIT 10
"""

USA_ARTIST_POPULARITY_SQL = f"""
WITH {_TYPED},
per_artist AS (
  SELECT artist,
    CAST(round(sum(CAST(popularity AS DECIMAL(38,12))), 2) AS DOUBLE) AS total_popularity,
    avg(popularity) AS avg_popularity
  FROM typed WHERE usa = 1 GROUP BY artist)
SELECT CAST(row_number() OVER (ORDER BY avg_popularity DESC NULLS LAST, artist ASC NULLS FIRST) AS INTEGER)
  AS rank, artist, total_popularity, avg_popularity
FROM per_artist ORDER BY avg_popularity DESC NULLS LAST, artist ASC NULLS FIRST LIMIT 10
"""

ARTIST_TRACK_PEAKS_SQL = f"""
WITH {_TYPED},
peaks AS (
  SELECT title, release_date, max(popularity) AS peak_popularity
  FROM typed WHERE artist = '{TRACK_PEAKS_ARTIST}' GROUP BY title, release_date)
SELECT CAST(row_number() OVER (ORDER BY peak_popularity DESC NULLS LAST, title ASC NULLS FIRST,
  release_date ASC NULLS FIRST) AS INTEGER) AS rank, title, release_date, peak_popularity
FROM peaks
ORDER BY peak_popularity DESC NULLS LAST, title ASC NULLS FIRST, release_date ASC NULLS FIRST
LIMIT 10
"""

ARTIST_PREFIX_SEARCH_SQL = f"""
SELECT DISTINCT artist, title FROM song_catalogue WHERE starts_with(artist, '{ARTIST_PREFIX}')
"""

ARTIST_PROFILE_SQL = f"""
WITH {_TYPED}
SELECT artist, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS songs,
  CAST(count(DISTINCT country) AS BIGINT) AS markets,
  CAST(round(sum(CAST(popularity AS DECIMAL(38,12))), 2) AS DOUBLE) AS total_popularity,
  avg(popularity) AS avg_popularity,
  min(release_date) AS first_release,
  coalesce(list_sort(list_distinct(list(genre) FILTER (WHERE genre IS NOT NULL))), []) AS genres
FROM typed WHERE artist IS NOT NULL GROUP BY artist
"""

TOP_SONG_PER_DECADE_SQL = f"""
WITH {_DECADED},
us AS (SELECT decade, popularity, title, artist FROM decaded
       WHERE usa = 1 AND decade IS NOT NULL AND popularity IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY decade
           ORDER BY popularity DESC, title DESC NULLS LAST, artist DESC NULLS LAST) AS rn FROM us)
SELECT decade, CAST(round(CAST(popularity AS DECIMAL(38,12)), 2) AS DOUBLE) AS popularity, title, artist
FROM ranked WHERE rn = 1 ORDER BY decade
"""

TOP_SONG_PER_MARKET_SQL = f"""
WITH {_TYPED},
rows AS (SELECT country, popularity, title, artist FROM typed
         WHERE country IS NOT NULL AND popularity IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY country
           ORDER BY popularity DESC, title DESC NULLS LAST, artist DESC NULLS LAST) AS rn FROM rows)
SELECT country, CAST(round(CAST(popularity AS DECIMAL(38,12)), 2) AS DOUBLE) AS popularity, title, artist
FROM ranked WHERE rn = 1
"""

GENRE_POPULARITY_BY_DECADE_SQL = f"""
WITH {_DECADED}
SELECT decade, genre, CAST(count(*) AS BIGINT) AS rows, avg(popularity) AS avg_popularity
FROM decaded WHERE decade IS NOT NULL AND genre IS NOT NULL GROUP BY decade, genre
"""

GENRE_TALLY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY tally DESC, genre ASC NULLS FIRST) AS INTEGER) AS rank,
  genre, tally
FROM (SELECT genre, CAST(count(*) AS BIGINT) AS tally FROM song_catalogue GROUP BY genre)
ORDER BY tally DESC, genre ASC NULLS FIRST LIMIT 5
"""

GENRE_COUNTS_BY_DECADE_SQL = f"""
WITH {_DECADED}
SELECT decade, genre, CAST(count(genre) AS BIGINT) AS counts
FROM decaded WHERE decade IS NOT NULL GROUP BY decade, genre
"""

TOP_GENRE_PER_DECADE_SQL = f"""
WITH {_DECADED},
counts AS (SELECT decade, genre, CAST(count(genre) AS BIGINT) AS counts
           FROM decaded WHERE decade IS NOT NULL GROUP BY decade, genre),
ranked AS (SELECT *, row_number() OVER (PARTITION BY decade ORDER BY counts DESC, genre ASC NULLS FIRST) AS rn
           FROM counts)
SELECT decade, genre, counts FROM ranked WHERE rn = 1 ORDER BY decade
"""

SONGS_RELEASED_IN_YEAR_SQL = f"""
WITH {_TYPED}
SELECT DISTINCT title, artist, release_date, genre FROM typed WHERE year(release_date) = {RELEASE_YEAR}
"""

_MEANS = ", ".join(f"avg({f}) AS {f}" for f in _SOUND)
_NO_NULL_MEAN = " AND ".join(f"{f} IS NOT NULL" for f in _SOUND)

DECADE_SOUND_TRENDS_SQL = f"""
WITH {_DECADED}
SELECT * FROM (SELECT decade, {_MEANS} FROM decaded GROUP BY decade)
WHERE decade IS NOT NULL AND {_NO_NULL_MEAN}
"""

DECADE_SOUND_TRENDS_SAMPLED_SQL = f"""
WITH {_DECADED},
sampled AS (SELECT * FROM decaded
  WHERE CAST(('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.2)
SELECT * FROM (SELECT decade, {_MEANS} FROM sampled GROUP BY decade)
WHERE decade IS NOT NULL AND {_NO_NULL_MEAN}
"""

DECADE_SOUND_TRENDS_LONG_SQL = f"""
WITH wide AS ({DECADE_SOUND_TRENDS_SQL})
UNPIVOT wide ON {", ".join(_SOUND)} INTO NAME variable VALUE value
"""

DECADE_PROFILE_SQL = f"""
WITH {_DECADED},
base AS (SELECT * FROM decaded WHERE decade IS NOT NULL),
main AS (SELECT decade, CAST(count(*) AS BIGINT) AS rows, avg(danceability) AS mean_danceability,
         avg(energy) AS mean_energy FROM base GROUP BY decade),
songs AS (SELECT decade, CAST(count(*) AS BIGINT) AS songs
          FROM (SELECT DISTINCT decade, title, artist FROM base) GROUP BY decade),
genres AS (SELECT decade, genre, row_number() OVER (PARTITION BY decade ORDER BY count(*) DESC, genre) AS rn
           FROM base WHERE genre IS NOT NULL GROUP BY decade, genre),
top_song AS ({TOP_SONG_PER_DECADE_SQL.replace(f"WITH {_DECADED},", "WITH").replace("ORDER BY decade", "")})
SELECT m.decade, m.rows, s.songs, g.genre AS top_genre, t.popularity AS peak_popularity,
  t.title AS peak_title, t.artist AS peak_artist, m.mean_danceability, m.mean_energy
FROM main m JOIN songs s USING (decade)
LEFT JOIN (SELECT * FROM genres WHERE rn = 1) g USING (decade)
LEFT JOIN top_song t USING (decade)
"""

POPULARITY_RANK_SQL = f"""
WITH {_TYPED}
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, row_id) AS BIGINT) AS rank, row_id, popularity
FROM typed WHERE popularity IS NOT NULL
"""

FIND_SONG_SQL = """
SELECT l.lookup_id, min(c.row_id) AS row_id
FROM song_lookups l JOIN song_catalogue c
  ON lower(c.title) = lower(l.title) AND c.artist = l.artist
GROUP BY l.lookup_id
"""

CATALOGUE_MARKET_COVERAGE_SQL = f"""
WITH typed AS ({TYPED_CATALOGUE_SQL}),
per_market AS (SELECT title, artist, country, max(popularity) AS p FROM typed GROUP BY ALL)
SELECT title, artist, coalesce(list(country ORDER BY country) FILTER (WHERE country IS NOT NULL), []) AS markets,
  CAST(count(country) AS BIGINT) AS market_count, min(p) FILTER (WHERE country IS NOT NULL) AS min_popularity,
  max(p) FILTER (WHERE country IS NOT NULL) AS max_popularity,
  max(p) FILTER (WHERE country IS NOT NULL) - min(p) FILTER (WHERE country IS NOT NULL) AS popularity_spread
FROM per_market GROUP BY title, artist
"""

_STORED = [c for c in TYPED_COLUMNS + SENTIMENT_COLUMNS if c != "row_id"]

CATALOGUE_DUPLICATES_SQL = f"""
WITH songs AS (
  SELECT *, coalesce(CASE WHEN title IS NOT NULL AND artist IS NOT NULL AND country IS NOT NULL THEN
    min(row_id) OVER (PARTITION BY lower(trim(title)), lower(trim(artist)), country) END, row_id) AS kept_row_id
  FROM song_catalogue)
SELECT a.row_id, a.kept_row_id,
  row({", ".join(f"a.{c}" for c in _STORED)}) IS NOT DISTINCT FROM row({", ".join(f"b.{c}" for c in _STORED)}) AS identical
FROM songs a JOIN song_catalogue b ON b.row_id = a.kept_row_id
"""

_LISTING_VALUES = {
    "title": "nullif(trim(c.title), '')",
    "artist": "nullif(trim(c.artist), '')",
    "genre": "nullif(trim(c.genre), '')",
    "release_date": "t.release_date",
    "rap": "t.rap",
    "k_pop": "t.k_pop",
}

CATALOGUE_SONG_MASTER_SQL = f"""
WITH typed AS ({TYPED_CATALOGUE_SQL}),
listings AS (
  SELECT u.uri, t.row_id, {", ".join(f"{v} AS {c}" for c, v in _LISTING_VALUES.items())}, {", ".join(f"t.{c}" for c in NUMERIC_FEATURES)}
  FROM typed t JOIN song_catalogue c USING (row_id) JOIN catalogue_tracks u USING (row_id) WHERE u.uri IS NOT NULL),
{", ".join(
    f"best_{c} AS (SELECT uri, first({c} ORDER BY n DESC, r) AS {c} FROM (SELECT uri, {c}, count(*) AS n, min(row_id) AS r"
    f" FROM listings WHERE {c} IS NOT NULL GROUP BY uri, {c}) GROUP BY uri)"
    for c in _LISTING_VALUES)},
medians AS (SELECT uri, count(*) AS listings, {", ".join(f"median({c}) AS {c}" for c in NUMERIC_FEATURES)} FROM listings GROUP BY uri)
SELECT uri, listings, {", ".join(_LISTING_VALUES)}, {", ".join(NUMERIC_FEATURES)}
FROM medians {" ".join(f"LEFT JOIN best_{c} USING (uri)" for c in _LISTING_VALUES)}
"""
