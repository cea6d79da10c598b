"""Chart jobs: ingest, quality, chart reports, sketches and the recommender."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from soundframe.operators import charts as chart_ops
from soundframe.operators import quality, recommend, sketches
from soundframe.session import fresh_path
from soundframe.sources import clean_chart_entries, read_chart_entries, table_path, write_table

TRAINING_CAP = 50_000
log = logging.getLogger(__name__)


def load_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chart feed of ``<tables_dir>/chart_entries.parquet`` with declared types."""
    return read_chart_entries(spark, table_path(tables_dir, "chart_entries"))


def ingest_chart_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the feed (position and track present), write the entries table and return it.

    The table's row and column count, taken while it is written, is logged.
    """
    clean = clean_chart_entries(load_charts(spark, tables_dir))
    written = Observation()
    counted = clean.observe(written, F.count(F.lit(1)).alias("rows"))
    table = write_table(counted, fresh_path(spark, "chart_entries_clean"))
    log.info("chart entries: %d rows, %d columns", written.get["rows"], len(table.columns))
    return table


def chart_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column count of the cleaned chart entries."""
    return chart_ops.chart_shape(load_charts(spark, tables_dir))


def chart_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row quality summary of the chart feed."""
    return quality.chart_quality_counts(load_charts(spark, tables_dir))


def interaction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appearances per (position, track) pair."""
    return chart_ops.interaction_counts(load_charts(spark, tables_dir))


def capped_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first pairs by position and track, up to the training cap."""
    return chart_ops.capped_interactions(load_charts(spark, tables_dir), TRAINING_CAP)


def position_top_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent tracks at every chart position."""
    return chart_ops.position_top_tracks(load_charts(spark, tables_dir))


def track_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart reach per track: appearances, positions, days, markets and span."""
    return chart_ops.track_appearances(load_charts(spark, tables_dir))


def approx_top_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks holding at least 1% of the feed, with their counts."""
    return sketches.approx_top_tracks(load_charts(spark, tables_dir))


def approx_distinct_tracks_per_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct tracks at each position."""
    return sketches.approx_distinct_tracks_per_position(load_charts(spark, tables_dir))


def chart_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer codes of positions and tracks, most frequent first."""
    pairs = chart_ops.interaction_counts(load_charts(spark, tables_dir))
    return recommend.chart_label_index(pairs)


def chart_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recommender's rating table of coded pairs and counts."""
    return recommend.chart_ratings(load_charts(spark, tables_dir))


def ratings_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair assigned to the train or test half by its keyed hash."""
    pairs = chart_ops.interaction_counts(load_charts(spark, tables_dir))
    return recommend.split_pairs(pairs).select("position", "track", "count", "part")


def _recommender(spark: SparkSession, tables_dir: str) -> recommend.ChartRecommender:
    return recommend.ChartRecommender(load_charts(spark, tables_dir))


def als_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position and track factors of the ALS fit on the train half."""
    return _recommender(spark, tables_dir).factors()


def als_heldout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted counts of the test pairs (NULL for unseen positions or tracks)."""
    return _recommender(spark, tables_dir).heldout_predictions()


def als_heldout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out RMSE with the numbers of scored and cold-start pairs."""
    return _recommender(spark, tables_dir).heldout_rmse()


def als_top_tracks_per_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-scored tracks for every position, decoded to text."""
    return _recommender(spark, tables_dir).top_tracks(10)


def chart_position_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole recommender job: clean feed, pair counts, codes, split, fit, decoded top 10
    per position, written as a table and returned as stored."""
    top = _recommender(spark, tables_dir).top_tracks(10)
    return write_table(top, fresh_path(spark, "position_recommendations"))


def chart_week_over_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every track's chart weeks compared with the week before."""
    return chart_ops.chart_week_over_week(load_charts(spark, tables_dir))


def chart_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every track's unbroken runs on each market's chart."""
    return chart_ops.chart_runs(load_charts(spark, tables_dir))


def catalogue_chart_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popularity of every catalogue listing, calculated from the daily charts of its market."""
    listings = spark.read.parquet(table_path(tables_dir, "song_catalogue")).select("row_id", "country")
    tracks = spark.read.parquet(table_path(tables_dir, "catalogue_tracks"))
    return chart_ops.listing_popularity(listings.join(tracks, "row_id", "left"), load_charts(spark, tables_dir))


def als_rank_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of the recommender for several ranks on the same split."""
    return _recommender(spark, tables_dir).rank_sweep((5, 10, 20))


# ---------------------------------------------------------------------------------------
# SQL statements of the same results (DuckDB), over a view ``chart_entries`` of the feed.

_CLEAN = "clean AS (SELECT position, track FROM chart_entries WHERE position IS NOT NULL AND track IS NOT NULL)"
_PAIRS = f"{_CLEAN}, pairs AS (SELECT position, track, CAST(count(*) AS BIGINT) AS count FROM clean GROUP BY position, track)"

INGEST_CHART_ENTRIES_SQL = f"WITH {_CLEAN} SELECT * FROM clean"

CHART_SHAPE_SQL = f"WITH {_CLEAN} SELECT CAST(count(*) AS BIGINT) AS rows, 2 AS columns FROM clean"

CHART_QUALITY_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(*) FILTER (WHERE position IS NULL) AS BIGINT) AS null_position,
  CAST(count(*) FILTER (WHERE track IS NULL) AS BIGINT) AS null_track,
  CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS null_date,
  CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) AS null_country,
  CAST(count(*) FILTER (WHERE uri IS NULL) AS BIGINT) AS null_uri,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chart_entries)) AS BIGINT) AS repeated_rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT position, track, date, country, uri FROM chart_entries))
       AS BIGINT) AS redelivered_rows,
  CAST(count(*) FILTER (WHERE date IS NOT NULL AND loaded_at >= CAST(date AS TIMESTAMP) + INTERVAL 2 DAY)
       AS BIGINT) AS late_rows
FROM chart_entries
"""

INTERACTION_COUNTS_SQL = f"WITH {_PAIRS} SELECT * FROM pairs"

CAPPED_INTERACTIONS_SQL = f"WITH {_PAIRS} SELECT * FROM pairs ORDER BY position, track LIMIT {TRAINING_CAP}"

POSITION_TOP_TRACKS_SQL = f"""
WITH {_PAIRS},
ranked AS (SELECT position, CAST(row_number() OVER (PARTITION BY position ORDER BY count DESC, track) AS INTEGER)
           AS rank, track, count FROM pairs)
SELECT * FROM ranked WHERE rank <= 10
"""

TRACK_APPEARANCES_SQL = """
SELECT track, CAST(count(*) AS BIGINT) AS appearances, CAST(count(DISTINCT position) AS BIGINT) AS positions,
  min(position) AS best_position, CAST(count(DISTINCT date) AS BIGINT) AS days,
  CAST(count(DISTINCT country) AS BIGINT) AS markets, min(date) AS first_date, max(date) AS last_date
FROM chart_entries WHERE position IS NOT NULL AND track IS NOT NULL GROUP BY track
"""

_CODES = f"""{_PAIRS},
pos_codes AS (SELECT position, CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(position AS VARCHAR)) - 1
              AS INTEGER) AS position_index FROM pairs GROUP BY position),
track_codes AS (SELECT track, CAST(row_number() OVER (ORDER BY count(*) DESC, track) - 1 AS INTEGER) AS track_index
                FROM pairs GROUP BY track)"""

CHART_LABEL_INDEX_SQL = f"""
WITH {_CODES}
SELECT 'position' AS "column", CAST(position AS VARCHAR) AS value, position_index AS label_index FROM pos_codes
UNION ALL
SELECT 'track' AS "column", track AS value, track_index AS label_index FROM track_codes
"""

CHART_RATINGS_SQL = f"""
WITH {_CODES}
SELECT position_index, track_index, count FROM pairs JOIN pos_codes USING (position) JOIN track_codes USING (track)
"""

RATINGS_SPLIT_SQL = f"""
WITH {_PAIRS}
SELECT position, track, count,
  CASE WHEN CAST(('0x' || substr(md5('split:' || CAST(position AS VARCHAR) || ':' || track), 1, 8)) AS UBIGINT)
            / 4294967296.0 < 0.5 THEN 'train' ELSE 'test' END AS part
FROM pairs
"""

CHART_WEEK_OVER_WEEK_SQL = """
WITH weeks AS (SELECT track, CAST(date_trunc('week', date) AS DATE) AS week_start,
  CAST(count(*) AS BIGINT) AS appearances, min(position) AS best_position FROM chart_entries
  WHERE position IS NOT NULL AND track IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
SELECT w.*, coalesce(p.appearances, 0) AS previous_appearances, p.best_position AS previous_best_position,
  w.appearances - coalesce(p.appearances, 0) AS appearances_change,
  p.best_position - w.best_position AS position_change
FROM weeks w LEFT JOIN weeks p ON p.track = w.track AND p.week_start = w.week_start - 7
"""

CATALOGUE_CHART_POPULARITY_SQL = """
WITH days AS (SELECT uri, country, date, min(position) AS position FROM chart_entries
  WHERE date IS NOT NULL AND position BETWEEN 1 AND 200 GROUP BY ALL)
SELECT c.row_id, CAST(count(d.date) AS BIGINT) AS chart_days, min(d.position) AS best_position,
  CAST(coalesce(sum(201 - d.position), 0) AS BIGINT) AS chart_popularity
FROM song_catalogue c LEFT JOIN catalogue_tracks t USING (row_id)
LEFT JOIN days d ON d.uri = t.uri AND d.country = c.country GROUP BY c.row_id
"""

CHART_RUNS_SQL = """
WITH days AS (
  SELECT uri, country, date, min(position) AS position FROM chart_entries
  WHERE uri IS NOT NULL AND country IS NOT NULL AND date IS NOT NULL GROUP BY ALL),
starts AS (
  SELECT *, CASE WHEN lag(date) OVER w = date - 1 THEN 0 ELSE 1 END AS starts FROM days
  WINDOW w AS (PARTITION BY uri, country ORDER BY date)),
numbered AS (SELECT *, CAST(sum(starts) OVER (PARTITION BY uri, country ORDER BY date) AS INTEGER) AS run FROM starts),
runs AS (
  SELECT uri, country, run, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days,
    min(position) AS best_position
  FROM numbered GROUP BY ALL)
SELECT *, CAST(start_date - lag(end_date) OVER (PARTITION BY uri, country ORDER BY run) - 1 AS INTEGER) AS days_away FROM runs
"""
