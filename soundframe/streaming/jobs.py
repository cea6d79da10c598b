"""Feed jobs run to the end of the available input, returning the table they maintain.

Each takes a feed folder (Parquet files landing over time) and writes into fresh folders
under the shared work root: the output table and the query checkpoint. Rerunning a job on
the same checkpoint continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from soundframe.session import fresh_path
from soundframe.sources import write_table
from soundframe.streaming import chart_feed

# Running tables: job name -> (start function, key columns, value columns).
RUNNING_TABLES = {
    "interaction_counts": (chart_feed.interaction_counts_stream, ["position", "track"], ["count"]),
    "daily_chart_volume": (chart_feed.daily_chart_volume, ["date", "country"], ["entries", "late_entries"]),
    "track_daily_counts": (chart_feed.track_daily_counts, ["track", "date"], ["appearances", "best_position"]),
    "first_arrivals": (chart_feed.first_arrivals, chart_feed.APPEARANCE, ["first_loaded_at"]),
}


def running_table(
    spark: SparkSession, feed_dir: str, job: str, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Run one running-aggregate job over everything in ``feed_dir``, write its current table and return it."""
    start, keys, values = RUNNING_TABLES[job]
    feed = chart_feed.read_chart_feed(spark, feed_dir, max_files_per_trigger)
    out, ckpt = fresh_path(spark, f"{job}-changes"), fresh_path(spark, f"{job}-checkpoint")
    chart_feed.run_to_end(start(feed, out, ckpt))
    return write_table(chart_feed.changelog_state(spark, out, keys, values), fresh_path(spark, job))


def ingest_feed(
    spark: SparkSession,
    feed_dir: str,
    table_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Append every cleaned feed row to the entries table and return the table."""
    table_dir = table_dir or fresh_path(spark, "entries")
    checkpoint_dir = checkpoint_dir or fresh_path(spark, "entries-checkpoint")
    feed = chart_feed.read_chart_feed(spark, feed_dir, max_files_per_trigger)
    chart_feed.run_to_end(chart_feed.ingest_chart_stream(feed, table_dir, checkpoint_dir))
    return spark.read.parquet(table_dir)
