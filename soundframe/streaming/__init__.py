"""Structured Streaming jobs over the chart feed."""

from soundframe.streaming.chart_feed import (
    changelog_state,
    daily_chart_volume,
    first_arrivals,
    ingest_chart_stream,
    interaction_counts_stream,
    read_chart_feed,
    run_to_end,
    track_daily_counts,
)
from soundframe.streaming.jobs import RUNNING_TABLES, ingest_feed, running_table

__all__ = [
    "RUNNING_TABLES",
    "ingest_feed",
    "running_table",
    "changelog_state",
    "daily_chart_volume",
    "first_arrivals",
    "ingest_chart_stream",
    "interaction_counts_stream",
    "read_chart_feed",
    "run_to_end",
    "track_daily_counts",
]
