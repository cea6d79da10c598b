"""Listener jobs: recommendations from the listening history and their test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from soundframe.operators import listening
from soundframe.sources import table_path


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [spark.read.parquet(table_path(tables_dir, name)) for name in names]


def listener_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten tracks for every listener, with title and artist."""
    return listening.listener_recommendations(*_tables(spark, tables_dir, "listens", "catalogue_tracks", "song_catalogue"))


def recommendation_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out plays found by personal recommendations and by the most popular tracks."""
    return listening.recommendation_hit_rate(*_tables(spark, tables_dir, "listens"))
