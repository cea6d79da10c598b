"""Song lookups: user requests for songs similar to a named song."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lookups(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """``lookup_id``, ``title``, ``artist``, ``asked_at`` of each request."""
    raw = spark.read.option("header", True).csv(path) if fmt == "csv" else spark.read.format(fmt).load(path)
    return raw.select(
        F.col("lookup_id").cast("bigint"),
        F.col("title").cast("string"),
        F.col("artist").cast("string"),
        F.col("asked_at").cast("timestamp_ntz"),
    )
