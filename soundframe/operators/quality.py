"""Data-quality summaries of the raw inputs, each computed in one aggregation pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from soundframe.functions.parsing import parse_day, parse_decimal, parse_flag
from soundframe.sources.catalogue import FLAG_COLUMNS, NUMERIC_FEATURES, TEXT_COLUMNS

# Columns checked by the catalogue summary, in report order.
CHECKED_COLUMNS = TEXT_COLUMNS + ("release_date", "popularity") + FLAG_COLUMNS + NUMERIC_FEATURES


def _bad_value(raw: DataFrame, name: str) -> Column:
    """True when the value is present but fails the loader's parse rule for its column."""
    c = F.col(name)
    text = isinstance(raw.schema[name].dataType, StringType)
    if name in TEXT_COLUMNS:
        return F.lit(False)
    if name == "release_date":
        return c.isNotNull() & parse_day(c.cast("string")).isNull()
    if name in FLAG_COLUMNS:
        return c.isNotNull() & parse_flag(c.cast("string")).isNull()
    if name == "popularity" or text:
        return c.isNotNull() & parse_decimal(c).isNull()
    return c.isNotNull() & F.isnan(c)


def catalogue_quality_counts(raw: DataFrame) -> DataFrame:
    """Per checked column of the raw catalogue export (names normalised): rows where the value
    is NULL, rows where it is present but unreadable, and the table's row count."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for i, name in enumerate(CHECKED_COLUMNS):
        aggs.append(F.count(F.when(F.col(name).isNull(), 1)).alias(f"n{i}"))
        aggs.append(F.count(F.when(_bad_value(raw, name), 1)).alias(f"b{i}"))
    counts = raw.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"n{i}").alias("null_count"),
                F.col(f"b{i}").alias("bad_count"),
                F.col("total_rows").alias("total_rows"),
            )
            for i, name in enumerate(CHECKED_COLUMNS)
        ]
    )
    return counts.select(F.inline(entries))


CHART_KEY = ("position", "track", "date", "country", "uri")


def chart_quality_counts(charts: DataFrame) -> DataFrame:
    """One-row summary of the chart feed: nulls per column, repeated whole rows, re-delivered
    appearances (same five chart columns) and late arrivals (loaded two or more days after
    the chart day).

    The feed is grouped by the whole row first (partial counts per task), and every figure
    is taken from that grouped table; distinct appearances come from a distinct count over
    it. Both steps aggregate inside each task before shuffling, so even one appearance
    delivered millions of times reaches the exchange as a few rows.
    """
    whole = charts.groupBy(*CHART_KEY, "loaded_at").agg(F.count(F.lit(1)).alias("copies"))
    late = F.col("date").isNotNull() & (
        F.col("loaded_at") >= F.date_add("date", 2).cast("timestamp_ntz")
    )

    def rows_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("copies"))), F.lit(0)).cast("bigint")

    total = F.coalesce(F.sum("copies"), F.lit(0))
    return whole.agg(
        total.cast("bigint").alias("total_rows"),
        rows_where(F.col("position").isNull()).alias("null_position"),
        rows_where(F.col("track").isNull()).alias("null_track"),
        rows_where(F.col("date").isNull()).alias("null_date"),
        rows_where(F.col("country").isNull()).alias("null_country"),
        rows_where(F.col("uri").isNull()).alias("null_uri"),
        (total - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        (total - F.count_distinct(F.struct(*CHART_KEY))).cast("bigint").alias("redelivered_rows"),
        rows_where(late).alias("late_rows"),
    )
