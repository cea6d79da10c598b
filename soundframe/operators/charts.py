"""Chart reports over the cleaned chart entries (``position``, ``track`` present).

Track text is exact: case and trailing spaces distinguish tracks. All groupings aggregate
partially inside each task before shuffling, so the hot track (about a tenth of the feed)
reaches the exchange as one partial row per task, not as its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundframe.session import parts_for
from soundframe.sources.charts import clean_chart_entries


def chart_shape(charts: DataFrame) -> DataFrame:
    """Rows and columns of the cleaned entries table (position, track)."""
    clean = clean_chart_entries(charts)
    return clean.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(clean.columns)).cast("int").alias("columns")
    )


def interaction_counts(charts: DataFrame) -> DataFrame:
    """Appearances per (position, track) pair, repeats and re-deliveries counted."""
    return (
        clean_chart_entries(charts)
        .groupBy("position", "track")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def capped_interactions(charts: DataFrame, n: int = 50_000) -> DataFrame:
    """The first ``n`` pairs by position, then track (code point order). A take-ordered plan:
    each task keeps its own first ``n`` and only those are merged."""
    return interaction_counts(charts).orderBy("position", "track").limit(n)


def position_top_tracks(charts: DataFrame, n: int = 10) -> DataFrame:
    """Per position, the ``n`` most frequent tracks, ties by track; rank 1..n.

    ``row_number() <= n`` lets Spark cut each position to ``n`` rows inside every task
    (a group limit) before the rows are shuffled to their position.
    """
    pairs = interaction_counts(charts)
    w = Window.partitionBy("position").orderBy(F.col("count").desc(), F.col("track").asc())
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("position", F.col("rank").cast("int"), "track", "count")
    )


def track_appearances(charts: DataFrame) -> DataFrame:
    """Per track text: appearances, distinct positions, best position, distinct chart days and
    markets, first and last chart day."""
    clean = clean_chart_entries(charts, keep=("date", "country"))
    return clean.groupBy("track").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.count_distinct("position").alias("positions"),
        F.min("position").alias("best_position"),
        F.count_distinct("date").alias("days"),
        F.count_distinct("country").alias("markets"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def chart_week_over_week(charts: DataFrame) -> DataFrame:
    """Appearances and best position per track and ISO week, beside those of the week before.

    Rows are summed up per week before a track's weeks meet, so a hot track brings only its weeks.
    A gap of a week or more counts as no appearances.
    """
    dated = clean_chart_entries(charts, keep=("date",)).where(F.col("date").isNotNull())
    weeks = dated.groupBy("track", F.trunc("date", "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("appearances"), F.min("position").alias("best_position")
    )
    earlier = F.lag(F.struct("week_start", "appearances", "best_position")).over(
        Window.partitionBy("track").orderBy("week_start")
    )
    adjacent = F.col("earlier.week_start") == F.date_sub("week_start", 7)
    return (
        weeks.withColumn("earlier", earlier)
        .withColumn("previous_appearances", F.when(adjacent, F.col("earlier.appearances")).otherwise(F.lit(0).cast("bigint")))
        .withColumn("previous_best_position", F.when(adjacent, F.col("earlier.best_position")))
        .drop("earlier")
        .withColumn("appearances_change", F.col("appearances") - F.col("previous_appearances"))
        .withColumn("position_change", F.col("previous_best_position") - F.col("best_position"))
    )


def listing_popularity(listings: DataFrame, charts: DataFrame) -> DataFrame:
    """Popularity of each catalogue listing (``row_id``, ``country``, ``uri``) in its own market's charts.

    Each day counts once, by the track's lowest position: 200 points for the first place, 1 for the
    last. Entries without a day or with a position outside 1 to 200 don't count.
    """
    figures = (
        charts.where(F.col("date").isNotNull() & F.col("position").between(1, 200))
        .groupBy("uri", "country", "date")
        .agg(F.min("position").alias("position"))
        .groupBy("uri", "country")
        .agg(
            F.count(F.lit(1)).alias("chart_days"),
            F.min("position").alias("best_position"),
            F.sum(201 - F.col("position")).alias("chart_popularity"),
        )
    )
    nothing = F.lit(0).cast("bigint")
    return listings.join(figures, ["uri", "country"], "left").select(
        "row_id",
        F.coalesce("chart_days", nothing).alias("chart_days"),
        "best_position",
        F.coalesce("chart_popularity", nothing).alias("chart_popularity"),
    )


def chart_runs(charts: DataFrame) -> DataFrame:
    """For every track and market, each unbroken series of days on the chart.

    One row per ``uri``, ``country`` and ``run`` (numbered by date): first and last day, number of days, best
    position (null if none is known) and the days away since the run before. Rows without uri, country or date
    are ignored. Repeated rows are combined before they travel, so a window holds one row a day at most.
    """
    day = charts.where(F.col("uri").isNotNull() & F.col("country").isNotNull() & F.col("date").isNotNull())
    day = day.groupBy("uri", "country", "date").agg(F.min("position").alias("position"))
    # Both windows sort a task's rows, whose number must not grow with the feed.
    day = day.repartition(parts_for(charts), "uri", "country")
    by_day = Window.partitionBy("uri", "country").orderBy("date")
    # Days of one run lie as far from its start as their numbers do.
    series = day.withColumn("series", F.date_sub("date", F.row_number().over(by_day)))
    runs = series.groupBy("uri", "country", "series").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.min("position").alias("best_position"),
    )
    by_run = Window.partitionBy("uri", "country").orderBy("start_date")
    return runs.select(
        "uri",
        "country",
        F.row_number().over(by_run).alias("run"),
        "start_date",
        "end_date",
        "days",
        "best_position",
        (F.datediff("start_date", F.lag("end_date").over(by_run)) - 1).alias("days_away"),
    )
