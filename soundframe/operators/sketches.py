"""Approximate answers with bounded memory: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundframe.functions.parsing import decade_of
from soundframe.sources.charts import clean_chart_entries


def approx_distinct_tracks_per_position(charts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct track texts at each position."""
    return (
        clean_chart_entries(charts)
        .groupBy("position")
        .agg(F.approx_count_distinct("track", rsd).cast("bigint").alias("tracks_estimate"))
    )


def approx_popularity_quantiles_by_decade(
    catalogue: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Per decade: exact row count and approximate 50th, 90th and 99th popularity percentiles
    (Greenwald-Khanna summaries; rank error at most ``1 / accuracy`` of the decade's rows,
    and every answer is one of the decade's values)."""
    rows = catalogue.withColumn("decade", decade_of("release_date")).where(
        F.col("decade").isNotNull() & F.col("popularity").isNotNull()
    )
    q = F.percentile_approx("popularity", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("decade")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(
            "decade",
            "rows",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_top_tracks(
    charts: DataFrame, share: float = 0.01, candidate_support: float = 0.005
) -> DataFrame:
    """Tracks holding at least ``share`` of all cleaned appearances, with their counts.

    Pass 1 runs Spark's frequent-items sketch (a Misra-Gries style summary of at most
    ``1 / candidate_support`` counters per task) to find candidates: every track above the
    support is among them. The candidate list is bounded by that same number, so pass 2
    broadcasts it, counts candidates and the total in one partial aggregation, and keeps
    the tracks at or above the share. Counts of reported tracks are therefore exact.
    """
    clean = clean_chart_entries(charts).select("track")
    found = clean.stat.freqItems(["track"], candidate_support).first()
    candidates = [t for t in (found[0] if found else []) if t is not None]
    spark = charts.sparkSession
    if not candidates:
        return spark.createDataFrame([], "track string, appearances_estimate bigint")
    cand = spark.createDataFrame([(t,) for t in candidates], "cand string")
    tagged = clean.join(F.broadcast(cand), clean["track"] == cand["cand"], "left").select(
        F.col("cand")
    )
    counts = tagged.groupBy("cand").agg(F.count(F.lit(1)).alias("n"))
    # One row per candidate plus one for all other tracks: a bounded table.
    total = F.sum("n").over(Window.partitionBy())
    return (
        counts.withColumn("total", total)
        .where(F.col("cand").isNotNull() & (F.col("n") >= F.col("total") * share))
        .select(F.col("cand").alias("track"), F.col("n").cast("bigint").alias("appearances_estimate"))
    )
