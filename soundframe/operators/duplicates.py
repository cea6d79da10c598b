"""Catalogue rows that list the same song in the same market again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundframe.functions.parsing import fold_case
from soundframe.session import broadcast_if_small

SONG_KEY = ("_title", "_artist", "country")


def catalogue_duplicates(catalogue: DataFrame) -> DataFrame:
    """``catalogue`` with ``kept_row_id`` and ``identical``.

    Rows are duplicates if title and artist are equal in any case and without outer spaces, and country
    is equal as written. The row with the lowest ``row_id`` is kept for all of them. ``identical`` tells
    whether a row equals the kept one in all other columns (null equals null, NaN equals NaN). Rows
    without title, artist or country repeat no other row.

    Kept rows are found by an aggregation with partial results in each task, and only those of repeated
    songs are joined back, so that a song listed very often is never gathered in one place.
    """
    rest = [c for c in catalogue.columns if c != "row_id"]
    keyed = catalogue.withColumns({"_title": fold_case(F.trim("title")), "_artist": fold_case(F.trim("artist"))})
    listed = keyed.where(F.col("title").isNotNull() & F.col("artist").isNotNull() & F.col("country").isNotNull())
    # Each key is never null here, and a song's first row holds the values that its others are held against.
    songs = listed.groupBy(*SONG_KEY).agg(F.count(F.lit(1)).alias("_n"), F.min("row_id").alias("kept_row_id"))
    repeated = songs.where("_n > 1").drop("_n")
    firsts = catalogue.select(F.col("row_id").alias("kept_row_id"), F.struct(*rest).alias("_kept"))
    repeated = repeated.join(firsts, "kept_row_id")
    found = keyed.join(broadcast_if_small(repeated), list(SONG_KEY), "left")
    same = F.struct(*rest).eqNullSafe(F.col("_kept"))
    return found.select(
        *catalogue.columns,
        F.coalesce("kept_row_id", "row_id").alias("kept_row_id"),
        (F.col("_kept").isNull() | same).alias("identical"),
    )
