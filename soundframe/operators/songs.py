"""One record for each song, merged from its catalogue listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundframe.functions.parsing import nan_to_null, parse_day, parse_flag
from soundframe.sources.catalogue import NUMERIC_FEATURES

# Columns that take the value most listings agree on, with their types.
AGREED = {"title": "string", "artist": "string", "genre": "string", "release_date": "date", "rap": "int", "k_pop": "int"}


def song_master(catalogue: DataFrame, tracks: DataFrame) -> DataFrame:
    """One row per ``uri`` of ``tracks`` (``row_id``, ``uri``) that names rows of the catalogue export.

    Title, artist, genre, release day and flags each take the value that most listings hold; of equally
    frequent ones, that of the lowest ``row_id``. Numeric features take the median. Missing and unreadable
    values don't count; a column is null only if no listing has a value. ``listings`` counts the rows.
    """
    text = lambda c: F.nullif(F.trim(c), F.lit(""))
    read = {c: text(c) for c in ("title", "artist", "genre")}
    read |= {"release_date": parse_day("release_date"), "rap": parse_flag("rap"), "k_pop": parse_flag("k_pop")}
    listings = catalogue.join(tracks.where(F.col("uri").isNotNull()), "row_id").select(
        "uri", "row_id", *(read[c].alias(c) for c in AGREED), *(nan_to_null(c).alias(c) for c in NUMERIC_FEATURES)
    )
    # All columns vote together: one row for each value, counted in the tasks before it travels.
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in AGREED)))
    votes = listings.select("uri", "row_id", values.alias("v")).where("v.value is not null").groupBy("uri", "v.name", "v.value")
    votes = votes.agg(F.count(F.lit(1)).alias("n"), (-F.min("row_id")).alias("first"))
    best = lambda c: F.max_by(F.when(F.col("name") == c, F.col("value")), F.when(F.col("name") == c, F.struct("n", "first")))
    agreed = votes.groupBy("uri").agg(*(best(c).cast(kind).alias(c) for c, kind in AGREED.items()))
    medians = listings.groupBy("uri").agg(F.count(F.lit(1)).alias("listings"), *(F.median(c).alias(c) for c in NUMERIC_FEATURES))
    return medians.join(agreed, "uri", "left").select("uri", "listings", *AGREED, *NUMERIC_FEATURES)
