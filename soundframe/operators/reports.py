"""Catalogue reports: artists, genres, decades and popularity.

Every function takes the typed catalogue (see ``soundframe.sources.type_catalogue``) and
returns a DataFrame. Groupings use partial (map-side) aggregation, so a hot artist or genre
is combined inside each task before the shuffle. Top-k cuts use an ``orderBy().limit()`` that
Spark plans as a distributed take-ordered, never a full sort. Each ordering ends in a unique
key so that ties and limits have one right answer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundframe.functions.parsing import decade_of, fold_case
from soundframe.functions.sampling import keyed_sample
from soundframe.operators.ranking import global_rank, rank_small
from soundframe.session import broadcast_if_small
from soundframe.sources.catalogue import SOUND_FEATURES


# Doubles below this are summed up as exact decimals, larger ones as doubles.
LARGEST_EXACT = 1e9


def round_money(value: str, places: int = 2) -> Column:
    """Round half up to ``places`` decimals, as the number is written."""
    return F.round(F.col(value), places)


def _exact_or_plain(value: str, exact: Callable[[Column], Column], plain: Column) -> Column:
    # No binary drift, so equal totals and means tie whatever they are summed up from.
    v = F.col(value)
    small = F.abs(v) < LARGEST_EXACT
    total = exact(F.sum(F.when(small, v).cast("decimal(38,18)"))).cast("double")
    return F.when(F.max(F.abs(v)) < LARGEST_EXACT, total).otherwise(plain)


def rounded_total(value: str, places: int = 2) -> Column:
    """Sum of a double column, rounded half up; null without values."""
    return _exact_or_plain(value, lambda total: F.round(total, places), F.round(F.sum(value), places))


def exact_mean(value: str) -> Column:
    """Mean of a double column; null without values."""
    return _exact_or_plain(value, lambda total: total / F.nullif(F.count(value), F.lit(0)).cast("decimal(12,0)"), F.avg(value))


def with_decade(catalogue: DataFrame) -> DataFrame:
    """Adds ``decade`` from the release day."""
    return catalogue.withColumn("decade", decade_of("release_date"))


# ---------------------------------------------------------------------------------------
# Counts and shapes


def catalogue_shape(catalogue: DataFrame, view_name: str = "typed_catalogue") -> DataFrame:
    """Row and column count of the typed catalogue. The row count is answered by SQL over the
    catalogue registered as a temporary view and checked against the DataFrame count."""
    spark = catalogue.sparkSession
    catalogue.createOrReplaceTempView(view_name)
    shape = spark.sql(
        f"SELECT CAST(count(*) AS BIGINT) AS rows, {len(catalogue.columns)} AS columns "
        f"FROM `{view_name}`"
    )
    sql_rows = shape.first()["rows"]
    df_rows = catalogue.count()
    if sql_rows != df_rows:
        raise AssertionError(f"SQL counts {sql_rows} rows, the DataFrame {df_rows}")
    return shape


def distinct_song_count(catalogue: DataFrame) -> DataFrame:
    """Distinct (title, artist) pairs, exact text, a pair holding NULL counted (NULL = NULL)."""
    return catalogue.select(
        F.count_distinct(F.struct("title", "artist")).cast("bigint").alias("distinct_songs")
    )


def approx_distinct_songs(catalogue: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct (title, artist) count: one pass, fixed memory."""
    return catalogue.select(
        F.approx_count_distinct(F.struct("title", "artist"), rsd)
        .cast("bigint")
        .alias("distinct_songs_estimate")
    )


def market_flag_summary(catalogue: DataFrame) -> DataFrame:
    """Per market (NULL a market of its own): rows and rows with each flag set."""
    return catalogue.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("usa") == 1, 1)).alias("usa_rows"),
        F.count(F.when(F.col("rap") == 1, 1)).alias("rap_rows"),
        F.count(F.when(F.col("k_pop") == 1, 1)).alias("kpop_rows"),
    )


# ---------------------------------------------------------------------------------------
# Artists


def top_artists_by_rows(catalogue: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` artists with the most rows (every market row and copy), ties by artist."""
    order = [F.col("rows").desc(), F.col("artist").asc_nulls_first()]
    top = catalogue.groupBy("artist").agg(F.count(F.lit(1)).alias("rows")).orderBy(*order).limit(n)
    return rank_small(top, order).select(F.col("rank").cast("int"), "artist", "rows")


def usa_artist_popularity(catalogue: DataFrame, n: int = 10) -> DataFrame:
    """US-market artists ranked by mean popularity, shown with the total (rounded half up)."""
    us = catalogue.where(F.col("usa") == 1)
    per_artist = us.groupBy("artist").agg(
        rounded_total("popularity").alias("total_popularity"),
        exact_mean("popularity").alias("avg_popularity"),
    )
    order = [F.col("avg_popularity").desc_nulls_last(), F.col("artist").asc_nulls_first()]
    top = per_artist.orderBy(*order).limit(n)
    return rank_small(top, order).select(
        F.col("rank").cast("int"), "artist", "total_popularity", "avg_popularity"
    )


def artist_track_peaks(catalogue: DataFrame, artist: str, n: int = 10) -> DataFrame:
    """For one artist (exact text), peak popularity per (title, release day), top ``n``."""
    rows = catalogue.where(F.col("artist") == F.lit(artist))
    peaks = rows.groupBy("title", "release_date").agg(F.max("popularity").alias("peak_popularity"))
    order = [
        F.col("peak_popularity").desc_nulls_last(),
        F.col("title").asc_nulls_first(),
        F.col("release_date").asc_nulls_first(),
    ]
    top = peaks.orderBy(*order).limit(n)
    return rank_small(top, order).select(
        F.col("rank").cast("int"), "title", "release_date", "peak_popularity"
    )


def artist_prefix_search(catalogue: DataFrame, prefix: str = "Radio") -> DataFrame:
    """Distinct (artist, title) whose artist starts with ``prefix``, case-sensitive and
    literal (``%`` and ``_`` are plain characters). The prefix test reaches the Parquet scan."""
    return (
        catalogue.where(F.col("artist").startswith(F.lit(prefix)))
        .select("artist", "title")
        .distinct()
    )


def artist_profile(catalogue: DataFrame) -> DataFrame:
    """One row per non-NULL artist: rows, distinct titles (NULL one value), markets, total and
    mean popularity, first release day and the sorted list of its genres.

    Distinct titles are counted from a (artist, title) grouping, so a hot artist's titles are
    spread over tasks instead of being collected into one set. Genre and market sets are
    bounded by the genre and market vocabularies.
    """
    rows = catalogue.where(F.col("artist").isNotNull())
    main = rows.groupBy("artist").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("country").alias("markets"),
        rounded_total("popularity").alias("total_popularity"),
        F.avg("popularity").alias("avg_popularity"),
        F.min("release_date").alias("first_release"),
        F.array_sort(F.collect_set("genre")).alias("genres"),
    )
    songs = (
        rows.select("artist", "title")
        .distinct()
        .groupBy("artist")
        .agg(F.count(F.lit(1)).alias("songs"))
    )
    return main.join(songs, "artist").select(
        "artist",
        "rows",
        "songs",
        F.col("markets").cast("bigint").alias("markets"),
        "total_popularity",
        "avg_popularity",
        "first_release",
        "genres",
    )


# ---------------------------------------------------------------------------------------
# Decades and genres


def top_song_per_decade(catalogue: DataFrame) -> DataFrame:
    """Per decade, the most popular US-market row: peak popularity (rounded half up to 2
    places) with the title and artist of one row holding it; ties go to the greatest title,
    then artist. Decades ascending.

    The arg-max runs in two hash-aggregation passes instead of one sort-based aggregate over a
    struct: the peaks per decade (a table bounded by the number of decades) are broadcast, and
    only rows at a peak take part in the tie-break.
    """
    us = with_decade(catalogue).where(
        (F.col("usa") == 1) & F.col("decade").isNotNull() & F.col("popularity").isNotNull()
    ).select("decade", "popularity", "title", "artist")
    peaks = us.groupBy("decade").agg(F.max("popularity").alias("peak"))
    at_peak = us.join(
        F.broadcast(peaks),
        (us["decade"] == peaks["decade"]) & (us["popularity"] == peaks["peak"]),
        "left_semi",
    )
    best = at_peak.groupBy("decade").agg(
        F.max("popularity").alias("popularity"),
        F.max(F.struct("title", "artist")).alias("best"),
    )
    return best.select(
        "decade",
        round_money("popularity").alias("popularity"),
        F.col("best.title").alias("title"),
        F.col("best.artist").alias("artist"),
    ).orderBy("decade")


def top_song_per_market(catalogue: DataFrame) -> DataFrame:
    """Per market (non-NULL country), the most popular row: peak popularity (rounded half up
    to 2 places), title and artist of one row holding it, ties to the greatest title then
    artist. The same two-pass arg-max as the decade report; markets are a bounded set."""
    rows = catalogue.where(F.col("country").isNotNull() & F.col("popularity").isNotNull()).select(
        "country", "popularity", "title", "artist"
    )
    peaks = rows.groupBy("country").agg(F.max("popularity").alias("peak"))
    at_peak = rows.join(
        broadcast_if_small(peaks),
        (rows["country"] == peaks["country"]) & (rows["popularity"] == peaks["peak"]),
        "left_semi",
    )
    best = at_peak.groupBy("country").agg(
        F.max("popularity").alias("popularity"),
        F.max(F.struct("title", "artist")).alias("best"),
    )
    return best.select(
        "country",
        round_money("popularity").alias("popularity"),
        F.col("best.title").alias("title"),
        F.col("best.artist").alias("artist"),
    )


def genre_popularity_by_decade(catalogue: DataFrame) -> DataFrame:
    """Per (decade, genre) with both present: rows and mean popularity (NULL popularity
    ignored; NULL when none parses)."""
    return (
        with_decade(catalogue)
        .where(F.col("decade").isNotNull() & F.col("genre").isNotNull())
        .groupBy("decade", "genre")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("popularity").alias("avg_popularity"))
    )


def genre_tally(catalogue: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` genres (exact text, NULL a genre) with the most rows."""
    order = [F.col("tally").desc(), F.col("genre").asc_nulls_first()]
    top = catalogue.groupBy("genre").agg(F.count(F.lit(1)).alias("tally")).orderBy(*order).limit(n)
    return rank_small(top, order).select(F.col("rank").cast("int"), "genre", "tally")


def genre_counts_by_decade(catalogue: DataFrame) -> DataFrame:
    """Rows per (decade, genre); ``counts`` counts non-NULL genres, so the NULL group shows 0."""
    return (
        with_decade(catalogue)
        .where(F.col("decade").isNotNull())
        .groupBy("decade", "genre")
        .agg(F.count("genre").alias("counts"))
    )


def top_genre_per_decade(catalogue: DataFrame) -> DataFrame:
    """Per decade, the genre with the highest count, ties by genre with NULL first."""
    counts = genre_counts_by_decade(catalogue)
    # Smallest (-counts, genre): highest count first; struct order puts a NULL genre lowest.
    best = counts.groupBy("decade").agg(
        F.min(F.struct((-F.col("counts")).alias("neg"), F.col("genre"))).alias("best")
    )
    return best.select(
        "decade", F.col("best.genre").alias("genre"), (-F.col("best.neg")).alias("counts")
    ).orderBy("decade")


def songs_released_in_year(catalogue: DataFrame, year: int = 1970) -> DataFrame:
    """Distinct (title, artist, release day, genre) released in ``year``."""
    start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    end = F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
    return (
        catalogue.where((F.col("release_date") >= start) & (F.col("release_date") < end))
        .select("title", "artist", "release_date", "genre")
        .distinct()
    )


def decade_sound_trends(catalogue: DataFrame, features=SOUND_FEATURES) -> DataFrame:
    """Mean of each sound feature per decade, each labelled by its own name; the NULL decade
    and any decade with a NULL mean are removed."""
    means = (
        with_decade(catalogue)
        .groupBy("decade")
        .agg(*[F.avg(f).alias(f) for f in features])
    )
    return means.where(F.col("decade").isNotNull()).na.drop("any", subset=list(features))


def decade_sound_trends_sampled(
    catalogue: DataFrame, fraction: float = 0.2, seed: int = 42, features=SOUND_FEATURES
) -> DataFrame:
    """``decade_sound_trends`` over a keyed sample of rows (fixed by ``row_id``)."""
    return decade_sound_trends(keyed_sample(catalogue, fraction, seed), features)


def melt_features(wide: DataFrame, ids=("decade",), features=SOUND_FEATURES) -> DataFrame:
    """Wide to long: one ``(ids..., variable, value)`` row per feature."""
    return wide.unpivot(list(ids), list(features), "variable", "value")


def decade_profile(catalogue: DataFrame) -> DataFrame:
    """One row per decade: rows, distinct songs, leading genre, the top US song and the mean
    danceability and energy. All parts are per-decade aggregates joined on the decade."""
    base = with_decade(catalogue).where(F.col("decade").isNotNull())
    main = base.groupBy("decade").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("danceability").alias("mean_danceability"),
        F.avg("energy").alias("mean_energy"),
    )
    songs = (
        base.select("decade", "title", "artist")
        .distinct()
        .groupBy("decade")
        .agg(F.count(F.lit(1)).alias("songs"))
    )
    genre_counts = (
        base.where(F.col("genre").isNotNull()).groupBy("decade", "genre").agg(F.count(F.lit(1)).alias("n"))
    )
    top_genre = genre_counts.groupBy("decade").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("genre"))).alias("g")
    ).select("decade", F.col("g.genre").alias("top_genre"))
    top_song = top_song_per_decade(catalogue).select(
        "decade",
        F.col("popularity").alias("peak_popularity"),
        F.col("title").alias("peak_title"),
        F.col("artist").alias("peak_artist"),
    )
    return (
        main.join(songs, "decade")
        .join(top_genre, "decade", "left")
        .join(top_song, "decade", "left")
        .select(
            "decade",
            "rows",
            "songs",
            "top_genre",
            "peak_popularity",
            "peak_title",
            "peak_artist",
            "mean_danceability",
            "mean_energy",
        )
    )


def popularity_rank(catalogue: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """All rows with a popularity, ranked 1, 2, ... by popularity descending then row_id."""
    rows = catalogue.where(F.col("popularity").isNotNull()).select("row_id", "popularity")
    ranked = global_rank(
        rows, [F.col("popularity").desc(), F.col("row_id").asc()], "rank", num_partitions
    )
    return ranked.select("rank", "row_id", "popularity")


# ---------------------------------------------------------------------------------------
# Lookups


def find_song(catalogue: DataFrame, lookups: DataFrame) -> DataFrame:
    """Each lookup resolved to the lowest row_id whose lower-cased title equals the lookup's
    lower-cased title and whose artist equals it exactly (no trimming). Unmatched lookups and
    lookups with a NULL title or artist give no row.

    An equi-join on (lower(title), artist); the lookup side is broadcast when its size is
    proven small, and the catalogue side is pre-aggregated to one row per key first.
    """
    keyed = lookups.where(F.col("title").isNotNull() & F.col("artist").isNotNull()).select(
        "lookup_id", fold_case("title").alias("key_title"), F.col("artist").alias("key_artist")
    )
    wanted = keyed.select("key_title", "key_artist").distinct()
    first_rows = (
        catalogue.select(
            fold_case("title").alias("key_title"), F.col("artist").alias("key_artist"), "row_id"
        )
        .join(broadcast_if_small(wanted), ["key_title", "key_artist"], "left_semi")
        .groupBy("key_title", "key_artist")
        .agg(F.min("row_id").alias("row_id"))
    )
    return keyed.join(first_rows, ["key_title", "key_artist"]).select("lookup_id", "row_id")


__all__ = [
    "approx_distinct_songs",
    "artist_prefix_search",
    "artist_profile",
    "artist_track_peaks",
    "catalogue_shape",
    "decade_profile",
    "decade_sound_trends",
    "decade_sound_trends_sampled",
    "distinct_song_count",
    "find_song",
    "genre_counts_by_decade",
    "genre_tally",
    "market_flag_summary",
    "melt_features",
    "popularity_rank",
    "songs_released_in_year",
    "top_artists_by_rows",
    "top_genre_per_decade",
    "genre_popularity_by_decade",
    "top_song_per_decade",
    "top_song_per_market",
    "usa_artist_popularity",
    "with_decade",
]


def catalogue_market_coverage(catalogue: DataFrame) -> DataFrame:
    """Per song (title, artist), its markets and how far its popularity differs between them.

    A song's popularity in a market is its highest there, so repeated rows change nothing. Rows
    without a market count for none.
    """
    per_market = catalogue.groupBy("title", "artist", "country").agg(F.max("popularity").alias("popularity"))
    placed = F.when(F.col("country").isNotNull(), F.col("popularity"))
    return (
        per_market.groupBy("title", "artist")
        .agg(
            F.array_sort(F.collect_list("country")).alias("markets"),
            F.count("country").alias("market_count"),
            F.min(placed).alias("min_popularity"),
            F.max(placed).alias("max_popularity"),
        )
        .withColumn("popularity_spread", F.col("max_popularity") - F.col("min_popularity"))
    )
