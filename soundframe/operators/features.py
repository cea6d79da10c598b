"""Feature tables: complete rows, genre cohorts, min-max scaling and category codes.

Scaling statistics (a min and max per feature, per group when asked) are model-sized:
global ones are folded into the expressions as literals, grouped ones are joined back
from a small table. The feature values themselves never leave the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundframe.functions.sampling import keyed_sample
from soundframe.operators.ranking import dense_codes
from soundframe.session import broadcast_if_small
from soundframe.sources.catalogue import NUMERIC_FEATURES

# Cohort name -> the flag column that selects it.
COHORT_FLAGS = {"rap": "rap", "kpop": "k_pop"}


def complete_rows(df: DataFrame, cols) -> DataFrame:
    """Rows with none of ``cols`` NULL (the typed catalogue already reads NaN as NULL)."""
    return df.na.drop("any", subset=list(cols))


def genre_cohort(catalogue: DataFrame, cohort: str) -> DataFrame:
    """Rows of one cohort ('rap' or 'kpop'), complete in title, artist and the features."""
    flagged = catalogue.where(F.col(COHORT_FLAGS[cohort]) == 1)
    return complete_rows(flagged, ("title", "artist") + NUMERIC_FEATURES).withColumn(
        "cohort", F.lit(cohort)
    )


def rap_kpop_cohorts(catalogue: DataFrame) -> DataFrame:
    """Both cohorts stacked (a row flagged both ways appears once per cohort), with 0/1
    ``is_rap`` and ``is_kpop`` columns."""
    parts = [genre_cohort(catalogue, c) for c in COHORT_FLAGS]
    stacked = parts[0].unionByName(parts[1])
    return stacked.select(
        "cohort",
        "row_id",
        (F.col("cohort") == "rap").cast("int").alias("is_rap"),
        (F.col("cohort") == "kpop").cast("int").alias("is_kpop"),
        "title",
        "artist",
        *NUMERIC_FEATURES,
    )


def genre_cohort_sample(catalogue: DataFrame, cohort: str, fraction: float = 0.1) -> DataFrame:
    """A keyed sample of one cohort's flagged rows (seed text is the cohort name), then
    incomplete rows dropped. Songs are not deduplicated."""
    flagged = catalogue.where(F.col(COHORT_FLAGS[cohort]) == 1)
    sampled = keyed_sample(flagged, fraction, cohort)
    return complete_rows(sampled, ("title", "artist") + NUMERIC_FEATURES).select(
        F.lit(cohort).alias("cohort"), "row_id", "title", "artist", *NUMERIC_FEATURES
    )


def _scaled(x: Column, lo: Column, hi: Column) -> Column:
    return F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def minmax_bounds(df: DataFrame, cols) -> dict[str, tuple[float, float]]:
    """Min and max of each column over ``df`` (one aggregation; a few numbers to the driver)."""
    row = df.agg(
        *[F.min(c).alias(f"lo_{i}") for i, c in enumerate(cols)],
        *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(cols)],
    ).first()
    return {c: (row[f"lo_{i}"], row[f"hi_{i}"]) for i, c in enumerate(cols)}


def scaled_columns(bounds: dict[str, tuple[float, float]]) -> list[Column]:
    """``(x - min) / (max - min)`` per column as literal-folded expressions; a constant
    column (or one with no values) scales to 0."""
    out = []
    for c, (lo, hi) in bounds.items():
        if lo is None or hi is None or lo == hi:
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((F.col(c) - F.lit(float(lo))) / F.lit(float(hi) - float(lo))).alias(c))
    return out


def minmax_scale(df: DataFrame, cols, keep=("row_id",)) -> DataFrame:
    """``keep`` columns plus every column of ``cols`` min-max scaled over ``df``."""
    return df.select(*keep, *scaled_columns(minmax_bounds(df, cols)))


def minmax_scale_by(df: DataFrame, cols, by: str, keep=("row_id",)) -> DataFrame:
    """The same, with min and max taken separately within each value of ``by``."""
    bounds = df.groupBy(by).agg(
        *[F.min(c).alias(f"_lo_{c}") for c in cols], *[F.max(c).alias(f"_hi_{c}") for c in cols]
    )
    joined = df.join(broadcast_if_small(bounds), by)
    return joined.select(
        by,
        *[k for k in keep if k != by],
        *[_scaled(F.col(c), F.col(f"_lo_{c}"), F.col(f"_hi_{c}")).alias(c) for c in cols],
    )


def as_vector(cols, name: str = "features") -> Column:
    """The columns as one ``array<double>`` column."""
    return F.array(*[F.col(c).cast("double") for c in cols]).alias(name)


def scaled_feature_vectors(catalogue: DataFrame) -> DataFrame:
    """Every row complete in title, artist and the twelve features (copies kept), its
    features min-max scaled over those rows, as ``(row_id, features)``."""
    rows = complete_rows(catalogue, ("title", "artist") + NUMERIC_FEATURES)
    scaled = minmax_scale(rows, NUMERIC_FEATURES)
    return scaled.select("row_id", as_vector(NUMERIC_FEATURES))


def cohort_scaled_features(catalogue: DataFrame) -> DataFrame:
    """Rap and k-pop cohort rows, each cohort scaled on its own: ``(cohort, row_id, features)``."""
    scaled = minmax_scale_by(rap_kpop_cohorts(catalogue), NUMERIC_FEATURES, "cohort")
    return scaled.select("cohort", "row_id", as_vector(NUMERIC_FEATURES))


def similarity_corpus(catalogue: DataFrame) -> DataFrame:
    """The first complete row (lowest row_id) of every exact (title, artist): rows complete in
    title, artist, genre and the twelve features, deduplicated after the completeness test.
    One aggregation with map-side partial minima; no window over the whole catalogue."""
    rows = complete_rows(catalogue, ("title", "artist", "genre") + NUMERIC_FEATURES)
    first = rows.groupBy("title", "artist").agg(
        F.min(F.struct("row_id", "genre", *NUMERIC_FEATURES)).alias("_first")
    )
    return first.select(
        F.col("_first.row_id").alias("row_id"),
        "title",
        "artist",
        F.col("_first.genre").alias("genre"),
        *[F.col(f"_first.{c}").alias(c) for c in NUMERIC_FEATURES],
    )


def category_codes(df: DataFrame, col: str) -> tuple[DataFrame, int]:
    """Codes 0.. for the distinct values of ``col`` in code-point order, and the level count."""
    levels = df.select(col).distinct()
    codes = dense_codes(levels, [F.col(col).asc()], f"{col}_index")
    n = codes.agg(F.count(F.lit(1))).first()[0]
    return codes, int(n)


def one_hot_codes(corpus: DataFrame, cols=("artist", "genre")) -> tuple[DataFrame, dict[str, int]]:
    """Per corpus row, the code of each categorical column (the position of its single 1 in a
    one-hot block with no level dropped) and each column's number of levels."""
    out = corpus
    levels = {}
    for c in cols:
        codes, n = category_codes(corpus, c)
        levels[c] = n
        out = out.join(broadcast_if_small(codes), c)
    return out, levels


def artist_genre_one_hot(catalogue: DataFrame) -> DataFrame:
    coded, levels = one_hot_codes(similarity_corpus(catalogue))
    return coded.select(
        "row_id",
        "artist_index",
        "genre_index",
        F.lit(levels["artist"]).cast("int").alias("artist_levels"),
        F.lit(levels["genre"]).cast("int").alias("genre_levels"),
    )
