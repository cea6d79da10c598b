"""The song catalogue: one row per song listed in one market.

The export arrives with text columns (dates, popularity and flags as text). ``type_catalogue``
turns it into the typed catalogue every report reads: tolerant parsing, NaN as NULL, the
unused lyric sentiment scores dropped, and no row removed or merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from soundframe.functions.parsing import (
    DAY_PATTERN,
    DECIMAL_PATTERN,
    nan_to_null,
    parse_day,
    parse_decimal,
    parse_flag,
)

TEXT_COLUMNS = ("title", "artist", "genre", "country")
FLAG_COLUMNS = ("usa", "rap", "k_pop")
# The seven sound features averaged by the decade reports.
SOUND_FEATURES = (
    "danceability",
    "energy",
    "instrumentalness",
    "valence",
    "liveliness",
    "speechiness",
    "acoustics",
)
# The twelve numeric features used for scaling, PCA, clustering and similarity, in catalogue order.
NUMERIC_FEATURES = SOUND_FEATURES + (
    "tempo",
    "duration_ms",
    "time_signature",
    "days_since_release",
    "n_words",
)
# Lyric sentiment scores shipped in the export and used by no job.
SENTIMENT_COLUMNS = ("syuzhet_norm", "bing_norm", "afinn_norm", "nrc_norm", "syuzhet", "bing")

TYPED_COLUMNS = (
    ("row_id",) + TEXT_COLUMNS + ("release_date", "popularity") + FLAG_COLUMNS + NUMERIC_FEATURES
)


def normalise_names(df: DataFrame) -> DataFrame:
    """Lower-case column names and turn ``-`` into ``_`` (``Release_date`` -> ``release_date``,
    ``k-pop`` -> ``k_pop``), so later steps address columns by name, never by position."""
    return df.toDF(*[c.strip().lower().replace("-", "_") for c in df.columns])


def read_catalogue(
    spark: SparkSession, path: str, fmt: str = "parquet", multiline: bool = False
) -> DataFrame:
    """Read a catalogue export. CSV is read with a header and every column as text
    (no schema inference pass); Parquet keeps its stored types.

    Quoted fields may hold commas and doubled quotes. Set ``multiline`` only for exports whose
    quoted fields hold line breaks: Spark then reads each CSV file in a single task.
    """
    if fmt == "csv":
        raw = (
            spark.read.option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", multiline)
            .csv(path)
        )
    else:
        raw = spark.read.format(fmt).load(path)
    return normalise_names(raw)


def type_catalogue(raw: DataFrame) -> DataFrame:
    """The typed catalogue (22 columns) from a raw export, by column name.

    * ``release_date``: a date only for exact ``yyyy-MM-dd`` text naming a real day.
    * ``popularity``: trimmed decimal text as a double, else NULL.
    * ``usa``, ``rap``, ``k_pop``: 1 / 0 / NULL by :func:`parse_flag`.
    * numeric features: doubles with NaN turned into NULL.
    * sentiment scores and any unknown extra column are dropped.

    An export without ``row_id`` gets one from ``monotonically_increasing_id``; write the
    typed table once so that the ids stay fixed.
    """
    types = dict(raw.dtypes)
    row_id = (
        F.col("row_id").cast("bigint")
        if "row_id" in types
        else F.monotonically_increasing_id()
    )
    cols = [row_id.alias("row_id")]
    cols += [F.col(c).cast("string").alias(c) for c in TEXT_COLUMNS]
    cols.append(parse_day(F.col("release_date").cast("string")).alias("release_date"))
    pop = F.col("popularity")
    if isinstance(raw.schema["popularity"].dataType, StringType):
        cols.append(parse_decimal(pop).alias("popularity"))
    else:
        cols.append(nan_to_null(pop).alias("popularity"))
    for flag in FLAG_COLUMNS:
        if isinstance(raw.schema[flag].dataType, NumericType):
            cols.append(parse_flag(F.col(flag).cast("string")).alias(flag))
        else:
            cols.append(parse_flag(flag).alias(flag))
    for feature in NUMERIC_FEATURES:
        if isinstance(raw.schema[feature].dataType, StringType):
            value = parse_decimal(feature)
        else:
            value = nan_to_null(feature)
        cols.append(value.alias(feature))
    return raw.select(*cols)


def typed_catalogue(
    spark: SparkSession, path: str, fmt: str = "parquet", multiline: bool = False
) -> DataFrame:
    """Read and type a catalogue export in one step."""
    return type_catalogue(read_catalogue(spark, path, fmt, multiline))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from storage."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


# DuckDB form of the typed catalogue, for tests that state a query's result in SQL.
TYPED_CATALOGUE_SQL = f"""
SELECT row_id, title, artist, genre, country,
  CASE WHEN regexp_full_match(release_date, '{DAY_PATTERN.strip("^$")}')
       THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS release_date,
  TRY_CAST(NULLIF(regexp_extract(popularity, '{DECIMAL_PATTERN}', 1), '') AS DOUBLE) AS popularity,
  {", ".join(
      f"CAST(CASE WHEN TRY_CAST(NULLIF(regexp_extract({f}, '{DECIMAL_PATTERN}', 1), '') AS DOUBLE) = 1"
      f" THEN 1 WHEN TRY_CAST(NULLIF(regexp_extract({f}, '{DECIMAL_PATTERN}', 1), '') AS DOUBLE) IS NOT NULL"
      f" THEN 0 END AS INTEGER) AS {f}"
      for f in FLAG_COLUMNS)},
  {", ".join(f"CASE WHEN isfinite({f}) OR isinf({f}) THEN {f} END AS {f}" for f in NUMERIC_FEATURES)}
FROM song_catalogue
"""
