"""Feature jobs: cohorts, scaled vectors, category codes and similarity search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soundframe.operators import features, similarity
from soundframe.plans.catalogue import load_catalogue
from soundframe.session import fresh_path
from soundframe.sources import read_lookups, table_path, write_table
from soundframe.sources.catalogue import NUMERIC_FEATURES, TYPED_CATALOGUE_SQL

COHORT_SAMPLE_FRACTION = 0.1


def genre_cohort_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed 10% samples of the rap and k-pop cohorts, stacked."""
    catalogue = load_catalogue(spark, tables_dir)
    parts = [features.genre_cohort_sample(catalogue, c, COHORT_SAMPLE_FRACTION) for c in ("rap", "kpop")]
    return parts[0].unionByName(parts[1])


def rap_kpop_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rap and k-pop cohorts stacked with indicator columns."""
    return features.rap_kpop_cohorts(load_catalogue(spark, tables_dir))


def first_complete_row_per_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated similarity corpus: first complete row per song."""
    return features.similarity_corpus(load_catalogue(spark, tables_dir))


def scaled_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min-max scaled feature vectors of every complete row."""
    return features.scaled_feature_vectors(load_catalogue(spark, tables_dir))


def cohort_scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature vectors scaled within each cohort."""
    return features.cohort_scaled_features(load_catalogue(spark, tables_dir))


def artist_genre_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist and genre codes of the corpus with level counts."""
    return features.artist_genre_one_hot(load_catalogue(spark, tables_dir))


# The sampled rows compared by the cohort similarity check: (pair, cohort a, n-th lowest
# row_id of a, cohort b, n-th lowest row_id of b).
COHORT_PAIRS = (("rap_vs_kpop", "rap", 2, "kpop", 3), ("rap_vs_rap", "rap", 2, "rap", 11))


def cohort_pair_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine of a rap song against a k-pop song and against another rap song, on vectors
    scaled within each cohort. Only the first few row ids of each cohort are gathered."""
    vectors = features.cohort_scaled_features(load_catalogue(spark, tables_dir))
    deepest = max(max(a, b) for _, _, a, _, b in COHORT_PAIRS)
    firsts = (
        vectors.select("cohort", "row_id")
        .withColumn("nth", F.row_number().over(Window.partitionBy("cohort").orderBy("row_id")))
        .where(F.col("nth") <= deepest)
        .collect()
    )
    ids = {(r["cohort"], r["nth"]): r["row_id"] for r in firsts}
    rows = [
        (name, ids[(ca, na)], ids[(cb, nb)], ca, cb)
        for name, ca, na, cb, nb in COHORT_PAIRS
        if (ca, na) in ids and (cb, nb) in ids
    ]
    pairs = spark.createDataFrame(rows, "pair string, row_a long, row_b long, cohort_a string, cohort_b string")
    keyed = vectors.select(F.struct("cohort", "row_id").alias("key"), "features")
    pairs = pairs.select(
        "pair",
        "row_a",
        "row_b",
        F.struct(F.col("cohort_a").alias("cohort"), F.col("row_a").alias("row_id")).alias("key_a"),
        F.struct(F.col("cohort_b").alias("cohort"), F.col("row_b").alias("row_id")).alias("key_b"),
    )
    return similarity.pair_cosine(keyed, pairs)


def nearest_song_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most similar other song for every song lookup."""
    lookups = read_lookups(spark, table_path(tables_dir, "song_lookups"))
    return similarity.nearest_song_lookup(load_catalogue(spark, tables_dir), lookups)


def all_songs_nearest_neighbour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest other song of every corpus song, written as a table and returned as stored."""
    found = similarity.all_songs_nearest_neighbour(load_catalogue(spark, tables_dir))
    return write_table(found, fresh_path(spark, "song_neighbours"))


# ---------------------------------------------------------------------------------------
# SQL statements of the same results (DuckDB), over a view ``song_catalogue`` of the export.

_FEATURES = ", ".join(NUMERIC_FEATURES)
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in ("title", "artist") + NUMERIC_FEATURES)
_TYPED = f"typed AS ({TYPED_CATALOGUE_SQL})"

RAP_KPOP_COHORTS_SQL = f"""
WITH {_TYPED}
SELECT 'rap' AS cohort, row_id, 1 AS is_rap, 0 AS is_kpop, title, artist, {_FEATURES}
FROM typed WHERE rap = 1 AND {_COMPLETE}
UNION ALL
SELECT 'kpop' AS cohort, row_id, 0 AS is_rap, 1 AS is_kpop, title, artist, {_FEATURES}
FROM typed WHERE k_pop = 1 AND {_COMPLETE}
"""

_KEYED = "CAST(('0x' || substr(md5('{seed}:' || CAST(row_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0"

GENRE_COHORT_SAMPLE_SQL = f"""
WITH {_TYPED}
SELECT 'rap' AS cohort, row_id, title, artist, {_FEATURES} FROM typed
WHERE rap = 1 AND {_KEYED.format(seed="rap")} < {COHORT_SAMPLE_FRACTION} AND {_COMPLETE}
UNION ALL
SELECT 'kpop' AS cohort, row_id, title, artist, {_FEATURES} FROM typed
WHERE k_pop = 1 AND {_KEYED.format(seed="kpop")} < {COHORT_SAMPLE_FRACTION} AND {_COMPLETE}
"""

FIRST_COMPLETE_ROW_PER_SONG_SQL = f"""
WITH {_TYPED},
complete AS (SELECT * FROM typed WHERE genre IS NOT NULL AND {_COMPLETE}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY title, artist ORDER BY row_id) AS rn FROM complete)
SELECT row_id, title, artist, genre, {_FEATURES} FROM ranked WHERE rn = 1
"""


def _scaled_list(source: str, partition: str = "") -> str:
    over = f"OVER (PARTITION BY {partition})" if partition else "OVER ()"
    parts = [
        f"CASE WHEN max({c}) {over} = min({c}) {over} THEN 0.0 "
        f"ELSE ({c} - min({c}) {over}) / (max({c}) {over} - min({c}) {over}) END"
        for c in NUMERIC_FEATURES
    ]
    return "[" + ", ".join(parts) + "]"


SCALED_FEATURE_VECTORS_SQL = f"""
WITH {_TYPED},
complete AS (SELECT * FROM typed WHERE {_COMPLETE})
SELECT row_id, {_scaled_list("complete")} AS features FROM complete
"""

COHORT_SCALED_FEATURES_SQL = f"""
WITH cohorts AS ({RAP_KPOP_COHORTS_SQL})
SELECT cohort, row_id, {_scaled_list("cohorts", "cohort")} AS features FROM cohorts
"""

ARTIST_GENRE_ONE_HOT_SQL = f"""
WITH corpus AS ({FIRST_COMPLETE_ROW_PER_SONG_SQL}),
artists AS (SELECT artist, CAST(row_number() OVER (ORDER BY artist) - 1 AS INTEGER) AS artist_index
            FROM (SELECT DISTINCT artist FROM corpus)),
genres AS (SELECT genre, CAST(row_number() OVER (ORDER BY genre) - 1 AS INTEGER) AS genre_index
           FROM (SELECT DISTINCT genre FROM corpus))
SELECT row_id, artist_index, genre_index,
  CAST((SELECT count(*) FROM artists) AS INTEGER) AS artist_levels,
  CAST((SELECT count(*) FROM genres) AS INTEGER) AS genre_levels
FROM corpus JOIN artists USING (artist) JOIN genres USING (genre)
"""

_BOUNDS = ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in NUMERIC_FEATURES)
_X = "[" + ", ".join(
    f"CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END" for c in NUMERIC_FEATURES
) + "]"

# Cosine of every ordered pair of distinct corpus songs, rounded to 9 decimals, from the
# closed form over scaled features and artist / genre level matches.
_CORPUS_PAIRS = f"""corpus AS ({FIRST_COMPLETE_ROW_PER_SONG_SQL}),
bounds AS (SELECT {_BOUNDS} FROM corpus),
levels AS (SELECT count(DISTINCT artist) AS na, count(DISTINCT genre) AS ng FROM corpus),
vec AS (SELECT row_id, title, artist, genre, {_X} AS x FROM corpus, bounds),
pairs AS (
  SELECT q.row_id AS qid, y.row_id AS yid,
    round((list_dot_product(q.x, y.x)
           + CASE WHEN na > 1 AND q.artist = y.artist THEN 1 ELSE 0 END
           + CASE WHEN ng > 1 AND q.genre = y.genre THEN 1 ELSE 0 END)
          / NULLIF(sqrt((list_dot_product(q.x, q.x) + (na > 1)::INT + (ng > 1)::INT)
                        * (list_dot_product(y.x, y.x) + (na > 1)::INT + (ng > 1)::INT)), 0), 9) AS cosine
  FROM vec q JOIN vec y ON q.row_id <> y.row_id, levels),
best AS (SELECT qid, yid, cosine FROM (
  SELECT *, row_number() OVER (PARTITION BY qid ORDER BY cosine DESC, yid) AS rn FROM pairs WHERE cosine > 0)
  WHERE rn = 1)"""

ALL_SONGS_NEAREST_NEIGHBOUR_SQL = f"""
WITH {_CORPUS_PAIRS}
SELECT qid AS row_id, yid AS neighbour_row_id, cosine FROM best
"""

NEAREST_SONG_LOOKUP_SQL = f"""
WITH {_CORPUS_PAIRS},
resolved AS (SELECT l.lookup_id, min(v.row_id) AS query_row_id
             FROM song_lookups l JOIN vec v ON lower(v.title) = lower(l.title) AND v.artist = l.artist
             GROUP BY l.lookup_id)
SELECT r.lookup_id, r.query_row_id, b.yid AS neighbour_row_id, v.title, v.artist, b.cosine
FROM resolved r JOIN best b ON b.qid = r.query_row_id JOIN vec v ON v.row_id = b.yid
"""

COHORT_PAIR_SIMILARITY_SQL = f"""
WITH scaled AS ({COHORT_SCALED_FEATURES_SQL}),
nth AS (SELECT cohort, row_id, features, row_number() OVER (PARTITION BY cohort ORDER BY row_id) AS n FROM scaled),
chosen AS (
  SELECT 'rap_vs_kpop' AS pair, a.row_id AS row_a, b.row_id AS row_b, a.features AS fa, b.features AS fb
  FROM nth a, nth b WHERE a.cohort = 'rap' AND a.n = 2 AND b.cohort = 'kpop' AND b.n = 3
  UNION ALL
  SELECT 'rap_vs_rap', a.row_id, b.row_id, a.features, b.features
  FROM nth a, nth b WHERE a.cohort = 'rap' AND a.n = 2 AND b.cohort = 'rap' AND b.n = 11)
SELECT pair, row_a, row_b,
  list_dot_product(fa, fb) / NULLIF(sqrt(list_dot_product(fa, fa)) * sqrt(list_dot_product(fb, fb)), 0) AS cosine
FROM chosen
"""
