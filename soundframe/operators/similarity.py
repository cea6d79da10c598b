"""Nearest songs by cosine similarity over scaled features and one-hot categories.

A song's vector is its twelve scaled features followed by one 0/1 indicator per artist and
per genre. The indicators are never materialised: with ``c`` categorical blocks of more than
one level, every vector has ``c`` ones, so for songs x and y

    cosine = (x . y + number of such blocks where x and y share the level)
             / sqrt((|x|^2 + c) * (|y|^2 + c))

Search is exact and never gathers songs on the driver. A song is first compared with the songs that
share both its artist and its genre, then with those that share one of them, then with all. Before
each step, an upper bound on the cosine of the pairs still to come closes the search for most songs:
those whose best neighbour so far is above it. Songs are compared in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundframe.functions.parsing import fold_case
from soundframe.functions.vectors import cosine
from soundframe.operators.blocks import Columns, compare_in_blocks
from soundframe.operators.features import (
    minmax_bounds,
    one_hot_codes,
    scaled_columns,
    similarity_corpus,
)
from soundframe.session import work_root
from soundframe.sources.catalogue import NUMERIC_FEATURES

# Cosines are compared after rounding to this many decimals.
COSINE_DECIMALS = 9
# Songs of a frequent artist or genre in one block. A song travels once to each block, so larger
# blocks move fewer rows.
SONG_BLOCK = 16_384
# Cosines held at once; few enough to stay in a processor's cache.
SCORES = 262_144


def corpus_vectors(catalogue: DataFrame) -> tuple[DataFrame, float]:
    """The deduplicated corpus as ``(row_id, title, artist, x, a, g)`` with scaled feature
    array ``x`` and artist / genre codes ``a`` / ``g`` (-1 for a single-level block, which
    contributes nothing), plus ``c``, the number of blocks with more than one level."""
    # The corpus is read by several passes (bounds, codes, queries, scoring): deduplicate the
    # catalogue once and keep the result in the shared checkpoint folder.
    work_root(catalogue.sparkSession)
    corpus = similarity_corpus(catalogue).checkpoint(eager=True)
    scaled = corpus.select(
        "row_id", "title", "artist", "genre", *scaled_columns(minmax_bounds(corpus, NUMERIC_FEATURES))
    )
    coded, levels = one_hot_codes(scaled)
    c = float(sum(1 for n in levels.values() if n > 1))

    def code(col: str):
        return F.col(f"{col}_index") if levels[col] > 1 else F.lit(-1)

    vectors = coded.select(
        "row_id",
        "title",
        "artist",
        F.array(*[F.col(f) for f in NUMERIC_FEATURES]).alias("x"),
        code("artist").cast("int").alias("a"),
        code("genre").cast("int").alias("g"),
    )
    return vectors, c


def best_cosines(c: float, shared: int):
    """The comparison of two blocks: the best positive cosine of each asking song, ties to the lowest id.

    ``shared`` is the number of labels under which songs meet. Where all songs of both blocks share that
    many, further labels are not looked at: songs that share more have met before.
    """

    def unit(songs: Columns) -> np.ndarray:
        """Features over the length of the whole vector, then the weight of a shared label."""
        length = np.sqrt(songs["length"] ** 2 + c)[:, None]
        return np.column_stack([songs["x"], np.ones(len(length))]) / np.where(length > 0, length, np.inf)

    def compare(asking: Columns, held: Columns) -> pa.RecordBatch:
        ours, theirs = unit(asking), unit(held)
        common = [k for k in ("a", "g") if held[k][0] >= 0 and (held[k] == held[k][0]).all() and (asking[k] == held[k][0]).all()]
        alike = len(common) >= shared
        if alike:
            ours[:, -1] *= len(common)
        nearest, best = np.empty(len(ours), np.int64), np.empty(len(ours))
        among_held = np.isin(asking["id"], held["id"])
        step = max(1, SCORES // len(theirs))
        for start in range(0, len(ours), step):
            part = slice(start, start + step)
            if alike:
                cos = ours[part] @ theirs.T
            else:
                labels = sum((asking[k][part, None] == held[k]) & (held[k] >= 0) for k in ("a", "g")).astype(float)
                cos = ours[part, :-1] @ theirs[:, :-1].T + labels * ours[part, -1:] * theirs[:, -1]
            own = np.flatnonzero(among_held[part])
            if len(own):
                cos[own] = np.where(asking["id"][part][own, None] == held["id"], -np.inf, cos[own])
            top = cos.max(axis=1)
            best[part] = np.round(top, COSINE_DECIMALS)
            # Only cosines this close to the best can round to the same value.
            near = np.flatnonzero(cos >= (top - 2 * 10.0**-COSINE_DECIMALS)[:, None])
            row, column = np.divmod(near, len(theirs))
            tied = np.round(cos[row, column], COSINE_DECIMALS) == best[part][row]
            lowest = np.full(len(top), np.iinfo(np.int64).max)
            np.minimum.at(lowest, row[tied], held["id"][column[tied]])
            nearest[part] = lowest
        hit = best > 0
        return pa.RecordBatch.from_arrays([pa.array(v[hit]) for v in (asking["id"], nearest, best)], ["id", "neighbour", "cosine"])

    return compare


def cosine_bound(shared: int, c: float, shortest: float, longest: float) -> Column:
    """The highest cosine that a song of features' ``length`` can reach with one that shares ``shared`` labels.

    For a partner of length t it is at most ``(length * t + shared) / sqrt((length^2 + c) * (t^2 + c))``,
    which rises up to ``t = length * c / shared`` and falls from there.
    """
    top = F.col("length") * c / shared if shared else F.lit(longest)
    t = F.greatest(F.lit(shortest), F.least(F.lit(longest), top))
    den = F.sqrt((F.col("length") * F.col("length") + c) * (t * t + c))
    return F.when(den > 0, (F.col("length") * t + shared) / den).otherwise(0.0)


def nearest_neighbours(corpus: DataFrame, c: float, asked: DataFrame, block_rows: int = SONG_BLOCK) -> DataFrame:
    """For each ``row_id`` of ``asked`` (rows of ``corpus``), the other corpus row with the highest positive
    cosine: ``(row_id, neighbour_row_id, cosine)``. Songs without a positive cosine are absent."""
    columns = ["id", "x", "length", "a", "g"]
    length = F.sqrt(F.aggregate("x", F.lit(0.0), lambda total, v: total + v * v)).alias("length")
    shape = lambda rows: rows.select(F.col("row_id").alias("id"), "x", length, "a", "g")
    held, waiting = shape(corpus).checkpoint(), shape(asked)
    shortest, longest = held.agg(F.min("length"), F.max("length")).first()
    labels = {0: [], 1: [["a"], ["g"]], 2: [["a", "g"]]}
    found = None
    for shared in range(int(c), -1, -1):
        if found is not None:
            reach = cosine_bound(shared, c, shortest, longest) + 2 * 10.0**-COSINE_DECIMALS
            waiting = waiting.join(found.groupBy("id").agg(F.max("cosine").alias("best")), "id", "left")
            waiting = waiting.where(F.col("best").isNull() | (reach >= F.col("best"))).select(columns).checkpoint()
            if waiting.isEmpty():
                break
        # Songs meet under a key for each set of labels that they may share; a label with a single
        # level has no code and counts for none.
        keys = [F.when(F.col(names[0]) >= 0, F.xxhash64(F.lit("".join(names)), *names)) for names in labels[shared]]
        keyed = lambda rows: rows.select(F.explode(F.array_compact(F.array(*keys)) if keys else F.array(F.lit(0).cast("long"))).alias("key"), *columns)
        step = compare_in_blocks(keyed(waiting), keyed(held), best_cosines(c, shared), "id long, neighbour long, cosine double", block_rows).checkpoint()
        found = step if found is None else found.unionByName(step)
    best = found.groupBy("id").agg(F.max(F.struct("cosine", (-F.col("neighbour")).alias("neg_id"))).alias("b"))
    return best.select(F.col("id").alias("row_id"), (-F.col("b.neg_id")).alias("neighbour_row_id"), "b.cosine")


def nearest_song_lookup(catalogue: DataFrame, lookups: DataFrame) -> DataFrame:
    """Each lookup resolved to its corpus row (lower-cased title, exact artist, lowest row_id)
    and answered with the most similar other corpus song."""
    corpus, c = corpus_vectors(catalogue)
    keyed = lookups.where(F.col("title").isNotNull() & F.col("artist").isNotNull()).select(
        "lookup_id", fold_case("title").alias("kt"), F.col("artist").alias("ka")
    )
    first = (
        corpus.select(fold_case("title").alias("kt"), F.col("artist").alias("ka"), "row_id")
        .groupBy("kt", "ka")
        .agg(F.min("row_id").alias("query_row_id"))
    )
    resolved = keyed.join(first, ["kt", "ka"])
    # Requests often name the same song: search once per distinct query song.
    asked = corpus.join(resolved.select(F.col("query_row_id").alias("row_id")).distinct(), "row_id", "left_semi")
    found = nearest_neighbours(corpus, c, asked).withColumnRenamed("row_id", "query_row_id")
    named = corpus.select(F.col("row_id").alias("neighbour_row_id"), "title", "artist")
    return (
        resolved.select("lookup_id", "query_row_id")
        .join(found, "query_row_id")
        .join(named, "neighbour_row_id")
        .select("lookup_id", "query_row_id", "neighbour_row_id", "title", "artist", "cosine")
    )


def all_songs_nearest_neighbour(catalogue: DataFrame) -> DataFrame:
    """The most similar other song for every corpus song (queries = the whole corpus)."""
    corpus, c = corpus_vectors(catalogue)
    return nearest_neighbours(corpus, c, corpus)


def pair_cosine(vectors: DataFrame, pairs: DataFrame) -> DataFrame:
    """Cosine of chosen pairs ``(pair, row_a, row_b, key_a, key_b)`` of ``vectors`` keyed
    ``(key, features)``; NULL when either vector is all zeros."""
    va = vectors.select(F.col("key").alias("key_a"), F.col("features").alias("fa"))
    vb = vectors.select(F.col("key").alias("key_b"), F.col("features").alias("fb"))
    return pairs.join(va, "key_a").join(vb, "key_b").select(
        "pair", "row_a", "row_b", cosine("fa", "fb").alias("cosine")
    )
