"""What listeners may like: recommendations from the listening history, and how well they do.

A pair is a listener and a track with at least one play; its rating is the number of plays.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundframe.functions.sampling import keyed_fraction
from soundframe.operators.ranking import dense_codes
from soundframe.operators.recommend import fit_als, top_k_items
from soundframe.session import broadcast_if_small, fresh_path
from soundframe.sources import write_table

LISTENER, TRACK = "listener_id", "uri"


def play_counts(listens: DataFrame) -> DataFrame:
    """``(listener_id, uri, count)`` over plays with both present."""
    return listens.where(F.col(LISTENER).isNotNull() & F.col(TRACK).isNotNull()).groupBy(LISTENER, TRACK).count()


def coded_pairs(pairs: DataFrame) -> DataFrame:
    """Adds ``user`` and ``item`` codes in the order of listener and track, so ties between codes are ties
    between names."""
    for name, code in ((LISTENER, "user"), (TRACK, "item")):
        codes = dense_codes(pairs.select(name).distinct(), [F.col(name).asc()], code)
        pairs = pairs.join(broadcast_if_small(codes), name)
    return pairs


def fit_pairs(coded: DataFrame, rank: int = 10, seed: int = 0) -> ALSModel:
    return fit_als(coded.select("user", "item", "count"), rank=rank, seed=seed, user="user", item="item")


def track_names(tracks: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``(uri, title, artist)`` of each track's catalogue row with the lowest ``row_id``."""
    named = tracks.where(F.col(TRACK).isNotNull()).join(catalogue.select("row_id", "title", "artist"), "row_id")
    first = named.groupBy(TRACK).agg(F.min(F.struct("row_id", "title", "artist")).alias("first"))
    return first.select(TRACK, "first.title", "first.artist")


def listener_recommendations(listens: DataFrame, tracks: DataFrame, catalogue: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tracks with the highest score for every listener, tracks already heard included.

    ``plays`` is the number of times the listener played the track, 0 for a new one. Ties go to the lower
    ``uri``. Names are null for tracks outside the catalogue. A history without pairs gives no rows.
    """
    # Written once, as the fit and the report both read it.
    pairs = coded_pairs(play_counts(listens)).checkpoint()
    if pairs.isEmpty():
        schema = f"{LISTENER} long, rank int, {TRACK} string, title string, artist string, plays long, score float"
        return listens.sparkSession.createDataFrame([], schema)
    top = top_k_items(fit_pairs(pairs), k)
    listeners, items = pairs.select("user", LISTENER).distinct(), pairs.select("item", TRACK).distinct()
    return (
        top.join(broadcast_if_small(listeners), "user")
        .join(broadcast_if_small(items), "item")
        .join(pairs.select("user", "item", "count"), ["user", "item"], "left")
        .join(track_names(tracks, catalogue), TRACK, "left")
        .select(LISTENER, "rank", TRACK, "title", "artist", F.coalesce("count", F.lit(0).cast("long")).alias("plays"), "score")
    )


def popular_items(train: DataFrame, listeners: DataFrame, k: int) -> DataFrame:
    """``(user, item)``: for each listener, the ``k`` items in most train pairs that are not their own.

    A listener with m own items finds k others among the first k + m, so only places in the order are
    compared, never lists of all items.
    """
    order = train.groupBy("item").count()
    order = dense_codes(order, [F.col("count").desc(), F.col("item").asc()], "place").select("item", "place")
    own = train.join(listeners, "user", "left_semi").join(broadcast_if_small(order), "item")
    by_place = Window.partitionBy("user").orderBy("place")
    # Before the n-th own place there are `place - n` free ones; free places 0 to k - 1 are wanted.
    gaps = own.select("user", "place", (F.row_number().over(by_place) - 1).alias("n")).where(F.col("place") - F.col("n") < k)
    taken = gaps.groupBy("user").agg(F.collect_list("place").alias("taken"))
    places = F.coalesce("taken", F.array().cast("array<int>"))
    free = F.slice(F.array_except(F.sequence(F.lit(0), F.size(places) + k - 1), places), 1, k)
    wanted = listeners.join(taken, "user", "left").select("user", F.explode(free).alias("place"))
    return wanted.join(broadcast_if_small(order), "place").select("user", "item")


def recommendation_hit_rate(listens: DataFrame, k: int = 10, train_share: float = 0.5) -> DataFrame:
    """How many held-out pairs ``k`` recommendations per listener find: by the factor model, and by
    recommending everyone the most popular tracks. One row.

    Pairs are dealt to train and test by a hash. Listeners with pairs in both are tested, on tracks outside
    their own train pairs. Recall is null without any test pair.
    """
    dealt = coded_pairs(play_counts(listens)).withColumn("in_train", keyed_fraction("split", LISTENER, TRACK) < train_share)
    # Every step below reads the pairs, so they are dealt once and written without names, column by column.
    pairs = write_table(dealt.select("user", "item", "count", "in_train"), fresh_path(listens.sparkSession, "dealt-pairs"))
    train, test = pairs.where("in_train"), pairs.where("not in_train")
    listeners = train.select("user").distinct().join(test.select("user").distinct(), "user").checkpoint()
    test = test.join(listeners, "user", "left_semi").select("user", "item")
    found = test.withColumns({"popular": F.lit(0), "model": F.lit(0)})
    if not listeners.isEmpty():
        seen = train.select("user", "item")
        model = top_k_items(fit_pairs(train), k, seen).select("user", "item", F.lit(1).alias("model"))
        popular = popular_items(seen, listeners, k).withColumn("popular", F.lit(1))
        found = test.join(popular, ["user", "item"], "left").join(model, ["user", "item"], "left")
    hits = found.agg(
        F.count(F.lit(1)).alias("test_pairs"),
        *(F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(f"{name}_hits") for name in ("popular", "model")),
    )
    recall = lambda name: F.try_divide(F.col(f"{name}_hits").cast("double"), "test_pairs").alias(f"{name}_recall")
    return listeners.agg(F.count(F.lit(1)).alias("listeners")).join(F.broadcast(hits)).select(
        "listeners", "test_pairs", "popular_hits", recall("popular"), "model_hits", recall("model")
    )
