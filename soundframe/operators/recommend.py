"""The chart recommender: chart positions act as users, tracks as items, and the number of
appearances of a (position, track) pair as an explicit rating.

Label coding is a distributed dictionary (frequency per label, then a range-partitioned
ranking) joined back to the pairs, so no label list is gathered on the driver. The split is
keyed by the pair. Factors come from MLlib's ALS. For the top k, users stream past blocks of
item factors, and only k candidates per user and block go on to a per-user group limit, so
neither factor table has to fit in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundframe.functions.sampling import keyed_fraction
from soundframe.functions.vectors import dot
from soundframe.operators.blocks import ASKING_ROWS, BLOCK_ROWS, Columns, columns_of, compare_in_blocks
from soundframe.operators.charts import interaction_counts
from soundframe.operators.ranking import dense_codes
from soundframe.session import broadcast_if_small, work_root

USER, ITEM = "position", "track"
# Items that every user meets. Nearly all users find their best among the few hundred longest.
FIRST_ROWS = 1024


def label_codes(pairs: DataFrame, column: str, num_partitions: int | None = None) -> DataFrame:
    """Codes for one label column: 0 for the value found in the most pairs (not weighted by
    count), ties by the value's text. Returns ``(<column>, value, label_index)``."""
    freq = pairs.groupBy(column).agg(F.count(F.lit(1)).alias("_freq"))
    coded = dense_codes(
        freq,
        [F.col("_freq").desc(), F.col(column).cast("string").asc()],
        "label_index",
        num_partitions,
    )
    return coded.select(column, F.col(column).cast("string").alias("value"), "label_index")


def chart_label_index(pairs: DataFrame) -> DataFrame:
    """Dictionary of both label columns: ``(column, value, label_index)``."""
    parts = [
        label_codes(pairs, c).select(F.lit(c).alias("column"), "value", "label_index")
        for c in (USER, ITEM)
    ]
    return parts[0].unionByName(parts[1])


def code_pairs(pairs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rating table ``(position_index, track_index, count)`` plus the two dictionaries."""
    users = label_codes(pairs, USER).select(USER, F.col("label_index").alias(f"{USER}_index"))
    items = label_codes(pairs, ITEM).select(ITEM, F.col("label_index").alias(f"{ITEM}_index"))
    ratings = pairs.join(broadcast_if_small(users), USER).join(broadcast_if_small(items), ITEM)
    return ratings, users, items


def chart_ratings(charts: DataFrame) -> DataFrame:
    ratings, _, _ = code_pairs(interaction_counts(charts))
    return ratings.select(f"{USER}_index", f"{ITEM}_index", "count")


def split_pairs(pairs: DataFrame, train_share: float = 0.5, seed: str = "split") -> DataFrame:
    """Adds ``part``: 'train' when md5(``"split:<position>:<track>"``) falls below the share,
    else 'test'. Depends on the pair alone, never on partitioning."""
    frac = keyed_fraction(seed, USER, ITEM)
    return pairs.withColumn("part", F.when(frac < train_share, "train").otherwise("test"))


def fit_als(
    train: DataFrame,
    rank: int = 10,
    max_iter: int = 5,
    reg: float = 0.01,
    seed: int = 0,
    user: str = f"{USER}_index",
    item: str = f"{ITEM}_index",
) -> ALSModel:
    """Explicit-rating ALS on ``count`` per ``user`` and ``item`` code; factors may be negative.

    Users and items are each split into as many blocks as the cluster has task slots (at least
    10), so each iteration's solves spread over the cluster.
    """
    blocks = max(10, train.sparkSession.sparkContext.defaultParallelism)
    als = ALS(
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        implicitPrefs=False,
        nonnegative=False,
        userCol=user,
        itemCol=item,
        ratingCol="count",
        coldStartStrategy="nan",
        seed=seed,
    )
    return als.fit(train)


def factor_table(model: ALSModel) -> DataFrame:
    """Both factor tables as ``(side, id, factors)``."""
    return (
        model.userFactors.select(F.lit(USER).alias("side"), "id", F.col("features").alias("factors"))
        .unionByName(
            model.itemFactors.select(F.lit(ITEM).alias("side"), "id", F.col("features").alias("factors"))
        )
    )


def predict_pairs(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Adds ``prediction``: the dot product of the pair's user and item factors, NULL when
    either side has no factors (never seen in training)."""
    uf = model.userFactors.select(F.col("id").alias(f"{USER}_index"), F.col("features").alias("_uf"))
    itf = model.itemFactors.select(F.col("id").alias(f"{ITEM}_index"), F.col("features").alias("_if"))
    joined = pairs.join(broadcast_if_small(uf), f"{USER}_index", "left").join(
        broadcast_if_small(itf), f"{ITEM}_index", "left"
    )
    both = F.col("_uf").isNotNull() & F.col("_if").isNotNull()
    prediction = F.when(both, dot("_uf", "_if")).cast("float").alias("prediction")
    keep = [c for c in pairs.columns]
    return joined.select(*keep, prediction)


def heldout_rmse(predictions: DataFrame) -> DataFrame:
    """RMSE over pairs with a prediction, with counts of scored and cold-start pairs."""
    err = F.col("prediction").cast("double") - F.col("count").cast("double")
    return predictions.agg(
        F.sqrt(F.avg(F.when(F.col("prediction").isNotNull(), err * err))).alias("rmse"),
        F.count("prediction").alias("scored_pairs"),
        F.count(F.when(F.col("prediction").isNull(), 1)).alias("cold_pairs"),
    )


def best_items(k: int):
    """The comparison of a block of users with one of items: each user's ``k`` best items among them."""

    def compare(users: Columns, items: Columns) -> pa.RecordBatch:
        scores = np.zeros((len(users["id"]), len(items["id"])))
        # Summed up factor by factor, so that equal factors score the same in every block. Scores
        # are reported as float, so ties are decided on the float values.
        for u, v in zip(users["features"].T.astype(float), items["features"].T.astype(float), strict=True):
            scores += u[:, None] * v
        scores = scores.astype(np.float32)
        seen, owner = np.concatenate(users["seen"]), np.repeat(np.arange(len(scores)), list(map(len, users["seen"])))
        by_id = np.argsort(items["id"])
        place = by_id[np.searchsorted(items["id"], seen, sorter=by_id).clip(max=len(by_id) - 1)]
        here = items["id"][place] == seen
        scores[owner[here], place[here]] = -np.inf
        if "level" in items:
            scores[users["level"][:, None] != items["level"]] = -np.inf
        keep = min(k, scores.shape[1])
        least = np.partition(scores, -keep, axis=1)[:, -keep, None]
        user, item = np.nonzero((scores >= least) & (scores > -np.inf))
        score, item = scores[user, item], items["id"][item]
        order = np.lexsort((item, -score, user))
        user = user[order]
        order = order[np.arange(len(user)) - np.searchsorted(user, user) < keep]
        user = np.repeat(users["id"], np.bincount(user, minlength=len(users["id"])).clip(max=keep))
        columns = [user.astype(np.int32), item[order].astype(np.int32), score[order]]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["user", "item", "score"])

    return compare


def best_of_few(items: Columns, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's loop over users: each one's ``k`` best among a block of ``items`` that every task holds."""
    compare = best_items(k)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ASKING_ROWS):
                yield compare(columns_of(batch.slice(start, ASKING_ROWS)), items)

    return stream


def top_k_items(model: ALSModel, k: int = 10, seen: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For every user with factors, the ``k`` items of highest factor dot product, ties to the
    lower item id: ``(user, rank, item, score)``.

    Items already rated are included, unless ``seen`` gives pairs ``(user, item)`` to leave out.

    A dot product is at most the product of both lengths. So users first meet the block of items with the
    longest factors. The others are grouped in levels of similar length, and a user only goes on to levels
    that are long enough to reach the ``k``-th score found so far.
    """
    nothing = F.array().cast("array<int>")
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    columns = [F.col("id").cast("long").alias("id"), "features"]
    users = model.userFactors.select(*columns)
    if seen is None:
        users = users.withColumn("seen", nothing)
    else:
        lists = seen.groupBy(F.col("user").cast("long").alias("id")).agg(F.collect_set("item").alias("seen"))
        users = users.join(lists, "id", "left").withColumn("seen", F.coalesce("seen", nothing))
    work_root(users.sparkSession)
    users = users.checkpoint()
    items = model.itemFactors.select(*columns, nothing.alias("seen"), length.alias("length"))
    longest = items.orderBy(F.desc("length"), "id").limit(max(k, min(block_rows, FIRST_ROWS))).drop("length").checkpoint()
    schema = "user int, item int, score float"
    held = columns_of(longest.toArrow().combine_chunks().to_batches()[0])
    first = users.mapInArrow(best_of_few(held, k), schema).checkpoint()

    # Eight levels for each doubling of the length; items without any length share the lowest one.
    level = F.when(F.col("length") > 0, F.floor(F.log2("length") * 8)).otherwise(F.lit(-10_000)).cast("long")
    others = items.join(F.broadcast(longest.select("id")), "id", "left_anti").withColumn("level", level)
    levels = others.groupBy("level").agg(F.max("length").alias("longest"))
    reached = first.groupBy(F.col("user").cast("long").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    # The margin is wider than the rounding of scores.
    enough = F.col("least").isNull() | (F.col("longest") * length * (1 + 1e-6) >= F.col("least"))
    asking = users.join(reached, "id", "left").join(F.broadcast(levels), enough)
    columns = [F.col("level").alias("key"), "id", "features", "seen", "level"]
    asking = asking.select(*columns).checkpoint()
    # Levels that no user asks for, which is most of them, need not travel.
    others = others.join(F.broadcast(asking.select("level").distinct()), "level", "left_semi")
    more = compare_in_blocks(asking, others.select(*columns), best_items(k), schema, block_rows)
    w = Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("item").asc())
    found = first.unionByName(more).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return found.select("user", F.col("rank").cast("int"), "item", "score")


class ChartRecommender:
    """The recommender job's stages, computed once and shared by the reports built on it."""

    def __init__(self, charts: DataFrame, rank: int = 10, max_iter: int = 5, reg: float = 0.01, seed: int = 0):
        pairs = interaction_counts(charts)
        ratings, self.users, self.items = code_pairs(pairs)
        # Read by the fit, the held-out scoring and the reports: computed once and written
        # to the shared checkpoint folder, so nothing stays cached after the job and a lost
        # executor costs no recomputation of the feed.
        work_root(charts.sparkSession)
        self.rated = split_pairs(ratings).checkpoint(eager=True)
        self.train = self.rated.where(F.col("part") == "train").select(
            f"{USER}_index", f"{ITEM}_index", "count"
        )
        self.test = self.rated.where(F.col("part") == "test").select(
            f"{USER}_index", f"{ITEM}_index", "count"
        )
        self._params = dict(rank=rank, max_iter=max_iter, reg=reg, seed=seed)
        self._model: ALSModel | None = None

    @property
    def model(self) -> ALSModel:
        if self._model is None:
            self._model = fit_als(self.train, **self._params)
        return self._model

    def factors(self) -> DataFrame:
        return factor_table(self.model)

    def heldout_predictions(self) -> DataFrame:
        return predict_pairs(self.model, self.test)

    def heldout_rmse(self) -> DataFrame:
        return heldout_rmse(self.heldout_predictions())

    def rank_sweep(self, ranks: tuple[int, ...]) -> DataFrame:
        """Held-out RMSE per rank, every model fitted and scored on the same pairs."""
        errors = [
            heldout_rmse(predict_pairs(fit_als(self.train, **(self._params | {"rank": rank})), self.test)).select(
                F.lit(rank).alias("rank"), "*"
            )
            for rank in ranks
        ]
        return reduce(DataFrame.unionByName, errors)

    def top_tracks(self, k: int = 10) -> DataFrame:
        """Decoded top ``k`` tracks per position: ``(position, rank, track, score)``."""
        top = top_k_items(self.model, k)
        users = self.users.select(F.col(f"{USER}_index").alias("user"), USER)
        items = self.items.select(F.col(f"{ITEM}_index").alias("item"), ITEM)
        return (
            top.join(broadcast_if_small(users), "user")
            .join(broadcast_if_small(items), "item")
            .select(USER, "rank", ITEM, "score")
        )
