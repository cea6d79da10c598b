"""Text quality from compression: the dictionary that shortens a text more names its class.

Two zstandard dictionaries are built, one from texts labelled good and one from texts labelled
bad. A text is compressed whole with each of them. The normalised difference of the two sizes,
together with how far the text shrinks at all, goes through a logistic curve fitted on labelled
texts that neither dictionary has seen; the result is the probability of the good label.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundframe.sources.paths import table_path

SAMPLE_TEXTS = 3000  # labelled texts of each class: one third for the dictionary, the rest for calibration
SAMPLE_CHARS = 50_000  # longer texts are scored like all others but not learned from
DICTIONARY_BYTES = 256 << 10
LEVEL = 3
KEEP_SCORE = 0.7


def compressors(dictionaries: tuple[bytes, bytes]) -> list[zstandard.ZstdCompressor]:
    out = []
    for raw in dictionaries:
        data = zstandard.ZstdCompressionDict(raw)
        data.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(dict_data=data, level=LEVEL, write_content_size=False, write_dict_id=False))
    return out


def size_features(texts: Iterator[str | None], packers: list[zstandard.ZstdCompressor]) -> np.ndarray:
    rows = []
    for text in texts:
        data = (text or "").encode("utf-8")
        rows.append((len(data) + 16.0, *(len(p.compress(data)) for p in packers)))
    n, good, bad = np.array(rows, float).reshape(-1, 3).T
    base = np.stack([(bad - good) / (bad + good), np.log(good / n), np.log(n)], axis=1)
    pairs = [base[:, i] * base[:, j] for i in range(3) for j in range(i, 3)]
    return np.column_stack([base, *pairs])


@dataclass(frozen=True)
class QualityModel:
    """Scores texts from 0 (bad) to 1 (good). Without dictionaries every text gets ``prior``."""

    dictionaries: tuple[bytes, bytes] | None
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.centre) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + z @ self.weights[1:], -30, 30)))

    def score(self, text: Column) -> Column:
        if self.dictionaries is None:
            return F.lit(self.prior)
        model = self

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            packers = compressors(model.dictionaries)
            for texts in batches:
                yield pd.Series(model.probabilities(size_features(texts, packers)) if len(texts) else [], dtype=float)

        return score(F.coalesce(text, F.lit("")))


def fit_logistic(features: np.ndarray, labels: np.ndarray, sample_weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights (intercept first) by Newton steps, halved until the penalised loss falls."""
    x = np.column_stack([np.ones(len(features)), features])
    penalty = np.r_[0.0, np.full(features.shape[1], ridge)]

    def loss(w: np.ndarray) -> float:
        return float(sample_weight @ np.logaddexp(0, -(2 * labels - 1) * (x @ w)) + penalty @ w**2 / 2)

    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (sample_weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-6)
        step = np.linalg.solve(curve, x.T @ (sample_weight * (labels - p)) - penalty * w)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w = w + step
        if np.abs(step).max() < 1e-7:
            break
    return w


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from at most ``SAMPLE_TEXTS`` texts of each class, chosen by a hash of their ``doc_id``.

    Held-out documents, labels other than 0 and 1, and rows without text are left out. With fewer than
    ten texts of a class there is nothing to compare: every text then scores the share of good labels,
    or 1 where there are no labels at all. Ids are chosen first, so only the chosen texts travel.
    """
    sized = docs.where(~held_out() & F.length("text").between(1, SAMPLE_CHARS)).select("doc_id")
    usable = sized.join(single_labels(labels), "doc_id").where(F.col("quality").isin(0, 1))
    counts = {r["quality"]: r["count"] for r in usable.groupBy("quality").count().collect()}
    good_n, bad_n = counts.get(1, 0), counts.get(0, 0)
    prior = good_n / (good_n + bad_n) if counts else 1.0
    if min(good_n, bad_n) < 10:
        return QualityModel(None, np.zeros(0), np.ones(0), np.zeros(1), prior)
    order = F.xxhash64("doc_id", F.lit(11))
    good, bad = (
        chosen_texts(docs, usable.where(F.col("quality") == c).select("doc_id").orderBy(order).limit(SAMPLE_TEXTS))
        for c in (1, 0)
    )
    dictionaries = tuple(dictionary(texts[: max(1, len(texts) // 3)]) for texts in (good, bad))
    good, bad = good[len(good) // 3 :], bad[len(bad) // 3 :]
    features = size_features(iter(good + bad), compressors(dictionaries))
    labels = np.r_[np.ones(len(good)), np.zeros(len(bad))]
    centre, scale = features.mean(0), features.std(0) + 1e-9
    # The sample is balanced by class; weights bring back the shares found in all labels.
    weight = np.where(labels == 1, prior / len(good), (1 - prior) / len(bad)) * len(labels)
    weights = fit_logistic(np.clip((features - centre) / scale, -8, 8), labels, weight)
    return QualityModel(dictionaries, centre, scale, weights, prior)


def chosen_texts(docs: DataFrame, ids: DataFrame) -> list[str]:
    """One text for each of at most ``SAMPLE_TEXTS`` ids, in the order of a hash."""
    found = docs.where(F.length("text").between(1, SAMPLE_CHARS)).join(F.broadcast(ids.distinct()), "doc_id")
    rows = found.select("doc_id", "text").dropDuplicates(["doc_id"]).collect()
    return [r["text"] for r in sorted(rows, key=lambda r: zlib.crc32(str(r["doc_id"]).encode()))]


def dictionary(texts: list[str]) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train on."""
    samples = [t.encode("utf-8") for t in texts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-DICTIONARY_BYTES:]


def single_labels(labels: DataFrame, label: str = "quality") -> DataFrame:
    """One row per document; documents whose labels contradict each other are left out."""
    one = labels.groupBy("doc_id").agg(F.min(label).alias(label), F.max(label).alias("_most"))
    return one.where(F.col(label) == F.col("_most")).drop("_most")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that is never learned from; a missing id is not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones.

    A missing text scores like an empty one. Repeated rows are each scored.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = fit_quality_model(docs, labels)
    return docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_SCORE).cast("int")
    )
