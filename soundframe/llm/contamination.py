"""Search for benchmark passages in a corpus that tolerates substituted words.

Spaced seeds hash five words at fixed offsets and ignore the words between them. The three seeds
below meet every run of 15 words in which at most three differ, and every shorter one of at least
8 words with one difference in five. The hashes of the benchmark's seeds are marked in a bitmap of
fixed size, which each task holds. Only corpus positions that hit it travel; they join the benchmark
on the full hash, and the words around each hit are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundframe.llm.text import WordHashes, letters_and_digits, mixed, sequence_hashes, small_batches, utf8
from soundframe.sources.paths import table_path

SEEDS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 4, 6, 7))
WINDOW = 15  # words compared at once; shorter items are compared whole
MIN_WORDS = 8  # shorter items can't be told from ordinary text and match nothing
MIN_SHARE = 0.8  # of the compared words that must agree
BITMAP_BITS = 27
AROUND = WINDOW + 8  # words kept on either side of a hit's first word: all windows that hold the seed


def seed_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all seeds of a text."""
    keys = [mixed(sequence_hashes(words, seed) + np.uint64(n)) for n, seed in enumerate(SEEDS)]
    return np.concatenate([np.arange(len(k)) for k in keys]), np.concatenate(keys)


def bitmap_slots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys >> np.uint64(64 - BITMAP_BITS), (keys >> np.uint64(8)) & np.uint64((1 << BITMAP_BITS) - 1)


def seed_rows(docs: DataFrame, key: str, bitmap: np.ndarray | None = None) -> DataFrame:
    """``(key, at, seed, near)``: each seed of a text with the words around it, 0 beyond the ends.

    With a ``bitmap``, only the seeds that may be marked in it.
    """
    shared = None if bitmap is None else docs.sparkSession.sparkContext.broadcast(bitmap)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes(letters_and_digits)
        reach = np.arange(-AROUND, AROUND)
        for batch in small_batches(batches, 64):
            out_ids, out_at, out_keys, out_near = [], [], [], []
            for i, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                words = hashes.of(text)
                words = words[words != 0]
                at, keys = seed_keys(words)
                if shared is not None:
                    marks = shared.value
                    first, second = bitmap_slots(keys)
                    hit = np.flatnonzero(marks[first >> np.uint64(3)] >> (first & np.uint64(7)).astype(np.uint8) & 1)
                    second = second[hit]
                    hit = hit[marks[second >> np.uint64(3)] >> (second & np.uint64(7)).astype(np.uint8) & 1 == 1]
                    at, keys = at[hit], keys[hit]
                if len(at):
                    padded = np.pad(words.astype(np.uint32).view(np.int32), AROUND)
                    out_ids += [i] * len(at)
                    out_at.append(at)
                    out_keys.append(keys.view(np.int64))
                    out_near.append(padded[at[:, None] + AROUND + reach])
            if out_ids:
                near = np.concatenate(out_near)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(out_ids, pa.int64()),
                        pa.array(np.concatenate(out_at).astype(np.int64)),
                        pa.array(np.concatenate(out_keys)),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(len(near) + 1, dtype=np.int32) * near.shape[1]), pa.array(near.ravel())
                        ),
                    ],
                    [key, "at", "seed", "near"],
                )

    return docs.mapInArrow(rows, f"{key} long, at long, seed long, near array<int>")


def marked(seeds: DataFrame) -> np.ndarray:
    """The bitmap of all seeds, put together from 64-bit words: 16 MB however many seeds there are."""
    last = (1 << BITMAP_BITS) - 1
    slots = F.array(
        F.shiftrightunsigned("seed", 64 - BITMAP_BITS), F.shiftrightunsigned("seed", 8).bitwiseAND(F.lit(last))
    )
    words = (
        seeds.select(F.explode(slots).alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
        .toPandas()
    )
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return bitmap.view(np.uint8)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, share)`` for each document that holds a passage of a benchmark item.

    A passage is held when at least ``MIN_SHARE`` of ``WINDOW`` successive words agree, in order and
    without regard to case and punctuation; ``share`` is the highest agreement found. Rows without
    id or text match nothing, and repeated rows give one result.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    test = seed_rows(items, "item_id").select("item_id", "seed", F.col("near").alias("item_near")).distinct()
    hits = seed_rows(docs.where("doc_id is not null").select("doc_id", "text"), "doc_id", marked(test))

    @F.pandas_udf("double")
    def best_share(near, item_near):
        import pandas as pd

        if not len(near):
            return pd.Series([], dtype=float)
        a, b = np.stack(near.to_numpy()), np.stack(item_near.to_numpy())
        inside = np.cumsum(np.pad(b != 0, ((0, 0), (1, 0))), axis=1)
        same = np.cumsum(np.pad((a == b) & (b != 0), ((0, 0), (1, 0))), axis=1)
        full = inside[:, WINDOW:] - inside[:, :-WINDOW]
        agree = same[:, WINDOW:] - same[:, :-WINDOW]
        n = np.minimum(inside[:, -1], WINDOW)  # of an item shorter than a window all words
        share = np.where(full == n[:, None], agree / np.maximum(n, 1)[:, None], 0).max(axis=1)
        return pd.Series(np.where(n >= MIN_WORDS, share, 0.0))

    return (
        hits.join(test, "seed")
        .withColumn("share", best_share("near", "item_near"))
        .where(F.col("share") >= MIN_SHARE)
        .groupBy("doc_id", "item_id")
        .agg(F.max("share").alias("share"))
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items they hold."""
    docs, benchmark = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "benchmark"))
    return benchmark_matches(docs, benchmark)
