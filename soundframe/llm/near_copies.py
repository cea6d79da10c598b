"""Documents whose sets of word n-grams overlap, found by an exact similarity join.

N-grams have one order for all documents: those that a sample of documents shows to be common come
last. Two linked sets must then have one of their first n-grams in common, as too few are left behind
these for the wanted overlap. A tile is the set of documents of two neighbouring size bands that share
such an n-gram. The number of tiles of a document stays in proportion to its set; no linked pair is
missed, and documents that merely share a passage rarely meet.

Inside a tile the smallest document is compared first, so a large group of near copies is joined by
one comparison each. Only members left unconnected are then compared with one another. Before any
text is fetched, hashed bitmaps (1024 bits, and longer ones for long texts) bound the overlap of a pair
from above; the rest is decided by intersecting the sorted n-gram hashes.

Documents with equal sets are one node throughout, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundframe.llm.components import components
from soundframe.llm.text import WordHashes, list_array, mixed, sequence_hashes, small_batches, utf8, whole_groups
from soundframe.session import broadcast_if_small, work_root
from soundframe.sources.paths import table_path

SIGNATURE_WORDS = 16
TILE_ROWS = 500
SAMPLE_DOCS = 8192  # documents, about, that show which n-grams are common
COMMON_DOCS = 4  # of the sample
MOST_COMMON = 1 << 18  # n-grams that are kept as common
SET_KEY = ["n_shingles", "print_1", "print_2"]


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted hashes of the distinct n-grams; a shorter text is one n-gram, an empty one has none."""
    if not len(words):
        return words
    return np.unique(sequence_hashes(words, tuple(range(min(length, len(words))))))


@lru_cache(maxsize=None)
def bands(percent: int, largest: int) -> list[int]:
    """Lowest set size of each band; linked sets lie in the same or in neighbouring bands."""
    lows = [1]
    while lows[-1] <= largest:
        lows.append(max(lows[-1] + 1, ceil(lows[-1] * 100 / percent)))
    return lows


def tile_keys(shingles: np.ndarray, percent: int, common: np.ndarray, banded: bool = True) -> np.ndarray:
    """Keys of all tiles that a sorted set belongs to: its first n-grams, ``common`` ones last, within a band.

    In its own band a set enters one n-gram more than it may lack in a linked set. In the next band it
    only meets larger sets, of which it must hold a larger share, so fewer n-grams do.
    """
    late = common[np.searchsorted(common, shingles).clip(max=len(common) - 1)] == shingles if len(common) else np.zeros(len(shingles), bool)
    ordered, size = np.concatenate([shingles[~late], shingles[late]]), len(shingles)
    if not banded:
        return ordered[: size * (100 - percent) // 100 + 1]
    band = int(np.searchsorted(bands(percent, 1 << size.bit_length()), size, "right"))
    lacking = (size * (100 - percent) // 100, size * (100 - percent) // (100 + percent))
    return np.concatenate([mixed(ordered[: n + 1] + np.uint64((band + i) << 40)) for i, n in enumerate(lacking)])


def signature(shingles: np.ndarray, bits: int = SIGNATURE_WORDS * 64) -> np.ndarray:
    """A bitmap in which each n-gram sets the bit of its last digits."""
    out = np.zeros(bits, np.uint8)
    out[shingles & np.uint64(bits - 1)] = 1
    return np.packbits(out).view(np.int64)


def long_signature(shingles: np.ndarray) -> np.ndarray:
    """A bitmap with at least two bits for each n-gram, for sets that would fill the common signature."""
    if len(shingles) <= SIGNATURE_WORDS * 32:
        return np.zeros(0, np.int64)
    return signature(shingles, 1 << (2 * len(shingles) - 1).bit_length())


def bits_only_in(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bits of each word of ``a`` are missing in ``b``. NumPy counts the bits of a signed number's absolute value."""
    return np.bitwise_count((a & ~b).view(np.uint64))


def long_signatures_allow(size_a: int, size_b: int, a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether long signatures leave room for the wanted similarity; of two lengths, the longer is folded."""
    if not len(a) or not len(b):
        return True
    words = min(len(a), len(b))
    a, b = (np.bitwise_or.reduce(x.reshape(-1, words), axis=0) for x in (a, b))
    common = min(size_a - int(bits_only_in(a, b).sum()), size_b - int(bits_only_in(b, a).sum()))
    return common * 100 >= (size_a + size_b - common) * percent


def common_shingles(docs: DataFrame, length: int) -> np.ndarray:
    """Sorted n-grams that many documents of a sample hold. They only order the n-grams of a set."""
    share = SAMPLE_DOCS / max(1, docs.count())
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    found = shingle_rows(drawn, length, None).select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
    found = found.where(F.col("count") >= COMMON_DOCS).orderBy(F.desc("count"), "shingle").limit(MOST_COMMON)
    return np.sort(found.toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def shingle_rows(docs: DataFrame, length: int, percent: int | None, common: Broadcast | None = None, banded: bool = True) -> DataFrame:
    """``doc_id`` and the set's size and print, with its tiles and signatures, or without ``percent`` with the set."""
    names = ["tiles", "signature", "long_signature"] if percent else ["shingles"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in small_batches(batches):
            sets = [shingle_set(hashes.of(t), length) for t in utf8(batch.column("text"))]
            sums = [
                np.array([len(s), s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64)], np.uint64).view(np.int64)
                for s in sets
            ]
            columns = [np.array([x[i] for x in sums], np.int64) for i in range(3)]
            lists = [[tile_keys(s, percent, common.value, banded) for s in sets], *(list(map(f, sets)) for f in (signature, long_signature))] if percent else [sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns), *(list_array(x, np.int64) for x in lists)],
                ["doc_id", *SET_KEY, *names],
            )

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in SET_KEY), *(f"{c} array<long>" for c in names)])
    return docs.select("doc_id", "text").mapInArrow(rows, schema)


def may_link(percent: int) -> Column:
    """Whether sizes and signatures of ``a`` and ``b`` allow the wanted similarity."""
    only_a, only_b = (
        sum(F.bit_count(F.col(f"{x}.signature")[i].bitwiseAND(F.bitwise_not(F.col(f"{y}.signature")[i]))) for i in range(SIGNATURE_WORDS))
        for x, y in (("a", "b"), ("b", "a"))
    )
    size_a, size_b = F.col("a.n_shingles"), F.col("b.n_shingles")
    common = F.least(size_a - only_a, size_b - only_b)
    return (F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent) & (
        common * 100 >= (size_a + size_b - common) * percent
    )


def linked_pairs(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, length: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose n-gram sets are similar enough.

    Sets are built again from the texts, only for the documents in ``pairs``, so that few of them travel.
    """

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right, strict=True):
            common = len(np.intersect1d(a, b, assume_unique=True))
            out.append(common * 100 >= (len(a) + len(b) - common) * percent)
        return pd.Series(out, dtype=bool)

    pairs = pairs.checkpoint()
    involved = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = nodes.join(involved, "node").select(F.col("node").alias("doc_id"), *SET_KEY).checkpoint()
    sets = shingle_rows(docs.join(broadcast_if_small(wanted.select("doc_id")), "doc_id", "left_semi"), length, None)
    # Rows that share a doc_id but not a text are told apart by the print of their set.
    sets = sets.join(wanted, ["doc_id", *SET_KEY], "left_semi").dropDuplicates(["doc_id"])
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(two, "b").join(one, "a").where(similar("set_a", "set_b")).select("a", "b")


def likely_pairs(family: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of unconnected members of a family that size and signature allow to be linked.

    A family is dealt into slices, and each pair of slices is compared in one place. Inside it the
    members are sorted by size, so each is held only against the range of sizes that it can match.
    """
    mine = F.pmod(F.xxhash64("node"), F.col("slices")).cast("int")
    tiles = (
        family.withColumn("slice", mine)
        .withColumn("other", F.explode(F.expr("sequence(0, slices - 1)")))
        .select(
            F.xxhash64("head", F.least("slice", "other"), F.greatest("slice", "other")).alias("tile"),
            F.signum(F.col("slice") - F.col("other")).cast("int").alias("side"),
            "node",
            "n_shingles",
            "component",
            "signature",
            "long_signature",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "n_shingles")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "tile"):
            tile, side, node, size, component = (
                rows.column(c).to_numpy() for c in ("tile", "side", "node", "n_shingles", "component")
            )
            bits = rows.column("signature").combine_chunks().flatten().to_numpy().reshape(-1, SIGNATURE_WORDS)
            long = rows.column("long_signature").combine_chunks()
            starts, long = long.offsets.to_numpy(), long.values.to_numpy()
            ends = np.searchsorted(tile, tile, "right")
            found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for i in range(len(tile)):
                last = i + np.searchsorted(size[i : ends[i]], size[i] * 100 // percent, "right")
                j = np.arange(i + 1, last)
                j = j[(component[j] != component[i]) & ((side[j] != side[i]) | (side[i] == 0))]
                if len(j):
                    only_i = bits_only_in(bits[i], bits[j]).sum(1, dtype=np.int64)
                    only_j = bits_only_in(bits[j], bits[i]).sum(1, dtype=np.int64)
                    common = np.minimum(size[i] - only_i, size[j] - only_j)
                    j = j[common * 100 >= (size[i] + size[j] - common) * percent]
                    if starts[i] < starts[i + 1]:
                        bits_of = lambda k: long[starts[k] : starts[k + 1]]
                        j = j[[long_signatures_allow(size[i], size[k], bits_of(i), bits_of(k), percent) for k in j]] if len(j) else j
                    found_a.append(np.minimum(node[j], node[i]))
                    found_b.append(np.maximum(node[j], node[i]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (found_a, found_b)], ["a", "b"])

    return tiles.mapInArrow(compare, "a long, b long")


def near_copy_groups(docs: DataFrame, length: int = 5, percent: int = 80, banded: bool = True) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents are linked when their sets of ``length``-word n-grams have a Jaccard similarity of
    at least ``percent`` / 100. ``component_id`` is the smallest ``doc_id`` that can be reached over
    links. Documents without words are linked with nothing. Rows without ``doc_id`` get the component
    of their text, if any other document has it or is linked with it.

    Without ``banded`` tiles, sizes are only compared inside them: a third fewer keys travel, which pays
    where texts share few passages. The result is the same.
    """
    work_root(docs.sparkSession)
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, length))
    rows = shingle_rows(docs, length, percent, common, banded).checkpoint()
    nodes = (
        rows.where("n_shingles > 0 and doc_id is not null")
        .groupBy(SET_KEY)
        .agg(F.min("doc_id").alias("node"), F.first("tiles").alias("tiles"), F.first("signature").alias("signature"), F.first("long_signature").alias("long_signature"))
        .checkpoint()
    )
    # Most tiles hold one document; minima are combined in the tasks, so no tile is gathered in one place.
    keys = nodes.select("node", F.explode("tiles").alias("tile"))
    heads = keys.groupBy("tile").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head < last").drop("last")
    met = keys.join(heads, "tile").where("head < node").select("head", "node").distinct().checkpoint()
    slim = nodes.drop("tiles")

    @F.pandas_udf("boolean")
    def allowed(size_a: pd.Series, size_b: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([long_signatures_allow(*row, percent) for row in zip(size_a, size_b, a, b, strict=True)], dtype=bool)

    row = F.struct("node", "n_shingles", "signature", "long_signature")
    with_head = met.join(slim, "node").select("head", row.alias("b"))
    first_pairs = (
        with_head.join(slim.select(F.col("node").alias("head"), row.alias("a")), "head")
        .where(may_link(percent))
        .where(allowed("a.n_shingles", "b.n_shingles", "a.long_signature", "b.long_signature"))
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    )
    links = linked_pairs(first_pairs, docs, slim, length, percent)

    # Members that their head did not connect: compare them with the others of the tile's family.
    groups = components(links)
    family = met.unionAll(met.select("head", F.col("head").alias("node")).distinct()).join(groups.withColumnRenamed("id", "node"), "node", "left")
    family = family.withColumn("component", F.coalesce("component", "node"))
    split = family.groupBy("head").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n"))
    split = split.where("x < y and n > 2").select("head", F.ceil(F.col("n") / TILE_ROWS).cast("int").alias("slices"))
    more = likely_pairs(family.where("node <> head").join(split, "head").join(slim, "node"), percent).distinct()
    joined = groups.select(F.col("id").alias("a"), F.col("component").alias("b"))  # stands for all first links
    groups = components(joined.unionAll(linked_pairs(more, docs, slim, length, percent)))
    found = nodes.select(*SET_KEY, "node").join(groups, F.col("node") == F.col("id"), "left")
    found = found.select(*SET_KEY, F.coalesce("component", "node").alias("component"))
    return rows.select("doc_id", *SET_KEY).join(found, SET_KEY, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def close_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90% of their distinct three-word sequences."""
    return near_copy_groups(spark.read.parquet(table_path(tables_dir, "documents")), length=3, percent=90)
