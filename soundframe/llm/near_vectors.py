"""Vectors with nearly the same direction, found by counting collisions of random projections.

Each vector is projected on many random lines. On a line, the projections of two close vectors are
close; so the vectors in a window around a query's projection include most of its neighbours. A pair
is a candidate when it collides in such windows often enough, and candidates are verified exactly.

Windows on single lines hold a fixed share of all vectors. To keep the work of a vector independent
of their number, the lines are combined into tables: only vectors that fall into one cell on all
lines of a table are compared. The numbers of lines and tables follow from the number of vectors and
the wanted recall, for pairs that are just similar enough; closer pairs are found more surely.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundframe.llm.components import components
from soundframe.llm.text import mixed, whole_groups
from soundframe.session import work_root
from soundframe.sources.paths import table_path

CELL = 2.0  # width of a cell on a line; unit vectors project with standard deviation 1
WINDOW = 0.6  # distance from the query's projection that counts as a collision
COUNTED_LINES = 32
RECALL = 0.98  # of pairs at exactly the wanted similarity, by the cells and again by the count
TYPICAL_CELL = 32
TILE_ROWS = 1000  # larger cells are compared in tiles of about this size


def same_cell(distance: float) -> float:
    """Chance that vectors ``distance`` apart fall into one randomly shifted cell of a line."""
    r = CELL / distance
    return erf(r / sqrt(2)) - 2 / (sqrt(2 * pi) * r) * (1 - exp(-r * r / 2))


def collisions_needed(distance: float) -> int:
    """The largest count that pairs ``distance`` apart reach with probability ``RECALL``."""
    p, below, term, n = erf(WINDOW / distance / sqrt(2)), 0.0, 0.0, COUNTED_LINES
    term = (1 - p) ** n
    for count in range(n):
        below += term
        if below > 1 - RECALL:
            return count
        term *= (n - count) / (count + 1) * p / (1 - p)
    return n


class Lines:
    """The random lines, the same in every task."""

    def __init__(self, size: int, vectors: int, similarity: float):
        self.similarity, distance = similarity, sqrt(2 - 2 * similarity)
        self.per_table = max(1, ceil(log(max(vectors, 2) / TYPICAL_CELL) / -log(same_cell(sqrt(2)))))
        self.tables = ceil(log(1 - RECALL) / log(1 - same_cell(distance) ** self.per_table))
        random = np.random.default_rng(20)
        self.cells = random.standard_normal((size, self.tables * self.per_table))
        self.shifts = random.uniform(0, CELL, self.tables * self.per_table)
        self.counted = random.standard_normal((size, COUNTED_LINES))
        self.needed = collisions_needed(distance)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector in each table."""
        cells = np.floor((vectors @ self.cells + self.shifts) / CELL).astype(np.int64).view(np.uint64)
        cells = cells.reshape(len(vectors), self.tables, self.per_table)
        out = np.zeros(cells.shape[:2], np.uint64) + np.arange(self.tables, dtype=np.uint64)
        for line in range(self.per_table):
            out = mixed(out + cells[:, :, line])
        return out

    def pairs(self, unit: np.ndarray, counted: np.ndarray, keys: np.ndarray, table: int, side: np.ndarray):
        """Links among the vectors of one tile that no earlier table finds."""
        i, j = np.triu_indices(len(unit), 1)
        if side.any():
            across = side[i] != side[j]
            i, j = i[across], j[across]
        hits = np.zeros(len(i), np.int16)
        for line in counted.T:
            hits += np.abs(line[i] - line[j]) <= WINDOW
        i, j = i[hits >= self.needed], j[hits >= self.needed]
        new = ~(keys[i, :table] == keys[j, :table]).any(axis=1)
        i, j = i[new], j[new]
        close = np.einsum("ij,ij->i", unit[i], unit[j]) >= self.similarity
        return i[close], j[close]


def unit_rows(column: pa.Array) -> np.ndarray:
    vectors = np.array(column.to_pylist(), np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the first node it is connected with."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[i], root[j])
        before = root.copy()
        np.minimum.at(root, i, least)
        np.minimum.at(root, j, least)
        root = root[root]
        if (root == before).all():
            return root


def usable(vector: str) -> Column:
    """Vectors that have a direction: no missing or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vector_links(nodes: DataFrame, vectors: int, size: int, similarity: float) -> DataFrame:
    """``(node, n_links, root)`` per tile: links of a node, copies counted, and a node it is connected with."""
    lines = Lines(size, vectors, similarity)

    def with_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = lines.keys(unit_rows(batch.column("vector"))).view(np.int64)
            n = len(keys)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column("node").to_numpy(), lines.tables)),
                 pa.array(np.tile(np.arange(lines.tables, dtype=np.int32), n)), pa.array(keys.ravel())],
                ["node", "table", "cell"],
            )

    cells = nodes.select("node", "vector").mapInArrow(with_cells, "node long, table int, cell long").checkpoint()
    shared = cells.groupBy("table", "cell").count().where("count > 1")
    shared = shared.select("table", "cell", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("slices"))
    slice_of = F.pmod(F.xxhash64("node"), F.col("slices")).cast("int")
    tiles = (
        cells.join(shared, ["table", "cell"])
        .withColumn("slice", slice_of)
        .withColumn("other", F.explode(F.expr("sequence(0, slices - 1)")))
        .select(
            "node",
            "table",
            F.xxhash64("table", "cell", F.least("slice", "other"), F.greatest("slice", "other")).alias("tile"),
            (F.col("slice") > F.col("other")).cast("int").alias("above"),
            (F.col("slice") < F.col("other")).cast("int").alias("below"),
        )
        .join(nodes, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: pa.Table) -> pa.RecordBatch:
            node, copies, tile, table, above, below = (
                rows.column(c).to_numpy() for c in ("node", "copies", "tile", "table", "above", "below")
            )
            unit = unit_rows(rows.column("vector"))
            counted, keys = unit @ lines.counted, lines.keys(unit)
            starts = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1], True])
            out = []
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                i, j = lines.pairs(unit[a:b], counted[a:b], keys[a:b], int(table[a]), above[a:b] - below[a:b])
                if len(i):
                    n = np.bincount(i, copies[a:b][j], b - a) + np.bincount(j, copies[a:b][i], b - a)
                    linked = np.flatnonzero(n)
                    out.append((node[a:b][linked], n[linked], node[a:b][roots(b - a, i, j)[linked]]))
            columns = [np.concatenate([np.zeros(0), *x]).astype(np.int64) for x in zip(*out, strict=True)] or [np.zeros(0, np.int64)] * 3
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["node", "n_links", "root"])

        for rows in whole_groups(batches, "tile"):
            yield links(rows)

    return tiles.mapInArrow(compare, "node long, n_links long, root long")


def near_vector_groups(embeddings: DataFrame, similarity: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``embeddings`` (``vec_id``, ``embedding``).

    Vectors are linked when their cosine is at least ``similarity``. ``component_id`` is the smallest
    ``vec_id`` that can be reached over links, and ``kept`` marks the row that has it. Vectors without
    a direction are linked with nothing, and vectors of different lengths never with each other.
    Equal vectors are compared as one; each of them counts as a link of the others.
    """
    work_root(embeddings.sparkSession)
    rows = embeddings.select(
        "vec_id",
        F.when(usable("embedding") & F.col("vec_id").isNotNull(), F.col("embedding").cast("array<double>")).alias("vector"),
    ).withColumns({"h1": F.xxhash64("vector"), "h2": F.xxhash64(F.lit(1), "vector")})
    nodes = (
        rows.where("vector is not null")
        .groupBy("h1", "h2")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .checkpoint()
    )
    sizes = nodes.groupBy(F.size("vector").alias("size")).count().collect()
    found = None
    for size, count in sizes:
        part = near_vector_links(nodes.where(F.size("vector") == size), count, size, similarity)
        found = part if found is None else found.unionAll(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = found.checkpoint()
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy(F.col("node").alias("linked")).agg(F.sum("n_links").alias("others"))
    known = (
        nodes.join(groups, F.col("node") == F.col("id"), "left")
        .join(counts, F.col("node") == F.col("linked"), "left")
        .select("h1", "h2", F.coalesce("component", "node").alias("component"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    alone = F.col("vector").isNull()
    return (
        rows.join(known, ["h1", "h2"], "left")
        .withColumn("component_id", F.when(alone, F.col("vec_id")).otherwise(F.col("component")))
        .select(
            "vec_id",
            F.when(alone, 0).otherwise(F.col("n_links")).cast("long").alias("n_links"),
            "component_id",
            F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )


def close_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings whose cosine is at least 0.95."""
    return near_vector_groups(spark.read.parquet(table_path(tables_dir, "embeddings")))
