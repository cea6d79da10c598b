"""The vectors with the largest inner product with each of a set of queries, by an adaptive scan.

Vectors are dealt into lists around centres fitted on a sample. A query is sent to the lists whose centres
have the largest inner products with it. How many lists it takes is measured: a sample of queries is first
held against all vectors, and the number covers the wanted share of their neighbours.

Inside a list, vectors are randomly rotated and read in blocks of columns. After each block, the part of
the distance seen so far tells how likely a candidate can still come close enough; unlikely ones are given up
(a hypothesis test, as a rotation spreads a distance evenly over the columns). What is left is scored
exactly. Every vector is in the index; only the centres come from a sample.

Equal vectors are compared as one and keep only as many ids as one answer can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from soundframe.llm.near_vectors import usable
from soundframe.llm.text import mixed
from soundframe.session import work_root
from soundframe.sources.paths import table_path

SAMPLE = 16_384  # vectors that centres are fitted on, about; also held against queries for a first bound
TEST_QUERIES = 256  # queries that are held against all vectors to choose the number of lists, about
MOST_LISTS = 4096
CELL_ROWS = 4096  # larger lists are cut into cells of about this size
QUERY_ROWS = 512  # queries that are compared with a cell at once
RECALL = 0.97  # share of neighbours in the lists that are read
BLOCKS = 4
DEVIATIONS = 3.0  # how far beyond its expected part a distance must be for a candidate to be given up


def matrix_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best(query: np.ndarray, node: np.ndarray, score: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` best scores of each query; of equal ones, the smaller node is better."""
    order = np.lexsort((node, -score, query))
    query = query[order]
    return order[np.arange(len(order)) - np.searchsorted(query, query) < count]


@dataclass
class Index:
    """Centres of the lists, a sample of the vectors, and the rotation."""

    centres: np.ndarray
    sample: np.ndarray
    nodes: np.ndarray  # of the sample
    rotation: np.ndarray

    @classmethod
    def fitted(cls, sample: np.ndarray, nodes: np.ndarray, vectors: int) -> Index:
        """Centres by k-means on the sample; there are about as many lists as vectors in each."""
        random = np.random.default_rng(12)
        count = max(1, min(MOST_LISTS, len(sample), round(sqrt(vectors))))
        centres = sample[random.permutation(len(sample))[:count]]
        for _ in range(8):
            lists = cls(centres, sample, nodes, sample).lists(sample)
            sizes = np.bincount(lists, minlength=count)
            order = np.argsort(lists, kind="stable")
            filled = np.flatnonzero(sizes)
            sums = np.add.reduceat(sample[order], (np.cumsum(sizes) - sizes)[filled], axis=0)
            centres = centres.copy()
            centres[filled] = sums / sizes[filled, None]
        size = sample.shape[1]
        return cls(centres, sample, nodes, np.linalg.qr(random.standard_normal((size, size)))[0])

    def lists(self, vectors: np.ndarray) -> np.ndarray:
        """The list with the closest centre, for each vector."""
        half = (self.centres**2).sum(1) / 2
        parts = np.array_split(vectors, 1 + len(vectors) // QUERY_ROWS)
        return np.concatenate([(p @ self.centres.T - half).argmax(1) for p in parts])

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """All lists in the order in which each query reads them."""
        return np.argsort(-(queries @ self.centres.T), axis=1, kind="stable")

    def bounds(self, queries: np.ndarray, count: int) -> np.ndarray:
        """A score that each query's ``count`` best vectors reach for certain."""
        if len(self.sample) < count:
            return np.full(len(queries), -np.inf)
        scores = queries @ self.sample.T
        bound = np.partition(scores, -count, axis=1)[:, -count]
        return (bound - 1e-5 * np.abs(scores).max(axis=1)).astype(float)  # these sums are rounded


def exact_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of rows, summed up in the order of the columns, so that equal vectors score the same."""
    score = np.zeros(len(queries))
    for a, b in zip(queries.T, vectors.T, strict=True):
        score += a.astype(float) * b
    return score


def scan(queries: np.ndarray, bound: np.ndarray, vectors: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, ...]:
    """Places of queries and vectors that reach the query's bound, and their exact scores."""
    queries, vectors, size = queries.astype(float), vectors.astype(float), len(rotation)
    q, x = queries @ rotation, vectors @ rotation
    # A score reaches the bound exactly if the squared distance is at most this.
    reach = (q**2).sum(1)[:, None] + (x**2).sum(1) - 2 * bound[:, None]
    i = j = seen = None
    for columns in np.array_split(np.arange(size), min(BLOCKS, size)):
        a, b, read = q[:, columns], x[:, columns], columns[-1] + 1
        if i is None:
            seen = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
        else:
            seen = seen + ((a[i] - b[j]) ** 2).sum(1)
        part = read / size
        share = min(1.0, part + DEVIATIONS * sqrt(2 * part * (1 - part) / (size + 2)))
        kept = seen <= reach * share * (1 + 1e-9) + 1e-9
        if i is None:
            i, j = np.nonzero(kept)
            seen, reach = seen[i, j], reach[i, j]
        else:
            i, j, seen, reach = i[kept], j[kept], seen[kept], reach[kept]
    return i, j, exact_scores(queries[i], vectors[j])


def near_hash(column: str, share: float) -> Column:
    """True for about this share of rows, chosen by a hash."""
    return F.pmod(F.xxhash64(column, F.lit(7)), F.lit(1 << 40)) < share * (1 << 40)


def lists_to_read(index: Index, nodes: DataFrame, queries: DataFrame, total: int, count: int) -> int:
    """How many lists hold the wanted share of neighbours, measured on some queries and all vectors."""
    tried = queries.where(near_hash("node", TEST_QUERIES / total)).select("node", "vector").toArrow()
    if not len(tried):
        tried = queries.select("node", "vector").limit(TEST_QUERIES).toArrow()
    own, asked = tried["node"].to_numpy(), matrix_of(tried["vector"].combine_chunks())
    places = np.argsort(index.probes(asked), axis=1)  # of each list in the order of each query
    shared = nodes.sparkSession.sparkContext.broadcast((own, asked, places))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, asked, places = shared.value
        held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]
        for batch in batches:
            node, lists = batch.column("node").to_numpy(), batch.column("list").to_numpy()
            scores = asked @ matrix_of(batch.column("vector")).T
            scores[own[:, None] == node] = -np.inf
            top = np.argpartition(-scores, min(count, len(node)) - 1, axis=1)[:, :count]
            q = np.repeat(np.arange(len(asked)), top.shape[1])
            found = [q, node[top].ravel(), np.take_along_axis(scores, top, 1).ravel().astype(float), places[q, lists[top].ravel()]]
            held = [np.concatenate(x) for x in zip(held, found, strict=True)]
            kept = best(*held[:3], count)
            held = [x[kept] for x in held]
        yield pa.RecordBatch.from_arrays([pa.array(held[i]) for i in (0, 1, 2, 3)], ["query", "node", "score", "place"])

    found = nodes.mapInArrow(compare, "query long, node long, score double, place long").where("score > double('-inf')")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    places = found.withColumn("r", F.row_number().over(order)).where(F.col("r") <= count).groupBy("place").count().toPandas()
    places = places.sort_values("place")
    reached = places["count"].cumsum().to_numpy() >= RECALL * places["count"].sum()
    return int(places["place"].to_numpy()[reached.argmax()]) + 1 if len(places) else 1


def scored_nodes(index: Index, nodes: DataFrame, queries: DataFrame, lists: int, count: int, floats: type) -> DataFrame:
    """``(query, node, score)``: the best nodes of each query in each cell that it reads, and in the sample."""
    context = nodes.sparkSession.sparkContext
    shared = context.broadcast(index)
    cells = np.ones(len(index.centres), np.int64)
    for row in nodes.groupBy("list").count().collect():
        cells[row["list"]] = ceil(row["count"] / CELL_ROWS)
    starts = np.cumsum(cells) - cells
    names = ["cell", "asks", "nodes", "vectors", "bounds"]

    def packed(cell: np.ndarray, asks: bool, node: np.ndarray, vectors: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        """One row for each cell, with all of its vectors."""
        order = np.argsort(cell, kind="stable")
        ends = np.flatnonzero(np.r_[cell[order][1:] != cell[order][:-1], True]) + 1
        parts = np.split(order, ends[:-1]) if len(order) else []
        bytes_of = lambda x: pa.array([x[p].tobytes() for p in parts], pa.binary())
        firsts = pa.array([int(cell[p[0]]) for p in parts], pa.int64())
        return pa.RecordBatch.from_arrays([firsts, pa.array([asks] * len(parts), pa.bool_()), *map(bytes_of, (node, vectors, bounds))], names)

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, own = batch.column("node").to_numpy(), batch.column("list").to_numpy()
            cell = starts[own] + (mixed(node.view(np.uint64)) % cells[own].astype(np.uint64)).astype(np.int64)
            yield packed(cell, False, node, matrix_of(batch.column("vector")), np.zeros(len(node)))

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), QUERY_ROWS):
                part = batch.slice(start, QUERY_ROWS)
                vectors = matrix_of(part.column("vector"))
                read = shared.value.probes(vectors)[:, :lists]
                query, read = np.repeat(np.arange(len(vectors)), read.shape[1]), read.ravel()
                times = cells[read]
                within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                query, cell = np.repeat(query, times), np.repeat(starts[read], times) + within
                bounds = shared.value.bounds(vectors, count)
                yield packed(cell, True, part.column("node").to_numpy()[query], vectors[query], bounds[query])

    def in_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best of the sample, which leave no answer short whatever the lists hold."""
        sample, nodes = shared.value.sample, shared.value.nodes
        for batch in batches:
            for start in range(0, len(batch), QUERY_ROWS):
                part = batch.slice(start, QUERY_ROWS)
                vectors = matrix_of(part.column("vector"))
                top = np.argpartition(-(vectors @ sample.T), min(count, len(sample)) - 1, axis=1)[:, :count]
                query, top = np.repeat(np.arange(len(vectors)), top.shape[1]), top.ravel()
                found = [part.column("node").to_numpy()[query], nodes[top], exact_scores(vectors[query], sample[top])]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query", "node", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation, here, node, vectors = shared.value.rotation, None, [], []
        rows = lambda x: np.frombuffer(x, floats).reshape(-1, len(rotation))
        for batch in batches:
            out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            for cell, asks, ids, found, bounds in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if cell != here:
                    here, node, vectors = cell, [], []
                ids = np.frombuffer(ids, np.int64)
                if not asks:  # the vectors of a cell come before its queries
                    node.append(ids)
                    vectors.append(rows(found))
                elif node:
                    node, vectors = [np.concatenate(node)], [np.concatenate(vectors)]
                    i, j, score = scan(rows(found), np.frombuffer(bounds), vectors[0], rotation)
                    kept = best(ids[i], node[0][j], score, count)
                    out.append((ids[i][kept], node[0][j][kept], score[kept]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], ["query", "node", "score"])

    schema = "cell long, asks boolean, nodes binary, vectors binary, bounds binary"
    both = nodes.mapInArrow(members, schema).unionAll(queries.select("node", "vector").mapInArrow(probes, schema))
    schema = "query long, node long, score double"
    found = both.repartition("cell").sortWithinPartitions("cell", "asks").mapInArrow(search, schema)
    return found.unionAll(queries.select("node", "vector").mapInArrow(in_sample, schema))


def nearest_vectors(embeddings: DataFrame, asked: Column, count: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``count`` best rows for each row of ``embeddings`` with ``asked``.

    ``score`` is the inner product of the two ``embedding`` columns; of equal ones, the smaller ``vec_id``
    comes first. A row is not its own neighbour. Rows that repeat ``vec_id`` and vector count once. Vectors
    that are null, zero or hold missing or non-finite components, or have another length than most, take no
    part. A few neighbours can be missed; the scores of those found are exact.
    """
    spark = embeddings.sparkSession
    work_root(spark)
    single = isinstance(embeddings.schema["embedding"].dataType.elementType, FloatType)
    rows = (
        embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{'float' if single else 'double'}>").alias("vector"), F.coalesce(asked, F.lit(False)).alias("asked"))
        .where(usable("vector") & F.col("vec_id").isNotNull())
        .withColumns({"h1": F.xxhash64("vector"), "h2": F.xxhash64(F.lit(1), "vector")})
    )
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == lengths["size"])
    # The smallest ids of a vector: one more than an answer holds, as a query leaves itself out.
    by_id = Window.partitionBy("h1", "h2").orderBy("vec_id")
    nodes = (
        rows.select("h1", "h2", "vec_id", "vector", F.dense_rank().over(by_id).alias("r"))
        .where(F.col("r") <= count + 1)
        .groupBy("h1", "h2")
        .agg(F.min("vec_id").alias("node"), F.first("vector").alias("vector"), F.array_sort(F.collect_set("vec_id")).alias("ids"))
        .checkpoint()
    )
    questions = rows.where("asked").select("vec_id", "h1", "h2").distinct().join(nodes.select("h1", "h2", "node"), ["h1", "h2"]).select("vec_id", "node").checkpoint()
    total = nodes.count()
    sample = nodes.where(near_hash("node", SAMPLE / total)).select("vector", "node").toArrow()
    if not len(sample):
        sample = nodes.select("vector", "node").limit(1).toArrow()
    index = Index.fitted(matrix_of(sample["vector"].combine_chunks()), sample["node"].to_numpy(), total)
    shared = spark.sparkContext.broadcast(index)

    def with_list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.append_column("list", pa.array(shared.value.lists(matrix_of(batch.column("vector"))).astype(np.int64)))

    listed = nodes.select("node", "vector").mapInArrow(with_list, f"node long, vector {nodes.schema['vector'].dataType.simpleString()}, list long").checkpoint()
    queries = listed.join(questions.select("node").distinct(), "node").checkpoint()
    asked_nodes = queries.count()
    if not asked_nodes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lists = lists_to_read(index, listed, queries, asked_nodes, count)
    found = scored_nodes(index, listed, queries, lists, count + 1, np.float32 if single else np.float64)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    near = found.withColumn("r", F.dense_rank().over(order)).where(F.col("r") <= count + 1).join(nodes.select("node", "ids"), "node")
    answer = F.array_sort(F.flatten(F.collect_set(F.transform("ids", lambda i: F.struct((-F.col("score")).alias("s"), i.alias("vec_id"))))))
    answers = near.groupBy(F.col("query").alias("node")).agg(F.slice(answer, 1, count + 1).alias("answer"))
    others = F.slice(F.filter("answer", lambda x: x["vec_id"] != F.col("query_id")), 1, count)
    return (
        questions.withColumnRenamed("vec_id", "query_id")
        .join(answers, "node")
        .select("query_id", F.posexplode(others).alias("place", "found"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", (-F.col("found.s")).alias("score"))
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows for every twentieth embedding."""
    return nearest_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")), F.col("vec_id") % 20 == 0)
