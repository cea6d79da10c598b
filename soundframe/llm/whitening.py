"""Whitened coordinates of vectors on their main components.

Spark sums up the covariance of all distinct vectors; what reaches the driver is as large as one matrix
of the vectors' length. Its largest eigenvalues are first enclosed in an interval, by counting the
eigenvalues above a bound (the signs of the pivots of a shifted matrix). A contour integral around that
interval, taken at a few complex shifts, then projects random vectors onto the wanted eigenspace, and a
Rayleigh-Ritz step extracts the components from it (the FEAST method). This is repeated until the
components are exact, and their number is checked against the count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundframe.llm.text import small_batches
from soundframe.session import work_root
from soundframe.sources.paths import table_path

LARGEST = 2.0**31  # entries beyond it count as damaged; below it, all sums are exact
SHIFTS = 8  # on the upper half of the contour
ROUNDS = 60


def eigenvalues_above(matrix: np.ndarray, bound: float) -> int:
    """Inertia: a symmetric matrix has as many positive pivots as positive eigenvalues."""
    left = matrix - bound * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(left).max(), np.finfo(float).tiny)
    above = 0
    for i in range(len(left)):
        pivot = left[i, i] if abs(left[i, i]) > tiny else -tiny
        above += pivot > 0
        column = left[i + 1 :, i].copy()
        left[i + 1 :, i + 1 :] -= np.outer(column / pivot, column)
    return above


def enclosing_interval(matrix: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """``(low, high, count)`` of an interval with the ``wanted`` largest eigenvalues; more only where some are equal."""
    high = np.abs(matrix).sum(1).max() * (1 + 1e-9)
    below, above = -1e-9 * high, high  # at least `wanted` are above the first bound, fewer above the second
    while above - below > 1e-13 * high:
        middle = (below + above) / 2
        count = eigenvalues_above(matrix, middle)
        if count == wanted:
            # Move the bound into the gap below the last wanted eigenvalue, away from both sides.
            low, top = below, middle
            while top - low > 1e-3 * (high - low):
                bound = (low + top) / 2
                low, top = (low, bound) if eigenvalues_above(matrix, bound) == wanted else (bound, top)
            return (top + middle) / 2, high, wanted
        below, above = (middle, above) if count > wanted else (below, middle)
    return below, high, eigenvalues_above(matrix, below)


def main_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    Directions without any variance are left out.
    """
    size, scale = len(matrix), np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(0), np.zeros((size, 0))
    matrix = matrix / scale
    wanted = min(wanted, eigenvalues_above(matrix, 1e-12 * size))
    low, high, count = enclosing_interval(matrix, wanted)
    middle, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(SHIFTS)
    turns = np.exp(1j * np.pi * (nodes + 1) / 2)
    basis = np.random.default_rng(3).standard_normal((size, min(size, 2 * count + 8)))
    for _ in range(ROUNDS):
        projected = sum(
            w / 2 * np.real(radius * t * np.linalg.solve((middle + radius * t) * np.eye(size) - matrix, basis))
            for t, w in zip(turns, weights, strict=True)
        )
        basis, _ = np.linalg.qr(projected)
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turned
        inside = values > low
        error = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0)
        if inside.sum() == count and error < 1e-14 * size:
            break
    else:
        raise ArithmeticError(f"found {inside.sum()} of {count} components, with an error of {error}")
    order = np.flatnonzero(inside)[::-1][:wanted]
    return values[order] * scale, basis[:, order]


def steps(vector: str, per_unit: int) -> Column:
    """The vector in whole steps; null if it holds a missing, non-finite or damaged entry."""
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * per_unit) < LARGEST))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * per_unit).cast("long")))


def matrix_of(column: pa.Array) -> np.ndarray:
    """A list column without nulls, all lists of one length, as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def covariance(vectors: DataFrame, centre: np.ndarray, n: int, directions: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the column ``x``, or of its coordinates in ``directions``; only sums leave the tasks."""
    size = len(centre) if directions is None else directions.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in small_batches(batches, 4096):
            rows = matrix_of(batch.column(0)) - centre
            rows = rows if directions is None else rows @ directions
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "value"])

    sums = vectors.select("x").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    found = sums.orderBy("cell").toPandas()["value"].to_numpy()
    return found.reshape(size, size) / n


def whitened_vectors(embeddings: DataFrame, components: int = 4, per_unit: int = 256) -> DataFrame:
    """Coordinates of each row of ``embeddings`` (``vec_id``, ``embedding``) on its main components.

    Entries are first rounded down to whole steps, ``per_unit`` of them for each unit. Components are
    those of all distinct vectors ``x``; the coordinates have a variance of one on each. One row per vector
    and ``component`` (from 1, by falling variance): ``vec_id``, ``component``, ``n`` (distinct vectors),
    ``deviation`` (the squared distance of ``n * x`` from the sum of all vectors; null if beyond a long),
    ``whitened``, ``explained`` (share of the variance) and ``identity_error`` (how far the covariance of the
    results is from the identity).

    Vectors that are null or empty, or hold missing, non-finite or damaged entries (2^31 steps or more), have
    no rows, nor have those of another length than most. There are fewer components if fewer have any
    variance. Repeated rows count once for the components, and each gets its results.
    """
    spark = embeddings.sparkSession
    work_root(spark)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = embeddings.select(F.col("vec_id").cast("long"), steps("embedding", per_unit).alias("x")).where("size(x) > 0")
    distinct = rows.select("x").distinct().checkpoint()
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    size, n = lengths
    fit = distinct.where(F.size("x") == size)
    sums = np.array(fit.agg(*(F.sum(F.col("x")[i]) for i in range(size))).first(), dtype=object)
    centre = np.array([s / n for s in sums])
    variances = covariance(fit, centre, n)
    values, vectors = main_components(variances, components)
    if not len(values):
        return spark.createDataFrame([], schema)
    directions = vectors / np.sqrt(values)
    error = float(np.abs(covariance(fit, centre, n, directions) - np.eye(len(values))).max())
    shares = values / np.trace(variances)

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = schema.replace(",", "").split()[::2]
        for batch in small_batches(batches, 4096):
            x = matrix_of(batch.column("x"))
            # Python's integers have no bound, so the distance is exact.
            squares = n * n * (x.astype(object) ** 2).sum(1) - 2 * n * (x.astype(object) @ sums) + (sums**2).sum()
            deviation = [d if d < 1 << 63 else None for d in squares]
            count = len(values)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(batch.column("vec_id").to_numpy(zero_copy_only=False), count), pa.int64(), from_pandas=True),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(x) * count, n)),
                    pa.array([d for d in deviation for _ in range(count)], pa.int64()),
                    pa.array(((x - centre) @ directions).ravel()),
                    pa.array(np.tile(shares, len(x))),
                    pa.array(np.full(len(x) * count, error)),
                ],
                names,
            )

    return rows.where(F.size("x") == size).mapInArrow(coordinates, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their first four components."""
    return whitened_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
