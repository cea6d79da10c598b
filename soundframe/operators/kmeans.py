"""Multi-start k-means (Lloyd's algorithm) with every start advanced in the same data pass.

Starts come from draws over all rows (k-means||). In each of a few passes, every row draws a
lot that falls shorter the further the row lies from the candidates so far, and the shortest
lots become candidates. Each candidate then stands for the rows nearest to it, by their number
and mean. This summary has the same bounded size whatever the number of rows; k-means++ and
Lloyd's iterations on it are cheap, so many starts are tried there and only the best few of
each k go on over all rows.

Those few share one pass per iteration: each task assigns its rows to the nearest centre of
every model (NumPy over Arrow batches) and emits only per-(model, cluster) counts, coordinate
sums and squared distances. Spark merges those partial sums; the driver holds only centres and
the summary. A model stops when no centre moves (beyond rounding noise); at that fixed point
every row is nearest its own cluster's mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Passes that draw candidates, and candidates drawn in each.
DRAWS = 4
DRAWN_ROWS = 256
# Starts of each k that go on from the summary to all rows.
FINALISTS = 2
# Rows whose distances to all centres are held at once; bounds a task's memory.
SLICE_ROWS = 1024
# Relative centre movement below which a model has reached its fixed point.
SHIFT_TOL = 1e-12


@dataclass
class KMeansModel:
    k: int
    centres: np.ndarray  # (k, d), sorted lexicographically
    inertia: float
    iterations: int


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Of every point to every centre, never below zero."""
    dist = points @ (-2.0 * centres.T)
    dist += np.einsum("ij,ij->i", points, points)[:, None]
    dist += np.einsum("ij,ij->i", centres, centres)
    return np.maximum(dist, 0.0, out=dist)


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in pieces of at most ``SLICE_ROWS``, none of them empty."""
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield batch.iloc[start : start + SLICE_ROWS]


def _kmeans_pp(points: np.ndarray, weights: np.ndarray, k: int, draws: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++ seeding on weighted points; of ``draws`` draws for each centre, the best one stays."""
    centres = [points[rng.choice(len(points), p=weights / weights.sum())]]
    d2 = ((points - centres[0]) ** 2).sum(axis=1)
    for _ in range(1, k):
        chance = d2 * weights if (d2 * weights).sum() > 0 else weights
        drawn = points[rng.choice(len(points), size=draws, p=chance / chance.sum())]
        left = np.minimum(d2, squared_distances(points, drawn).T)
        best = int((left @ weights).argmin())
        centres.append(drawn[best])
        d2 = left[best]
    return np.array(centres, dtype=np.float64)


def _lloyd_on_summary(points: np.ndarray, weights: np.ndarray, centres: np.ndarray, max_iter: int) -> tuple[float, np.ndarray]:
    """Lloyd's iterations on weighted points: ``(inertia, centres)``, a start for the passes over all rows."""
    c, k = centres.copy(), len(centres)
    weighted = points * weights[:, None]
    for _ in range(max_iter):
        dist = squared_distances(points, c)
        lab = dist.argmin(axis=1)
        nearest = dist[np.arange(len(points)), lab] * weights
        counts = np.bincount(lab, weights=weights, minlength=k)
        sums = np.stack([np.bincount(lab, weights=column, minlength=k) for column in weighted.T], axis=1)
        inertia, new, filled = nearest.sum(), c.copy(), counts > 0
        new[filled] = sums[filled] / counts[filled, None]
        for j in np.nonzero(~filled)[0]:
            # An emptied cluster restarts at the point worst served by the others.
            far = int(nearest.argmax())
            new[j] = points[far]
            nearest[far] = 0.0
        if np.allclose(new, c, rtol=0.0, atol=1e-9):
            break
        c = new
    return float(inertia), c


def summarise(points: DataFrame, cols: list[str], seed: int) -> tuple[np.ndarray, np.ndarray]:
    """``(means, weights)`` of the rows nearest to each of the drawn candidates.

    A row's lot is exponential with a rate of its squared distance to the nearest candidate, so the
    shortest lots are a draw without replacement in proportion to that distance. Lots come from a hash of
    the column ``_key``, so they don't depend on partitions.
    """
    context, d = points.sparkSession.sparkContext, len(cols)
    candidates = np.zeros((0, d))
    schema = "lot double, " + ", ".join(f"s{j} double" for j in range(d))
    for draw in range(DRAWS + 1):
        shared = context.broadcast(candidates)

        def lots(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            best = np.zeros((0, d + 1))
            for batch in _slices(batches):
                x = batch[cols].to_numpy(dtype=np.float64)
                rate = squared_distances(x, shared.value).min(axis=1) if len(shared.value) else np.ones(len(x))
                with np.errstate(divide="ignore"):
                    lot = -np.log(batch["_lot"].to_numpy()) / rate
                best = np.vstack([best, np.column_stack([lot, x])[np.isfinite(lot)]])
                best = best[np.argsort(best[:, 0], kind="stable")[:DRAWN_ROWS]]
            yield pd.DataFrame(best, columns=["lot"] + [f"s{j}" for j in range(d)])

        # A uniform number above 0 for each row, another one in every pass.
        uniform = (F.pmod(F.xxhash64(F.lit(seed), F.lit(draw), "_key"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        found = points.select(*cols, uniform.alias("_lot")).mapInPandas(lots, schema)
        drawn = found.orderBy(*found.columns).limit(DRAWN_ROWS if draw else 1).toPandas()
        shared.unpersist()
        candidates = np.unique(np.vstack([candidates, drawn.iloc[:, 1:].to_numpy(dtype=np.float64)]), axis=0)
    cells = _pass_over_rows(points.select(*cols), [candidates])
    return cells[[f"s{j}" for j in range(d)]].to_numpy() / cells[["n"]].to_numpy(), cells["n"].to_numpy()


def _step(models_bc, d: int):
    """mapInPandas function: per-(model, cluster) partial sums for the broadcast centres."""

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centres_list = models_bc.value
        acc = [
            (np.zeros(len(c)), np.zeros((len(c), d)), np.zeros(len(c))) for c in centres_list
        ]
        for batch in _slices(batches):
            x = batch.to_numpy(dtype=np.float64)
            for m, centres in enumerate(centres_list):
                dist = squared_distances(x, centres)
                lab = dist.argmin(axis=1)
                counts, sums, sse = acc[m]
                counts += np.bincount(lab, minlength=len(centres))
                for j in range(d):
                    sums[:, j] += np.bincount(lab, weights=x[:, j], minlength=len(centres))
                sse += np.bincount(lab, weights=dist[np.arange(len(lab)), lab], minlength=len(centres))
        rows = []
        for m, (counts, sums, sse) in enumerate(acc):
            for c in range(len(counts)):
                if counts[c] > 0:
                    rows.append((m, c, float(counts[c]), float(sse[c]), *sums[c].tolist()))
        yield pd.DataFrame(rows, columns=["model", "cluster", "n", "sse"] + [f"s{j}" for j in range(d)])

    return step


def _pass_over_rows(points: DataFrame, centres: list[np.ndarray]) -> pd.DataFrame:
    """``(model, cluster, n, sse, s0..)`` of every filled cluster, from one pass over ``points``."""
    d = len(points.columns)
    schema = "model int, cluster int, n double, sse double, " + ", ".join(f"s{j} double" for j in range(d))
    shared = points.sparkSession.sparkContext.broadcast(centres)
    sums = points.mapInPandas(_step(shared, d), schema).groupBy("model", "cluster")
    found = sums.agg(*[F.sum(c).alias(c) for c in ["n", "sse"] + [f"s{j}" for j in range(d)]]).toPandas()
    shared.unpersist()
    return found


def fit_kmeans(
    df: DataFrame,
    cols: list[str],
    ks: list[int],
    n_init: int = 100,
    max_iter: int = 300,
    seed: int = 0,
    key: str = "row_id",
) -> dict[int, KMeansModel]:
    """Best of ``n_init`` k-means starts for every k of ``ks`` over the rows of ``df``.

    ``df`` should be persisted by the caller: it is read once per iteration. ``key`` names the
    column that tells rows apart when candidates are drawn. A table without rows has no clusters.
    """
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in cols], F.col(key).alias("_key"))
    if rows.isEmpty():
        return {k: KMeansModel(k, np.zeros((0, len(cols))), 0.0, 0) for k in ks}
    means, weights = summarise(rows, cols, seed)
    rng = np.random.default_rng(seed)
    specs, centres = [], []
    for k in ks:
        # Single draws vary more, the best of several are better on average.
        seeds = (_kmeans_pp(means, weights, k, 1 + 2 * (i % 2), rng) for i in range(n_init))
        starts = [_lloyd_on_summary(means, weights, seed, max_iter) for seed in seeds]
        kept: list[tuple[float, np.ndarray]] = []
        for inertia, start in sorted(starts, key=lambda s: s[0]):
            # Starts that met at the same centres count once.
            if len(kept) < FINALISTS and all(inertia > other * (1 + 1e-6) for other, _ in kept):
                kept.append((inertia, start))
        specs += [k] * len(kept)
        centres += [start for _, start in kept]
    live = list(range(len(specs)))
    inertia = [np.inf] * len(specs)
    iterations = [0] * len(specs)
    filled = [False] * len(specs)
    settled = [False] * len(specs)
    points = rows.select(*cols)
    sums = [f"s{j}" for j in range(len(cols))]
    for it in range(max_iter + 1):
        if not live:
            break
        stats = _pass_over_rows(points, [centres[m] for m in live])
        still = []
        for pos, m in enumerate(live):
            part = stats[stats["model"] == pos]
            inertia[m] = float(part["sse"].sum())
            iterations[m] = it
            filled[m] = len(part) == len(centres[m])
            new = centres[m].copy()
            new[part["cluster"].to_numpy()] = part[sums].to_numpy() / part[["n"]].to_numpy()
            # Sums merged in a different order can differ in the last bits; smaller moves
            # than this mean the assignment no longer changes.
            moved = np.abs(new - centres[m]).max() > SHIFT_TOL * (1.0 + np.abs(centres[m]).max())
            centres[m] = new
            settled[m] = not moved
            if moved and it < max_iter:
                still.append(m)
        live = still
    # A start that was still moving at the iteration limit, or that ends with an empty cluster,
    # only counts when no other start does better in that respect.
    best: dict[int, KMeansModel] = {}
    best_rank: dict[int, tuple[bool, bool, float]] = {}
    for m, k in enumerate(specs):
        rank = (settled[m], filled[m], -inertia[m])
        if k not in best or rank > best_rank[k]:
            best_rank[k] = rank
            order = np.lexsort(centres[m].T[::-1])
            best[k] = KMeansModel(k, centres[m][order], inertia[m], iterations[m])
    return best


def nearest_centre(cols: list[str], centres: np.ndarray) -> Column:
    """0-based index of the nearest centre (squared Euclidean, lowest index on ties) as a
    column expression with the centres folded in as literals."""
    dists = []
    for c in centres:
        terms = [(F.col(f) - F.lit(float(v))) * (F.col(f) - F.lit(float(v))) for f, v in zip(cols, c)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        dists.append(total)
    best_idx = F.lit(0)
    best_val = dists[0]
    for i in range(1, len(dists)):
        closer = dists[i] < best_val
        best_idx = F.when(closer, F.lit(i)).otherwise(best_idx)
        best_val = F.least(best_val, dists[i])
    return best_idx


def total_inertia_k1(df: DataFrame, cols: list[str]) -> float:
    """Sum of squared distances to the mean (k = 1), from one aggregation of moments."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(cols):
        aggs += [F.sum(c).alias(f"s{i}"), F.sum(F.col(c) * F.col(c)).alias(f"q{i}")]
    row = df.agg(*aggs).first()
    n = row["n"]
    if not n:
        return 0.0
    return float(sum(row[f"q{i}"] - row[f"s{i}"] ** 2 / n for i in range(len(cols))))
