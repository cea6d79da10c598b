"""Principal components from one distributed pass of moments.

The covariance of d features needs only the count, the d sums and the d(d+1)/2 sums of
products. Spark computes them in a single aggregation (partial per task, then merged); the
d x d eigen-decomposition is model-sized and runs on the driver. Scores are then plain
column arithmetic with the loadings folded in as literals, inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class PcaFit:
    features: list[str]
    n: int
    mean: np.ndarray  # (d,)
    eigenvalues: np.ndarray  # (d,), decreasing, population covariance
    components: np.ndarray  # (d, d), column j is component j+1, unit length

    @property
    def variance_ratio(self) -> np.ndarray:
        total = self.eigenvalues.sum()
        return self.eigenvalues / total if total > 0 else np.zeros_like(self.eigenvalues)


# Loadings this close in magnitude count as tied for the sign rule.
SIGN_TIE = 1e-9


def _sign_index(v: np.ndarray) -> int:
    """The loading that decides a component's sign: the largest in magnitude; among loadings
    tied within ``SIGN_TIE`` (such as two indicator columns that always sum to 1), the first."""
    mag = np.abs(v)
    return int(np.nonzero(mag >= mag.max() * (1.0 - SIGN_TIE))[0][0])


def fit_pca(df: DataFrame, features: list[str]) -> PcaFit:
    """Eigen-decomposition of the population covariance of ``features`` over ``df``.

    Components are ordered by decreasing eigenvalue and signed so that each one's largest
    absolute loading is positive (the first of equally large ones)."""
    d = len(features)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(F.col(f)).alias(f"s{i}") for i, f in enumerate(features)]
    aggs += [
        F.sum(F.col(features[i]) * F.col(features[j])).alias(f"p{i}_{j}")
        for i in range(d)
        for j in range(i, d)
    ]
    row = df.agg(*aggs).first()
    n = int(row["n"])
    if n == 0:
        raise ValueError("no rows to fit")
    sums = np.array([row[f"s{i}"] for i in range(d)], dtype=np.float64)
    mean = sums / n
    prod = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            prod[i, j] = prod[j, i] = row[f"p{i}_{j}"]
    cov = prod / n - np.outer(mean, mean)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values = np.clip(values[order], 0.0, None)
    vectors = vectors[:, order]
    for j in range(d):
        if vectors[_sign_index(vectors[:, j]), j] < 0:
            vectors[:, j] = -vectors[:, j]
    return PcaFit(list(features), n, mean, values, vectors)


def score_columns(fit: PcaFit, k: int = 2, prefix: str = "pca_") -> list[Column]:
    """Centred scores on the first ``k`` components as column expressions."""
    cols = []
    for j in range(k):
        terms = [
            (F.col(f) - F.lit(float(fit.mean[i]))) * F.lit(float(fit.components[i, j]))
            for i, f in enumerate(fit.features)
        ]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        cols.append(total.alias(f"{prefix}{j + 1}"))
    return cols


def variance_table(fit: PcaFit, k: int = 10) -> list[tuple[int, float]]:
    """``(component, variance_ratio)`` for the first ``k`` components."""
    return [(j + 1, float(r)) for j, r in enumerate(fit.variance_ratio[:k])]


def loadings_table(fit: PcaFit, k: int = 2) -> list[tuple[int, str, float]]:
    """``(component, feature, loading)`` for the first ``k`` components."""
    return [
        (j + 1, f, float(fit.components[i, j])) for j in range(k) for i, f in enumerate(fit.features)
    ]
