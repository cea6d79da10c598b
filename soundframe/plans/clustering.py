"""Cohort maps: the rap and k-pop cohorts scaled together, projected on principal components
and split by k-means. Two variants: genre flags used as features (k = 2), or held out and
used only as labels (k = 3)."""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundframe.operators import features
from soundframe.operators.kmeans import (
    KMeansModel,
    fit_kmeans,
    nearest_centre,
    total_inertia_k1,
)
from soundframe.operators.pca import PcaFit, fit_pca, loadings_table, score_columns, variance_table
from soundframe.plans.catalogue import load_catalogue
from soundframe.sources.catalogue import NUMERIC_FEATURES

FLAG_FEATURES = ("is_rap", "is_kpop")
ELBOW_KS = list(range(2, 10))
N_INIT = 100
MAX_ITER = 300


class CohortMap:
    """One cohort map; fitted pieces are computed on first use and reused."""

    def __init__(self, catalogue: DataFrame, with_flags: bool, k: int, seed: int = 0):
        self.features = list(NUMERIC_FEATURES) + (list(FLAG_FEATURES) if with_flags else [])
        self.k = k
        self.seed = seed
        cohorts = features.rap_kpop_cohorts(catalogue)
        bounds = features.minmax_bounds(cohorts, self.features)
        self.scaled = cohorts.select("cohort", "row_id", *features.scaled_columns(bounds))

    @cached_property
    def pca(self) -> PcaFit:
        return fit_pca(self.scaled, self.features)

    @cached_property
    def clusters(self) -> KMeansModel:
        data = self.scaled.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return fit_kmeans(data, self.features, [self.k], N_INIT, MAX_ITER, self.seed)[self.k]
        finally:
            data.unpersist()

    def labelled(self) -> DataFrame:
        """Scaled rows with ``cluster`` ('Cluster 1'.., by sorted centre) and ``genre``."""
        idx = nearest_centre(self.features, self.clusters.centres)
        return self.scaled.withColumns(
            {
                "cluster": F.concat(F.lit("Cluster "), (idx + 1).cast("string")),
                "genre": F.when(F.col("cohort") == "rap", "Rap").otherwise("KPop"),
            }
        )

    def cluster_map(self) -> DataFrame:
        return self.labelled().select(
            "cohort", "row_id", *score_columns(self.pca, 2), "cluster", "genre"
        )

    def variance(self, k: int = 10) -> DataFrame:
        spark = self.scaled.sparkSession
        return spark.createDataFrame(variance_table(self.pca, k), "component int, variance_ratio double")

    def loadings(self, k: int = 2) -> DataFrame:
        spark = self.scaled.sparkSession
        return spark.createDataFrame(loadings_table(self.pca, k), "component int, feature string, loading double")

    def elbow(self) -> DataFrame:
        """Inertia for k = 1..9 on the two principal component scores."""
        spark = self.scaled.sparkSession
        points = self.scaled.select("row_id", *score_columns(self.pca, 2)).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            cols = ["pca_1", "pca_2"]
            rows = [(1, total_inertia_k1(points, cols))]
            fitted = fit_kmeans(points, cols, ELBOW_KS, N_INIT, MAX_ITER, self.seed)
            rows += [(k, fitted[k].inertia) for k in ELBOW_KS]
        finally:
            points.unpersist()
        return spark.createDataFrame(rows, "k int, inertia double")

    def centroids(self) -> DataFrame:
        """Size and mean scaled vector of each cluster, from the assigned rows."""
        labelled = self.labelled()
        return labelled.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("size"),
            F.array(*[F.avg(f) for f in self.features]).alias("centroid"),
        )


def _flagged(spark: SparkSession, tables_dir: str) -> CohortMap:
    return CohortMap(load_catalogue(spark, tables_dir), with_flags=True, k=2)


def _numeric(spark: SparkSession, tables_dir: str) -> CohortMap:
    return CohortMap(load_catalogue(spark, tables_dir), with_flags=False, k=3)


def rap_kpop_cluster_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort map with genre flags as features: two PCA scores and two clusters."""
    return _flagged(spark, tables_dir).cluster_map()


def rap_kpop_cluster_map_unflagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort map on numeric features only: two PCA scores and three clusters."""
    return _numeric(spark, tables_dir).cluster_map()


def rap_kpop_pca_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variance share of the first ten components, flags included."""
    return _flagged(spark, tables_dir).variance()


def rap_kpop_pca_variance_unflagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variance share of the first ten components, numeric features only."""
    return _numeric(spark, tables_dir).variance()


def rap_kpop_pca_loadings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadings of the first two components, flags included."""
    return _flagged(spark, tables_dir).loadings()


def rap_kpop_kmeans_elbow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means inertia for k = 1..9 on the flag-including PCA scores."""
    return _flagged(spark, tables_dir).elbow()


def rap_kpop_kmeans_elbow_unflagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means inertia for k = 1..9 on the numeric-only PCA scores."""
    return _numeric(spark, tables_dir).elbow()


def rap_kpop_cluster_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and mean scaled vector of the two flag-including clusters."""
    return _flagged(spark, tables_dir).centroids()


def cluster_genre_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (map, cluster, genre) for both cohort maps."""
    parts = []
    for name, cmap in (("flags", _flagged(spark, tables_dir)), ("numeric", _numeric(spark, tables_dir))):
        parts.append(
            cmap.labelled()
            .groupBy("cluster", "genre")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("map"), "cluster", "genre", "rows")
        )
    return parts[0].unionByName(parts[1])
