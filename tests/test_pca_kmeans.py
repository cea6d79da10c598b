from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from soundframe.operators import kmeans
from soundframe.operators.kmeans import fit_kmeans, nearest_centre, total_inertia_k1
from soundframe.operators.pca import fit_pca, score_columns
from soundframe.plans import clustering
from tests.conftest import data_dir

POINTS = [(0, 0.0, 0.0), (1, 0.0, 2.0), (2, 10.0, 0.0), (3, 10.0, 2.0)]


@pytest.fixture
def square(spark):
    return spark.createDataFrame(POINTS, "row_id long, x double, y double")


def test_pca_on_four_points(square):
    fit = fit_pca(square, ["x", "y"])
    assert np.allclose(fit.variance_ratio, [25 / 26, 1 / 26])
    assert np.allclose(np.abs(fit.components), np.eye(2))
    assert (fit.components.max(axis=0) > 0).all()


def test_kmeans_finds_the_optimum_and_exact_k1(square):
    assert total_inertia_k1(square, ["x", "y"]) == pytest.approx(104.0)
    model = fit_kmeans(square, ["x", "y"], [2], n_init=10, seed=0)[2]
    assert model.inertia == pytest.approx(4.0)
    assert np.allclose(model.centres, [[0.0, 1.0], [10.0, 1.0]])
    labels = [r[0] for r in square.select(nearest_centre(["x", "y"], model.centres)).collect()]
    assert labels == [0, 0, 1, 1]


def test_pca_matches_numpy_on_the_cohorts(spark):
    cmap = clustering.CohortMap(clustering.load_catalogue(spark, data_dir("sf0.001")), with_flags=True, k=2)
    local = cmap.scaled.toPandas()[cmap.features].to_numpy(float)
    cov = np.cov(local, rowvar=False, bias=True)
    values = np.sort(np.linalg.eigvalsh(cov))[::-1]
    assert np.allclose(cmap.pca.variance_ratio, values / values.sum(), atol=1e-10)


def test_cluster_map_is_a_fixed_point(spark):
    cmap = clustering.CohortMap(clustering.load_catalogue(spark, data_dir("sf0.001")), with_flags=False, k=3)
    labelled = cmap.labelled().toPandas()
    x = labelled[cmap.features].to_numpy(float)
    labels = labelled["cluster"].to_numpy()
    names = sorted(set(labels))
    assert len(names) == 3
    means = np.array([x[labels == n].mean(axis=0) for n in names])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = np.array([names.index(n) for n in labels])
    assert (d[np.arange(len(x)), own] <= d.min(axis=1) + 1e-9).all()
    elbow = cmap.elbow().toPandas().sort_values("k")
    assert elbow["k"].tolist() == list(range(1, 10))
    assert (elbow["inertia"] <= elbow["inertia"].iloc[0] + 1e-9).all()


def numpy_inertia(points, k, starts):
    """The best of many plain k-means runs on all points."""
    rng, best = np.random.default_rng(7), np.inf
    for _ in range(starts):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(100):
            distance = ((points[:, None] - centres) ** 2).sum(axis=2)
            label = distance.argmin(axis=1)
            centres = np.array([points[label == j].mean(axis=0) if (label == j).any() else centres[j] for j in range(k)])
        best = min(best, distance.min(axis=1).sum())
    return best


def test_elbow_is_close_to_the_best_of_many_runs(spark):
    cmap = clustering.CohortMap(clustering.load_catalogue(spark, data_dir("sf0.001")), with_flags=False, k=3)
    points = cmap.scaled.select(*score_columns(cmap.pca, 2)).toPandas().to_numpy(float)
    for k, inertia in cmap.elbow().where("k > 1").collect():
        assert inertia <= 1.01 * numpy_inertia(points, k, 100), k


def test_kmeans_draws_from_every_part_of_the_table(spark):
    # One far group of ten rows at the end of 60,000: a sample of rows would often miss it.
    rows = spark.range(60_000, numPartitions=6).selectExpr("id", "id % 100 / 100 + if(id >= 59990, 50, 0) as x", "double(id % 7) / 7 as y")
    model = fit_kmeans(rows.persist(), ["x", "y"], [2], key="id")[2]
    assert np.allclose(model.centres[1], rows.where("x > 40").selectExpr("avg(x)", "avg(y)").first())


def test_kmeans_without_rows(spark):
    model = fit_kmeans(spark.createDataFrame([], "row_id long, x double"), ["x"], [3])[3]
    assert len(model.centres) == 0 and model.inertia == 0


def test_distances_of_large_batches_are_held_in_pieces(monkeypatch):
    sizes = []
    distances = kmeans.squared_distances
    monkeypatch.setattr(kmeans, "squared_distances", lambda x, c: sizes.append(len(x)) or distances(x, c))
    points = np.random.default_rng(0).random((5000, 2))
    centres = np.array([[0.2, 0.5], [0.8, 0.5]])
    step = kmeans._step(SimpleNamespace(value=[centres]), 2)
    (found,) = step(iter([pd.DataFrame(points), pd.DataFrame(points[:0])]))
    nearest = distances(points, centres)
    assert max(sizes) <= 1024 and sum(sizes) == 5000
    assert found["n"].tolist() == np.bincount(nearest.argmin(axis=1)).tolist()
    assert found["sse"].sum() == pytest.approx(nearest.min(axis=1).sum())
