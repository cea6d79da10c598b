"""Cohort map outputs against NumPy on the same scaled rows."""

import numpy as np
import pytest

from soundframe.operators.pca import score_columns
from soundframe.plans import clustering
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=[True, False], ids=["flags", "numeric"])
def cmap(request, spark):
    catalogue = clustering.load_catalogue(spark, data_dir("sf0.001"))
    return clustering.CohortMap(catalogue, with_flags=request.param, k=2 if request.param else 3)


def test_loadings_and_variance_match_numpy(cmap):
    x = cmap.scaled.toPandas()[cmap.features].to_numpy(float)
    values, vectors = np.linalg.eigh(np.cov(x, rowvar=False, bias=True))
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    for j in range(2):
        v = vectors[:, j]
        mag = np.abs(v)
        first_largest = np.nonzero(mag >= mag.max() * (1 - 1e-9))[0][0]
        if v[first_largest] < 0:
            v = -v
        got = cmap.loadings().toPandas()
        got = got[got.component == j + 1].set_index("feature").loc[cmap.features, "loading"].to_numpy()
        assert np.allclose(got, v, atol=1e-8)
    ratios = cmap.variance().toPandas().sort_values("component")["variance_ratio"].to_numpy()
    assert np.allclose(ratios, (np.clip(values, 0, None) / values.sum())[:10], atol=1e-10)
    assert (np.diff(ratios) <= 1e-12).all() and ratios.sum() <= 1 + 1e-12


def test_scores_are_centred_projections(cmap):
    local = cmap.scaled.select(*cmap.features, *score_columns(cmap.pca, 2)).toPandas()
    x = local[cmap.features].to_numpy(float)
    scores = (x - x.mean(axis=0)) @ cmap.pca.components[:, :2]
    assert np.allclose(local[["pca_1", "pca_2"]].to_numpy(), scores, atol=1e-9)
    assert np.allclose(scores.mean(axis=0), 0, atol=1e-9)


def test_elbow_k1_is_total_squared_deviation(cmap):
    local = cmap.scaled.select(*score_columns(cmap.pca, 2)).toPandas().to_numpy(float)
    elbow = cmap.elbow().toPandas().set_index("k")["inertia"]
    assert elbow[1] == pytest.approx(((local - local.mean(axis=0)) ** 2).sum(), rel=1e-9)


def test_centroids_sizes_and_crosstab(cmap):
    labelled = cmap.labelled().toPandas()
    cents = cmap.centroids().toPandas().set_index("cluster")
    assert cents["size"].sum() == len(labelled)
    for name, row in cents.iterrows():
        members = labelled[labelled.cluster == name][cmap.features].to_numpy(float)
        assert np.allclose(row["centroid"], members.mean(axis=0), atol=1e-9)
    per_genre = labelled.groupby("genre").size().to_dict()
    assert per_genre == labelled.groupby("cohort").size().rename({"rap": "Rap", "kpop": "KPop"}).to_dict()
