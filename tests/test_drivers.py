import numpy as np

from soundframe.operators.drivers import popularity_drivers
from soundframe.plans import catalogue
from soundframe.sources.catalogue import NUMERIC_FEATURES
from tests.conftest import data_dir
from tests.helpers import typed_catalogue


def test_weights_match_least_squares(spark):
    rows = catalogue.load_catalogue(spark, data_dir("sf0.001")).select("popularity", *NUMERIC_FEATURES).toPandas().dropna()
    scaled = ((rows - rows.mean()) / rows.std(ddof=0)).to_numpy()
    weights = np.linalg.lstsq(scaled[:, 1:], scaled[:, 0], rcond=None)[0]
    found = catalogue.popularity_drivers(spark, data_dir("sf0.001")).toPandas().set_index("feature").loc[list(NUMERIC_FEATURES)]
    assert np.allclose(found["correlation"], scaled[:, 1:].T @ scaled[:, 0] / len(rows), atol=1e-9)
    assert np.allclose(found["weight"], weights, atol=1e-8)


def test_constant_columns_and_empty_tables(spark):
    rows = [dict(row_id=i, popularity=float(i), energy=float(i * i)) for i in range(5)]
    found = {r.feature: (r.correlation, r.weight) for r in popularity_drivers(typed_catalogue(spark, rows)).collect()}
    assert len(found) == 12 and found["tempo"] == (None, None) and 0.9 < found["energy"][0] < 1 and np.isclose(*found["energy"])
    for few in ([], [dict(row_id=1, popularity=2.0)]):
        assert {tuple(r)[1:] for r in popularity_drivers(typed_catalogue(spark, few)).collect()} == {(None, None)}
