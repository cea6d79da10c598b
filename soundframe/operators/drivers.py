"""How strongly each sound feature goes with popularity."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundframe.operators.features import complete_rows
from soundframe.sources.catalogue import NUMERIC_FEATURES

TARGET = "popularity"


def popularity_drivers(catalogue: DataFrame) -> DataFrame:
    """``(feature, correlation, weight)`` over rows with a popularity and all features.

    ``correlation`` looks at the feature alone; ``weight`` is its coefficient in the best linear
    combination of all features, with every column standardised. A constant feature has null for both and
    stays out of the combination; all are null if popularity is constant or there are no rows.

    Two aggregations over the rows; only one number for each pair of columns reaches the driver.
    """
    columns = [TARGET, *NUMERIC_FEATURES]
    rows = complete_rows(catalogue, columns).where(" and ".join(f"abs({c}) < double('inf')" for c in columns))
    stats = rows.agg(*(f(c).alias(f"{name}_{c}") for c in columns for name, f in (("mean", F.avg), ("dev", F.stddev_pop), ("low", F.min), ("high", F.max)))).first()
    varied = [c for c in columns if stats[f"low_{c}"] != stats[f"high_{c}"]]
    found = {}
    if TARGET in varied and len(varied) > 1:
        # Standardised before they are multiplied, so that large values don't swamp small differences.
        scaled = rows.select(*(((F.col(c) - stats[f"mean_{c}"]) / stats[f"dev_{c}"]).alias(c) for c in varied))
        pairs = [(i, j) for i in range(len(varied)) for j in range(i, len(varied))]
        products = scaled.agg(*(F.avg(F.col(varied[i]) * F.col(varied[j])) for i, j in pairs)).first()
        matrix = np.zeros((len(varied),) * 2)
        for (i, j), value in zip(pairs, products, strict=True):
            matrix[i, j] = matrix[j, i] = value
        weights = np.linalg.lstsq(matrix[1:, 1:], matrix[1:, 0], rcond=None)[0]
        found = {c: (float(r), float(w)) for c, r, w in zip(varied[1:], matrix[1:, 0], weights, strict=True)}
    result = [(c, *found.get(c, (None, None))) for c in NUMERIC_FEATURES]
    return catalogue.sparkSession.createDataFrame(result, "feature string, correlation double, weight double")
