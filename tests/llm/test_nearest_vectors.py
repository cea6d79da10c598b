"""Nearest vectors against all inner products, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from soundframe.llm import nearest_vectors


def expected_neighbours(ids, vectors, query, count):
    scores = np.array(vectors, np.float64) @ np.array(vectors[ids.index(query)], np.float64)
    return sorted((-round(s, 9), i) for s, i in zip(scores, ids, strict=True) if i != query)[:count]


@pytest.mark.parametrize(("kind", "size"), [("float", 24), ("double", 3)])
def test_recall_and_exact_scores(spark, monkeypatch, kind, size):
    monkeypatch.setattr(nearest_vectors, "CELL_ROWS", 60)
    monkeypatch.setattr(nearest_vectors, "SAMPLE", 900)
    random = np.random.default_rng(6)
    vectors = random.standard_normal((1500, size)) * random.uniform(0.5, 2, (1500, 1))
    vectors[100:400] = vectors[7]  # a large group of copies
    vectors = vectors.astype(np.float32 if kind == "float" else float)
    ids = [int(i) for i in random.permutation(5000)[:1500]]
    odd = [None, [0.0] * size, [None] * size, [float("nan")] * size, [float("inf")] * size, [], [1.0]]
    rows = [(i, v.tolist(), 1) for i, v in zip(ids, vectors, strict=True)] + [(20 * (300 + i), v, 1) for i, v in enumerate(odd)]
    rows += rows[:30]  # repeated rows
    table = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>, rank int").repartition(3)
    found = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 20 == 0).toPandas()
    assert set(found["query_id"]) == {i for i in ids if i % 20 == 0}
    hits = 0
    for query, part in found.groupby("query_id"):
        part = part.sort_values("rank")
        assert part["rank"].tolist() == list(range(1, 21)) and part["vec_id"].nunique() == 20 and query not in set(part["vec_id"])
        exact = vectors[[ids.index(i) for i in part["vec_id"]]].astype(float) @ vectors[ids.index(query)].astype(float)
        assert np.allclose(part["score"], exact, rtol=1e-12)
        assert sorted(zip(-part["score"], part["vec_id"], strict=True)) == list(zip(-part["score"], part["vec_id"], strict=True))
        hits += len(set(part["vec_id"]) & {i for _, i in expected_neighbours(ids, vectors, query, 20)})
    assert hits >= 0.93 * len(found)


def test_small_tables(spark):
    schema = "vec_id long, embedding array<float>"
    near = lambda rows: {tuple(r) for r in nearest_vectors.nearest_vectors(spark.createDataFrame(rows, schema), F.col("vec_id") % 20 == 0).collect()}
    assert near([]) == set() and near([(1, [1.0])]) == set() and near([(20, [1.0])]) == set()
    assert near([(20, [1.0, 2.0]), (3, [2.0, 0.0]), (40, [2.0, 0.0])]) == {
        (20, 1, 3, 2.0), (20, 2, 40, 2.0), (40, 1, 3, 4.0), (40, 2, 20, 2.0),
    }
