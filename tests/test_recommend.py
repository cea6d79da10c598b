from types import SimpleNamespace

import numpy as np
import pandas as pd

from soundframe.operators import recommend
from soundframe.operators.blocks import compare_in_blocks
from soundframe.operators.charts import interaction_counts
from soundframe.plans import charts
from soundframe.plans.charts import load_charts
from tests.conftest import data_dir


def test_label_codes_by_pair_frequency_then_text(spark):
    pairs = spark.createDataFrame([(2, "a"), (10, "a"), (7, "a"), (7, "b")], "position int, track string")
    got = {r.position: r.label_index for r in recommend.label_codes(pairs, "position").collect()}
    assert got == {7: 0, 10: 1, 2: 2}


def test_recommender_laws(spark):
    rec = recommend.ChartRecommender(load_charts(spark, data_dir("sf0.001")))
    factors = rec.factors().toPandas()
    assert factors["factors"].map(len).eq(10).all()
    assert all(np.isfinite(np.asarray(f)).all() for f in factors["factors"])
    users = {r.id: np.asarray(r.factors, float) for r in factors[factors.side == "position"].itertuples()}
    items = {r.id: np.asarray(r.factors, float) for r in factors[factors.side == "track"].itertuples()}

    preds = rec.heldout_predictions().toPandas()
    test_pairs = rec.test.count()
    assert len(preds) == test_pairs
    for r in preds.itertuples():
        if r.position_index in users and r.track_index in items:
            assert abs(r.prediction - users[r.position_index] @ items[r.track_index]) < 1e-3 * max(1, abs(r.prediction))
        else:
            assert r.prediction is None or np.isnan(r.prediction)
    rmse = rec.heldout_rmse().first()
    assert rmse.scored_pairs + rmse.cold_pairs == test_pairs

    top = rec.top_tracks(10).toPandas()
    item_ids = np.array(sorted(items))
    item_mat = np.stack([items[i] for i in item_ids])
    pos_codes = {r.position: r.position_index for r in rec.users.collect()}
    track_codes = {r.track: r.track_index for r in rec.items.collect()}
    for position, group in top.groupby("position"):
        u = pos_codes[position]
        scores = (item_mat @ users[u]).astype(np.float32)
        order = np.lexsort((item_ids, -scores))[:10]
        want = item_ids[order].tolist()
        got = [track_codes[t] for t in group.sort_values("rank")["track"]]
        assert got == want
    assert set(top["position"]) == {p for p, c in pos_codes.items() if c in users}


def test_split_is_disjoint_and_exhaustive(spark):
    pairs = interaction_counts(load_charts(spark, data_dir("sf0.001")))
    split = recommend.split_pairs(pairs)
    assert split.count() == pairs.count()
    assert set(r.part for r in split.select("part").distinct().collect()) == {"train", "test"}


def test_training_error_beats_the_mean(spark):
    rec = recommend.ChartRecommender(load_charts(spark, data_dir("sf0.001")))
    scored = recommend.predict_pairs(rec.model, rec.train).toPandas()
    err = scored["prediction"].astype(float) - scored["count"].astype(float)
    base = scored["count"].astype(float) - scored["count"].astype(float).mean()
    assert np.sqrt((err**2).mean()) < np.sqrt((base**2).mean())


def test_small_blocks_give_the_same_top_k(spark):
    rec = recommend.ChartRecommender(load_charts(spark, data_dir("sf0.001")))
    whole = {tuple(r) for r in recommend.top_k_items(rec.model, 10).collect()}
    cut = {tuple(r) for r in recommend.top_k_items(rec.model, 10, block_rows=7).collect()}
    assert whole == cut


def test_users_only_meet_items_that_can_reach_their_best(spark, monkeypatch):
    rng = np.random.default_rng(0)
    users, items = rng.normal(size=(20, 4)), rng.normal(size=(300, 4))
    items[40:] /= 1000
    table = lambda rows: spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "id int, features array<float>")
    asked = []

    def compare(asking, *others):
        asked.append(asking.count())
        return compare_in_blocks(asking, *others)

    monkeypatch.setattr(recommend, "compare_in_blocks", compare)
    found = recommend.top_k_items(SimpleNamespace(userFactors=table(users), itemFactors=table(items)), 3, block_rows=40)
    best = np.argsort(-(users @ items.T), axis=1)[:, :3]
    assert {(r.user, r.rank, r.item) for r in found.collect()} == {(u, n + 1, i) for u, row in enumerate(best.tolist()) for n, i in enumerate(row)}
    assert asked == [0]


def test_seen_items_do_not_count_as_reached(spark):
    """A user who has had all items with long factors still gets the best of the others."""
    table = lambda rows: spark.createDataFrame(rows, "id int, features array<float>")
    items = table([(i, [100.0 if i < 5 else 1.0 + i / 100]) for i in range(30)])
    model = SimpleNamespace(userFactors=table([(0, [1.0]), (1, [2.0])]), itemFactors=items)
    seen = spark.createDataFrame([(0, i) for i in range(5)], "user int, item int")
    found = recommend.top_k_items(model, 2, seen, block_rows=5).collect()
    assert {(r.user, r.rank, r.item) for r in found} == {(0, 1, 29), (0, 2, 28), (1, 1, 0), (1, 2, 1)}


def test_only_items_of_levels_asked_for_travel(spark, monkeypatch):
    """Items too short for any user's best stay where they are."""
    table = lambda rows: spark.createDataFrame(rows, "id int, features array<float>")
    items = table([(i, [100.0, 0.5] if i < 5 else [0.0, 1.0 + i / 100 if i < 15 else 0.001]) for i in range(300)])
    held = []

    def compare(asking, others, *rest):
        held.append(others.count())
        return compare_in_blocks(asking, others, *rest)

    monkeypatch.setattr(recommend, "compare_in_blocks", compare)
    model = SimpleNamespace(userFactors=table([(0, [0.0, 1.0]), (1, [1.0, 0.0])]), itemFactors=items)
    found = recommend.top_k_items(model, 2, block_rows=5).collect()
    assert {(r.user, r.rank, r.item) for r in found} == {(0, 1, 14), (0, 2, 13), (1, 1, 0), (1, 2, 1)}
    assert held == [10]


def test_tiny_ratings_cold_user_and_short_lists(spark):
    train = spark.createDataFrame(
        [(0, 0, 1), (0, 1, 2), (1, 1, 3), (1, 2, 1)], "position_index int, track_index int, count bigint"
    )
    model = recommend.fit_als(train)
    pairs = spark.createDataFrame([(9, 1, 1), (0, 2, 1)], "position_index int, track_index int, count bigint")
    preds = {r.position_index: r.prediction for r in recommend.predict_pairs(model, pairs).collect()}
    assert preds[9] is None and preds[0] is not None
    top = recommend.top_k_items(model, 10).toPandas()
    assert top.groupby("user").size().to_dict() == {0: 3, 1: 3}
    assert (top.groupby("user")["rank"].apply(list) == pd.Series({0: [1, 2, 3], 1: [1, 2, 3]})).all()


def test_ranks_are_compared_on_the_same_pairs(spark):
    rows = charts.als_rank_sweep(spark, data_dir("sf0.001")).collect()
    assert sorted(r["rank"] for r in rows) == [5, 10, 20]
    assert len({(r["scored_pairs"], r["cold_pairs"]) for r in rows}) == 1
    assert all(r["rmse"] > 0 for r in rows)
