import numpy as np

from soundframe.operators import listening
from soundframe.plans import listening as plans
from soundframe.sources import write_table
from tests.conftest import data_dir

LISTENS = "listen_id long, listener_id long, uri string"


def test_recommendations_are_the_best_scores(spark):
    tables = data_dir("sf0.001")
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    pairs = listening.coded_pairs(listening.play_counts(read("listens")))
    model = listening.fit_pairs(pairs)
    found = plans.listener_recommendations(spark, tables).toPandas()
    local = pairs.toPandas()
    users, items = local.groupby("user")["listener_id"].first(), local.groupby("item")["uri"].first()
    plays = local.set_index(["listener_id", "uri"])["count"].to_dict()
    factors = lambda table: {r.id: np.array(r.features, float) for r in table.collect()}
    u, v = factors(model.userFactors), factors(model.itemFactors)
    names = listening.track_names(read("catalogue_tracks"), read("song_catalogue")).toPandas().set_index("uri")
    assert set(found["listener_id"]) == set(users)
    for user, listener in users.items():
        scores = {i: np.float32(sum(u[user] * f)) for i, f in v.items()}
        part = found[found["listener_id"] == listener].sort_values("rank")
        assert part["rank"].tolist() == list(range(1, 11))
        best = sorted(scores.values(), reverse=True)[:10]
        assert np.allclose(part["score"], best, rtol=1e-5)
        for row in part.itertuples():
            assert row.plays == plays.get((listener, row.uri), 0)
            assert row.uri not in names.index or row.title == names.title[row.uri] or row.title is None
    assert set(found["uri"]) <= set(items)
    error = lambda guess: np.sqrt(np.mean([(guess(r) - r.count_) ** 2 for r in local.rename(columns={"count": "count_"}).itertuples()]))
    mean = local["count"].mean()
    assert error(lambda r: u[r.user] @ v[r.item]) < error(lambda r: mean)


def test_hit_rate_against_plain_python(spark):
    listens = spark.read.parquet(f"{data_dir('sf0.001')}/listens.parquet")
    pairs = listening.play_counts(listens).withColumn("f", listening.keyed_fraction("split", "listener_id", "uri")).toPandas()
    train, test = ({k: set(g["uri"]) for k, g in part.groupby("listener_id")} for part in (pairs[pairs.f < 0.5], pairs[pairs.f >= 0.5]))
    tested = set(train) & set(test)
    count = pairs[pairs.f < 0.5].groupby("uri").size()
    popular = sorted(count.index, key=lambda t: (-count[t], t))
    hits = sum(len(set([t for t in popular if t not in train[u]][:10]) & test[u]) for u in tested)
    row = listening.recommendation_hit_rate(listens).first()
    assert (row.listeners, row.test_pairs, row.popular_hits) == (len(tested), sum(len(test[u]) for u in tested), hits)
    assert row.popular_recall == hits / row.test_pairs and 0 <= row.model_hits <= row.test_pairs


def test_histories_without_pairs(spark):
    # Made-up plays without a listener or a track.
    listens = spark.createDataFrame([(1, None, "a"), (2, 5, None)], LISTENS)
    tracks = spark.createDataFrame([], "row_id long, uri string")
    songs = spark.createDataFrame([], "row_id long, title string, artist string")
    assert not listening.listener_recommendations(listens, tracks, songs).collect()
    assert tuple(listening.recommendation_hit_rate(listens).first()) == (0, 0, 0, None, 0, None)


def test_pairs_are_dealt_to_train_and_test_once(spark, monkeypatch):
    """The fit and every count read one written table of pairs, not the hash of listener and track again."""
    written = []

    def write(df, path):
        written.append(df.columns)
        return write_table(df, path)

    monkeypatch.setattr(listening, "write_table", write)
    listens = spark.createDataFrame([(i, i % 7, f"t{i % 11}") for i in range(77)], LISTENS)
    row = listening.recommendation_hit_rate(listens).first()
    assert written == [["user", "item", "count", "in_train"]]
    assert row.listeners == 7 and row.test_pairs > 0
