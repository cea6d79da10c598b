import numpy as np
import pyarrow as pa

from soundframe.operators import features, similarity
from soundframe.operators.blocks import compare_in_blocks
from soundframe.plans.catalogue import load_catalogue
from soundframe.sources.catalogue import NUMERIC_FEATURES
from tests.conftest import data_dir
from tests.helpers import typed_catalogue

HAND = [
    dict(row_id=1, title="a", artist="x", genre="rap", danceability=0.0, energy=10.0, instrumentalness=4.0),
    dict(row_id=2, title="it's b", artist="x", genre="rap", danceability=10.0, energy=10.0, instrumentalness=4.0),
    dict(row_id=3, title="c", artist="y", genre="pop", danceability=10.0, energy=30.0, instrumentalness=4.0),
    dict(row_id=4, title="d", artist="z", genre="pop", danceability=5.0, energy=20.0, instrumentalness=4.0),
]


def test_hand_computed_neighbours(spark):
    cat = typed_catalogue(spark, HAND)
    got = {r.row_id: (r.neighbour_row_id, round(r.cosine, 6)) for r in similarity.all_songs_nearest_neighbour(cat).collect()}
    assert got == {1: (2, 0.816497), 2: (1, 0.816497), 3: (4, 0.632456), 4: (3, 0.632456)}


def test_lookup_is_case_insensitive_and_unknown_gives_nothing(spark):
    cat = typed_catalogue(spark, HAND)
    # Made-up requests for the test.
    lookups = spark.createDataFrame(
        [(10, "IT'S B", "x"), (11, "nope", "x"), (12, "a ", "x")], "lookup_id long, title string, artist string"
    )
    got = [tuple(r) for r in similarity.nearest_song_lookup(cat, lookups).collect()]
    assert [(g[0], g[1], g[2], g[3], g[4], round(g[5], 6)) for g in got] == [(10, 2, 1, "a", "x", 0.816497)]


def _dense_brute_force(corpus):
    x = corpus[list(NUMERIC_FEATURES)].to_numpy(float)
    lo, hi = x.min(axis=0), x.max(axis=0)
    span = np.where(hi > lo, hi - lo, 1.0)
    x = np.where(hi > lo, (x - lo) / span, 0.0)
    blocks = [x]
    for col in ("artist", "genre"):
        levels = sorted(corpus[col].unique())
        onehot = (corpus[col].to_numpy()[:, None] == np.array(levels)[None, :]).astype(float)
        blocks.append(onehot if len(levels) > 1 else np.zeros_like(onehot))
    v = np.hstack(blocks)
    norms = np.linalg.norm(v, axis=1)
    cos = (v @ v.T) / np.outer(norms, norms)
    np.fill_diagonal(cos, -np.inf)
    cos = np.round(cos, 9)
    ids = corpus["row_id"].to_numpy()
    out = {}
    for i in range(len(ids)):
        best = cos[i].max()
        if best > 0:
            out[ids[i]] = (ids[cos[i] == best].min(), best)
    return out


def test_all_songs_match_dense_brute_force(spark):
    cat = load_catalogue(spark, data_dir("sf0.001"))
    corpus = features.similarity_corpus(cat).toPandas()
    want = _dense_brute_force(corpus)
    got = {r.row_id: (r.neighbour_row_id, r.cosine) for r in similarity.all_songs_nearest_neighbour(cat).collect()}
    assert set(got) == set(want)
    for k, (nb, c) in want.items():
        assert got[k][0] == nb
        assert abs(got[k][1] - c) < 1e-9


def test_small_blocks_give_the_same_answer(spark):
    cat = load_catalogue(spark, data_dir("sf0.001"))
    corpus, c = similarity.corpus_vectors(cat)
    whole = {tuple(r) for r in similarity.nearest_neighbours(corpus, c, corpus).collect()}
    cut = {tuple(r) for r in similarity.nearest_neighbours(corpus, c, corpus, block_rows=7).collect()}
    assert whole == cut


def test_songs_without_shared_labels(spark):
    # Every artist and genre is different, so only the last step can find neighbours.
    rows = [dict(row_id=i, title="t", artist=f"a{i}", genre=f"g{i}", energy=float(i), valence=float(i % 3)) for i in range(12)]
    cat = typed_catalogue(spark, rows)
    want = _dense_brute_force(features.similarity_corpus(cat).toPandas())
    assert {r.row_id: (r.neighbour_row_id, r.cosine) for r in similarity.all_songs_nearest_neighbour(cat).collect()} == want


def test_rows_of_rare_keys_meet_few_others(spark):
    def pairs(asking, held):
        return pa.RecordBatch.from_arrays([pa.array([len(asking["id"]) * len(held["id"])])], ["pairs"])

    rows = spark.range(4000).selectExpr("id key", "id")
    compared = compare_in_blocks(rows, rows, pairs, "pairs long").groupBy().sum("pairs").first()[0]
    assert 4000 <= compared <= 4000 * 600


def test_songs_of_one_genre_and_of_many_are_compared_alike():
    """A block of songs that all share a label, and the same songs among others, give the true best."""
    rng = np.random.default_rng(5)
    x = rng.integers(0, 3, (300, 4)) / 2.0  # few values, so that many songs tie
    songs = {"id": rng.permutation(300), "x": x, "length": np.sqrt((x**2).sum(axis=1)), "a": np.arange(300), "g": np.zeros(300, int)}
    whole = similarity.best_cosines(2.0, 1)(songs, songs).to_pydict()
    assert whole == similarity.best_cosines(2.0, 2)(songs, songs).to_pydict()
    cos = np.round((x @ x.T + 1) / np.outer(*[np.sqrt(songs["length"] ** 2 + 2)] * 2), 9)
    np.fill_diagonal(cos, -np.inf)
    assert whole["neighbour"] == [songs["id"][row == row.max()].min() for row in cos]
