from soundframe.__main__ import jobs


def test_every_job_is_listed_and_documented():
    found = jobs()
    assert {"top_song_per_decade", "chart_position_recommendations", "rap_kpop_cluster_map"} <= set(found)
    assert not [name for name, fn in found.items() if not (fn.__doc__ or "").strip()]
    assert not [name for name in found if name.startswith("load_")]
