from soundframe.session import broadcast_if_small, fresh_path, is_small, work_root


def test_size_check_stops_at_the_bound(spark):
    df = spark.range(1000)
    assert is_small(df, 1000)
    assert not is_small(df, 999)


def test_broadcast_only_below_the_bound(spark):
    small = broadcast_if_small(spark.range(10), 100)
    large = broadcast_if_small(spark.range(1000), 100)
    joined_small = spark.range(5).join(small, "id")
    joined_large = spark.range(5).join(large, "id")
    assert "broadcast" in joined_small._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in joined_large._jdf.queryExecution().analyzed().toString().lower()


def test_work_root_follows_the_session_setting(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert work_root(spark) == root
    a, b = fresh_path(spark, "t"), fresh_path(spark, "t")
    assert a != b and a.startswith(root)
