"""Feed streams over a small feed folder written by the test, checked against batch answers."""

import datetime
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from soundframe import session
from soundframe.operators.charts import interaction_counts
from soundframe.sources.charts import CHART_SCHEMA
from soundframe.streaming import chart_feed, ingest_feed, running_table

D = datetime.date
T = datetime.datetime

# Made-up feed rows for the test: a late row, an exact repeat, a re-delivery with a newer
# arrival time, rows missing position / track / date / country.
ROWS = [
    (1, "a", D(2020, 1, 1), "us", "u1", T(2020, 1, 2, 1)),
    (1, "a", D(2020, 1, 1), "us", "u1", T(2020, 1, 2, 1)),
    (2, "b", D(2020, 1, 1), "gb", "u2", T(2020, 1, 2, 2)),
    (1, "a", D(2020, 1, 2), "us", "u1", T(2020, 1, 3, 1)),
    (None, "c", D(2020, 1, 2), "us", "u3", T(2020, 1, 3, 2)),
    (3, None, D(2020, 1, 2), "us", None, T(2020, 1, 3, 3)),
    (2, "b", D(2020, 1, 1), "gb", "u2", T(2020, 1, 9, 1)),
    (4, "d", None, None, None, T(2020, 1, 9, 2)),
    (5, "a", D(2020, 1, 1), None, "u1", T(2020, 1, 20, 0)),
]


@pytest.fixture(scope="module")
def feed_dir(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    df = spark.createDataFrame(ROWS, CHART_SCHEMA)
    # Three files, in arrival order, so the streams see three micro-batches.
    for i, (lo, hi) in enumerate([(0, 3), (3, 6), (6, 9)]):
        spark.createDataFrame(ROWS[lo:hi], CHART_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    flat = tempfile.mkdtemp(prefix="feed-flat-")
    for i in range(3):
        src = os.path.join(folder, f"part{i}")
        for name in sorted(os.listdir(src)):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(flat, f"{i}-{name}"))
    return flat, df


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_ingest_keeps_every_clean_row(spark, feed_dir):
    folder, df = feed_dir
    got = ingest_feed(spark, folder)
    want = df.where(F.col("position").isNotNull() & F.col("track").isNotNull()).select("position", "track", "loaded_at")
    assert _rows(got) == _rows(want)


def test_running_counts_equal_batch_counts(spark, feed_dir):
    folder, df = feed_dir
    assert _rows(running_table(spark, folder, "interaction_counts")) == _rows(interaction_counts(df))


def test_first_arrivals_and_daily_volume(spark, feed_dir):
    folder, df = feed_dir
    first = {tuple(r)[:5]: r.first_loaded_at for r in running_table(spark, folder, "first_arrivals").collect()}
    assert first[(2, "b", D(2020, 1, 1), "gb", "u2")] == T(2020, 1, 2, 2)
    assert len(first) == 4
    volume = {(r.date, r.country): (r.entries, r.late_entries) for r in running_table(spark, folder, "daily_chart_volume").collect()}
    assert volume[(D(2020, 1, 1), "gb")] == (2, 1)
    assert volume[(D(2020, 1, 1), None)] == (1, 1)


def test_restart_writes_each_row_once(spark, feed_dir):
    folder, df = feed_dir
    work = tempfile.mkdtemp(prefix="restart-")
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    feed = chart_feed.read_chart_feed(spark, folder, max_files_per_trigger=1)
    first = chart_feed.ingest_chart_stream(feed, table, ckpt, available_now=False, interval="5 seconds")
    deadline = time.time() + 120
    while time.time() < deadline and not (first.lastProgress and first.lastProgress.get("numInputRows", 0) > 0):
        time.sleep(0.1)
    first.stop()
    assert 0 < sum(p.get("numInputRows", 0) for p in first.recentProgress) < len(ROWS)
    got = ingest_feed(spark, folder, table, ckpt)
    want = df.where(F.col("position").isNotNull() & F.col("track").isNotNull()).select("position", "track", "loaded_at")
    assert _rows(got) == _rows(want)


def test_current_values_are_taken_by_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    for batch in range(2):
        changes = spark.range(1000).selectExpr("id", f"id + {batch} value")
        changes.write.parquet(str(tmp_path / f"batch_id={batch}"))
    state = chart_feed.changelog_state(spark, str(tmp_path), ["id"], ["value"])
    assert state.rdd.getNumPartitions() == 20
    assert sorted(map(tuple, state.collect())) == [(i, i + 1) for i in range(1000)]


@pytest.mark.parametrize("own", [None, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"])
def test_state_is_kept_on_disk_unless_the_session_names_a_store(spark, feed_dir, tmp_path, own):
    provider = "spark.sql.streaming.stateStore.providerClass"
    if own:
        spark.conf.set(provider, own)
    try:
        feed = chart_feed.read_chart_feed(spark, feed_dir[0], max_files_per_trigger=1)
        chart_feed.run_to_end(chart_feed.first_arrivals(feed, str(tmp_path / "changes"), str(tmp_path / "checkpoint")))
        assert spark.conf.get(provider, None) == own
    finally:
        spark.conf.unset(provider)
    used = (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert (own or "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider") in used
