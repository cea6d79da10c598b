"""Streaming jobs over the chart feed, a folder where feed files (Parquet) land over time.

* ``ingest_chart_stream`` appends cleaned rows to the entries table through the file sink,
  whose commit log makes a restarted query write every input row exactly once.
* The running aggregates (pair counts, daily volume, per-track days, first arrivals) keep
  their state across micro-batches with no watermark, so a row counts however late it
  arrives. Each micro-batch's updated rows are written to a folder named after the batch id;
  a replayed batch overwrites its own folder, so the changelog is exactly-once as well.
  ``changelog_state`` reads the current value of every key back from that changelog.

State grows with the feed (one entry per track and day, or per appearance), so it is kept on
the local disks of the executors and not on their heap, unless the session names a state store
of its own (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from soundframe.session import parts_for
from soundframe.sources.charts import CHART_SCHEMA


def read_chart_feed(spark: SparkSession, feed_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder as a stream with the declared chart schema."""
    reader = spark.readStream.schema(CHART_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_dir)


def _trigger(writer, available_now: bool, interval: str = "0 seconds"):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def ingest_chart_stream(
    feed: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "0 seconds",
) -> StreamingQuery:
    """Append every feed row with position and track present to the entries table
    (``position``, ``track``, ``loaded_at``); nothing is dropped for lateness."""
    clean = feed.where(F.col("position").isNotNull() & F.col("track").isNotNull()).select(
        "position", "track", "loaded_at"
    )
    writer = (
        clean.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def _write_changes(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return write


STATE_STORE = "spark.sql.streaming.stateStore"
# State on local disk, with the memory of all stores of an executor bounded together. A batch
# saves its changes only; whole snapshots follow in the background.
DISK_STATE = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _state_settings(spark: SparkSession, partitions: int):
    """Session settings of a query's state while the query starts (the query keeps its own copy
    of them). Settings of a state store that the session already has are left as they are."""
    wanted = {k: v for k, v in DISK_STATE.items() if spark.conf.get(k, None) is None}
    wanted["spark.sql.shuffle.partitions"] = str(partitions)
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _start_changelog(
    updates: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start an update-mode aggregate whose changes go to ``out_dir``.

    The number of state partitions is fixed by the first run of a checkpoint, so it is chosen
    here: by default one per task slot of the cluster, not the batch shuffle setting.
    """
    spark = updates.sparkSession
    n = state_partitions or spark.sparkContext.defaultParallelism
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_write_changes(out_dir))
    )
    with _state_settings(spark, n):
        return _trigger(writer, available_now).start()


def changelog_state(spark: SparkSession, out_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    """The latest value of every key in a changelog written by the running aggregates.

    A batch holds a key once at most, so changes are dealt by key first and each task sorts few of them.
    """
    log = spark.read.parquet(out_dir)
    latest = log.repartition(parts_for(log), *keys).groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def interaction_counts_stream(feed: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running appearance count per (position, track)."""
    counts = (
        feed.where(F.col("position").isNotNull() & F.col("track").isNotNull())
        .groupBy("position", "track")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return _start_changelog(counts, out_dir, checkpoint_dir, available_now)


def _late(grace_days: int = 2) -> Column:
    return F.col("loaded_at") >= F.date_add("date", grace_days).cast("timestamp_ntz")


def daily_chart_volume(feed: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running entries and late entries per (chart day, market); late rows update their day."""
    volume = (
        feed.where(F.col("date").isNotNull())
        .groupBy("date", "country")
        .agg(F.count(F.lit(1)).alias("entries"), F.count(F.when(_late(), 1)).alias("late_entries"))
    )
    return _start_changelog(volume, out_dir, checkpoint_dir, available_now)


def track_daily_counts(feed: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running appearances and best position per (track, chart day)."""
    daily = (
        feed.where(F.col("position").isNotNull() & F.col("track").isNotNull() & F.col("date").isNotNull())
        .groupBy("track", "date")
        .agg(F.count(F.lit(1)).alias("appearances"), F.min("position").alias("best_position"))
    )
    return _start_changelog(daily, out_dir, checkpoint_dir, available_now)


APPEARANCE = ["position", "track", "date", "country", "uri"]


def first_arrivals(feed: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Earliest arrival of every distinct appearance (NULL equal to NULL); copies are
    recognised however late they come, since the state never expires."""
    first = (
        feed.where(F.col("position").isNotNull() & F.col("track").isNotNull() & F.col("date").isNotNull())
        .groupBy(*APPEARANCE)
        .agg(F.min("loaded_at").alias("first_loaded_at"))
    )
    return _start_changelog(first, out_dir, checkpoint_dir, available_now)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input; re-raise its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
