"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row bound under which a join side is broadcast; above it the join shuffles instead.
DEFAULT_BROADCAST_ROWS = 200_000
# Rows of a task, about, in steps that sort or hold all of a task's rows.
TASK_ROWS = 500_000


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is the folder named by ``spark.checkpoint.dir`` (or the one the SparkContext already
    checkpoints into). Only a local-mode session without that setting gets a fresh folder of
    its own; on a cluster the setting is required, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="soundframe-")
    sc.setCheckpointDir(root)
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root for one output table."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def parts_for(df: DataFrame) -> int:
    """How many partitions give a task about ``TASK_ROWS`` rows of ``df``, one per task slot at least."""
    return max(df.sparkSession.sparkContext.defaultParallelism, ceil(df.count() / TASK_ROWS))


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; stops reading after ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for a join side proven to hold at most ``max_rows`` rows.

    Larger sides are returned unchanged, so the join falls back to a shuffle join (which
    adaptive execution may still turn into a broadcast once it sees real sizes).
    """
    return F.broadcast(df) if is_small(df, max_rows) else df
