"""Global ranks and dense codes without funnelling rows through one partition.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a single task. Here the
rows are range-partitioned on the order instead, numbered inside each partition, and shifted
by the row counts of the partitions before them. Only one count per partition is combined,
so the work stays spread over the cluster at any size.

The numbered rows are written once with a reliable ``checkpoint`` (into the shared
checkpoint folder) before they are counted and shifted, so both uses see the same
partitions even if a task is retried or the range sample would differ on recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundframe.session import work_root

_PART = "_rank_part"
_POS = "_rank_pos"


def global_rank(
    df: DataFrame,
    order: list[Column],
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Append ``rank_col``: 1, 2, 3, ... following ``order``, which must be a total order
    (end it in a unique key) for the ranks to be reproducible."""
    # Without an explicit count adaptive execution sizes the range partitions; the partition
    # ids are only read after the checkpoint below, so coalescing cannot shift them.
    ranged = (
        df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    )
    ordered = (
        ranged.sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        # monotonically_increasing_id holds the partition id in its upper 31 bits and the
        # row's position within the partition in the lower 33.
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33))
    )
    work_root(df.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    sizes = ordered.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rank_n"))
    # One row per partition: a bounded table, fine for an unpartitioned window and a broadcast.
    offsets = sizes.select(
        _PART,
        F.coalesce(
            F.sum("_rank_n").over(
                Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_rank_offset"),
    )
    return (
        ordered.join(F.broadcast(offsets), _PART)
        .withColumn(rank_col, F.col("_rank_offset") + F.col(_POS) + 1)
        .drop(_PART, _POS, "_rank_offset")
    )


def dense_codes(
    values: DataFrame,
    order: list[Column],
    code_col: str = "code",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the rows of ``values`` 0, 1, 2, ... in ``order`` (the rows must be distinct under
    the order). Used to code labels into dictionary tables."""
    ranked = global_rank(values, order, "_code_rank", num_partitions)
    return ranked.withColumn(code_col, (F.col("_code_rank") - 1).cast("int")).drop("_code_rank")


def rank_small(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Rank a result already cut to a few rows (a top-k); a single-task window is fine here."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
