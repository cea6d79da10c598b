"""Compare the rows of two tables in blocks, without gathering either table in one place.

Rows meet where they share a key. The held rows of a frequent key are cut into blocks of bounded
size, each of which the asking rows of that key visit; rare keys share blocks. A task keeps one
block in memory and streams the asking rows past it, so neither a hot key nor a large table needs
more memory or a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundframe.session import broadcast_if_small

BLOCK_ROWS = 4096
# Keys of at most this many rows share blocks, of about this size: their rows also meet rows of other keys.
SHARED_ROWS = 512
# Asking rows compared with a block at once; bounds the matrix of scores.
ASKING_ROWS = 256

Columns = dict[str, np.ndarray]


def columns_of(batch: pa.RecordBatch) -> Columns:
    """NumPy columns of a batch without nulls.

    Lists of fractions are vectors of one length and become the rows of a matrix; lists of whole
    numbers are sets of any size and become an array each.
    """
    out = {}
    for name, column in zip(batch.schema.names, batch.columns, strict=True):
        if not pa.types.is_list(column.type):
            out[name] = column.to_numpy(zero_copy_only=False)
        elif pa.types.is_floating(column.type.value_type):
            out[name] = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
        else:
            out[name] = np.empty(len(column), object)
            ends = column.value_lengths().to_numpy().cumsum()
            out[name][:] = np.split(column.flatten().to_numpy(), ends[:-1])
    return out


def compare_in_blocks(
    asking: DataFrame,
    held: DataFrame,
    compare: Callable[[Columns, Columns], pa.RecordBatch],
    schema: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The rows that ``compare(asking, held)`` returns for every pair of blocks that share a ``key``.

    Both tables have the same columns without nulls, among them ``key`` and ``id`` (long). Rows of
    other keys may share a block, so ``compare`` must be right for any two rows. Each asking row
    meets every held row of its key exactly once.
    """
    spark = held.sparkSession
    counts = held.groupBy("key").count()
    total = held.count()
    shared_rows = min(SHARED_ROWS, block_rows)
    # At most one key for each shared block of rows, so this table is small beside the data.
    frequent = counts.where(F.col("count") > shared_rows).select("key", F.ceil(F.col("count") / block_rows).cast("int").alias("parts"))
    frequent = broadcast_if_small(frequent)
    shared_blocks = max(1, -(-total // shared_rows))
    names = [c for c in held.columns if c != "key"]

    def placed(rows: DataFrame, part: F.Column) -> DataFrame:
        cell = F.when(F.col("parts").isNull(), F.pmod("key", F.lit(shared_blocks))).otherwise(F.col("key"))
        return rows.join(frequent, "key", "left").select(cell.alias("cell"), part.alias("part"), *names)

    own = F.coalesce(F.pmod(F.xxhash64("id"), F.col("parts")), F.lit(-1)).cast("int")
    every = F.explode(F.coalesce(F.sequence(F.lit(0), F.col("parts") - 1), F.array(F.lit(-1))))
    both = placed(held, own).withColumn("asks", F.lit(False)).unionByName(placed(asking, every).withColumn("asks", F.lit(True)))
    tasks = max(2 * spark.sparkContext.defaultParallelism, -(-2 * total // block_rows))
    return both.repartition(tasks, "cell", "part").sortWithinPartitions("cell", "part", "asks").mapInArrow(_streamed(compare), schema)


def _streamed(compare: Callable[[Columns, Columns], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's loop over sorted rows: the held rows of a block come before its asking rows."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held = None, []
        for batch in batches:
            if not len(batch):
                continue
            columns = columns_of(batch)
            place = np.column_stack([columns.pop("cell"), columns.pop("part"), columns.pop("asks")])
            cuts = np.flatnonzero((place[1:] != place[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(place)], strict=True):
                *block, asks = place[start].tolist()
                if block != here:
                    here, held = block, []
                if not asks:
                    held.append({name: values[start:end] for name, values in columns.items()})
                elif held:
                    if len(held) > 1:
                        held = [{name: np.concatenate([h[name] for h in held]) for name in columns}]
                    for first in range(start, end, ASKING_ROWS):
                        last = min(end, first + ASKING_ROWS)
                        yield compare({name: values[first:last] for name, values in columns.items()}, held[0])

    return stream
