"""Position of each row within its group, without sending a whole group to one task.

A window partitioned by job puts every file of a job into one task; a job can hold
a third of all rows. ``rank_within`` range-partitions on (group, order) instead,
so a big group spans many tasks, numbers rows inside each sorted partition, and
adds the row counts of the group's earlier partitions. The offsets table has at
most one row per (partition, group), so its window is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogmend.session import shared_dir

_PART = "_part"
_ROW = "_row"
_FIRST = "_first"
_BEFORE = "_before"
_N = "_n"


def rank_within(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1-based position of the row in its group by ascending ``order_col``.

    ``order_col`` must be unique within a group (ties would get arbitrary order).
    The numbered rows are checkpointed to the shared folder so that the positions
    stay fixed when a stage is recomputed.
    """
    spark = df.sparkSession
    shared_dir(spark)  # makes sure a checkpoint folder is set
    order = [*group_cols, order_col]
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    numbered = (
        ranged.sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_ROW, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    starts = numbered.groupBy(_PART, *group_cols).agg(F.min(_ROW).alias(_FIRST), F.count(F.lit(1)).alias(_N))
    earlier = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn(_BEFORE, F.coalesce(F.sum(_N).over(earlier), F.lit(0))).drop(_N)
    return (
        numbered.join(starts, [_PART, *group_cols])
        .withColumn(rank_col, (F.col(_ROW) - F.col(_FIRST) + F.col(_BEFORE) + 1).cast("long"))
        .drop(_PART, _ROW, _FIRST, _BEFORE)
    )
