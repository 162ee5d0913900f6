"""Dense, gap-free row positions computed without funnelling a group through one task.

``row_number()`` over a window partitioned only by a coarse group (a split, a collection)
sends every row of that group to a single task.  Here rows are range-partitioned on the
full ordering key instead, numbered inside each partition, and shifted by the counts of the
partitions before them, so a group of any size is spread over the whole cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_root


def dense_index(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its group in ``order_cols`` order.

    ``order_cols`` must be unique within a group, so positions do not depend on partitioning.
    The range-partitioned, numbered rows are checkpointed once, because range bounds are
    sampled and ``monotonically_increasing_id`` follows the physical layout.
    """
    spark = df.sparkSession
    shared_root(spark)
    keys = [*group_cols, *order_cols]
    # Without an explicit count, adaptive execution may merge small neighbouring ranges,
    # which keeps partitions in key order.
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    numbered = (ranged
                .sortWithinPartitions(*keys)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mono", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    counts = numbered.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (numbered.join(offsets, ["_pid", *group_cols])
            .withColumn(name, F.col("_offset") + F.col("_mono") - F.col("_first"))
            .drop("_pid", "_mono", "_n", "_first", "_offset"))


def running_sum(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value_col: str,
                name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value_col`` over rows up to and including this one.

    Rows are ordered by ``order_cols`` within each group (the order key must be unique in a
    group).  Like ``dense_index``, the work is spread by range partitioning and partition
    offsets instead of one window per group.
    """
    spark = df.sparkSession
    shared_root(spark)
    keys = [*group_cols, *order_cols]
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    parted = ranged.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    local = Window.partitionBy("_pid", *group_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    parted = parted.withColumn("_local", F.sum(value_col).over(local))
    totals = parted.groupBy("_pid", *group_cols).agg(F.sum(value_col).alias("_tot"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_tot").over(before), F.lit(0)))
    return (parted.join(offsets.select("_pid", *group_cols, "_offset"), ["_pid", *group_cols])
            .withColumn(name, F.col("_offset") + F.col("_local")).drop("_pid", "_local", "_offset"))
