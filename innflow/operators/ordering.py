"""Exact row numbers and running totals without sorting a whole table or group in one task.

Rows are range-partitioned by the sort order. Each partition is processed independently, then
offset by the totals of the preceding partitions, taken from a table with one row per partition.
Spark resamples the range boundaries on every evaluation, so the partitioned data is materialized
before anything is derived from it.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innflow.operators.sizing import collect_config
from innflow.workspace import materialize

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_INDEX_BITS = 33

NUMBERS_PER_CHUNK = 100_000


def _partition_by_range(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows and add the partition ID as ``_range``.

    The input partition ID breaks ties, so a skewed sort key can be split across partitions.
    """
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .drop("_origin")
        .withColumn("_range", F.spark_partition_id())
    )


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str = "position"
) -> DataFrame:
    """Add consecutive row numbers starting at 1, using a single shuffle."""
    partitioned = materialize(
        _partition_by_range(df, order)
        .sortWithinPartitions(*order)
        .withColumn("_index", F.monotonically_increasing_id() % (1 << _INDEX_BITS))
    )
    row_counts = dict(
        collect_config(partitioned.groupBy("_range").count(), "shuffle partitions")
    )
    offsets = np.cumsum(
        [0, *(row_counts.get(i, 0) for i in range(max(row_counts, default=0)))]
    )
    row_number = F.lit(offsets)[F.col("_range")] + F.col("_index") + 1
    return partitioned.withColumn(name, row_number).drop("_range", "_index")


def with_running_totals(
    df: DataFrame, group_key: str, order: Sequence[Column | str], **measures: Column
) -> DataFrame:
    """Add each measure's running total per non-null group key, including the current row."""
    partitioned = materialize(
        _partition_by_range(df.withColumns(measures), [group_key, *order])
    )
    preceding_window = (
        Window.partitionBy(group_key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_sums = [
        F.sum(name).over(preceding_window).alias(name) for name in measures
    ]
    # Only a partition's first group can start in an earlier one, so there is at most one row per partition.
    offsets = (
        partitioned.groupBy("_range", group_key)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "_range",
            group_key,
            F.count("*").over(preceding_window).alias("_earlier_ranges"),
            F.struct(*preceding_sums).alias("_carried"),
        )
        .filter(F.col("_earlier_ranges") > 0)
    )
    running_window = (
        Window.partitionBy("_range", group_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.sum(name).over(running_window)
        + F.coalesce(F.col("_carried")[name], F.lit(0))
        for name in measures
    }
    return (
        partitioned.join(F.broadcast(offsets), ["_range", group_key], "left")
        .withColumns(totals)
        .drop("_range", "_earlier_ranges", "_carried")
    )


def explode_range(df: DataFrame, name: str, first: Column, last: Column) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last``, inclusive.

    An empty range produces no rows. Long ranges are split into chunks and repartitioned, so that
    no single task has to generate the whole range.
    """
    chunk_starts = F.when(
        first <= last, F.sequence(first, last, F.lit(NUMBERS_PER_CHUNK))
    )
    chunk_values = F.sequence(
        "_chunk_start", F.least(F.col("_chunk_start") + NUMBERS_PER_CHUNK - 1, last)
    )
    return (
        df.withColumn("_chunk_start", F.explode(chunk_starts))
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
        .withColumn(name, F.explode(chunk_values))
        .drop("_chunk_start")
    )
