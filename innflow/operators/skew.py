"""Skew-aware joins and writes that avoid sending all rows of a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.functions.columns import named, record
from innflow.operators.sizing import is_broadcastable
from innflow.workspace import materialize

HOT_KEY_ROWS = 100_000

# Caps the broadcast size. Any key outside the top 2,000 accounts for at most 0.05% of the rows.
MAX_HOT_KEYS = 2_000

WRITE_SALTS = 4


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition so that each partition value is written as a few well-sized files.

    Salting spreads a hot value across several tasks up front, and rebalancing splits any
    partition that is still too large in bytes.
    """
    salted = df.withColumn("_salt", F.spark_partition_id() % WRITE_SALTS)
    return salted.hint("rebalance", partition_col, "_salt").drop("_salt")


def with_group_aggregate(
    df: DataFrame, key: str, name: str, aggregate: Column
) -> DataFrame:
    """Add the column ``name``, holding ``aggregate`` computed over all rows with the same ``key``.

    The result is null for null or unique keys. A window function would move each group into one
    task, so this uses map-side aggregation and joins the result back. When few keys are
    duplicated, as in a column that should be unique, the input rows are not shuffled.
    """
    duplicate_groups = _aggregate_by_key(
        df, named(key), aggregate.alias("_value")
    ).filter(F.col("_rows") > 1)
    return _join_group_aggregates(df, named(key), duplicate_groups).withColumnRenamed(
        "_value", name
    )


def anti_join_skewed(
    df: DataFrame, exclusions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join on non-null keys, handling skew on either side."""
    key = F.struct(*keys)
    excluded_keys = exclusions.select(
        key.alias("_key"), F.lit(True).alias("_value")
    ).distinct()
    groups = _aggregate_by_key(df, key).join(excluded_keys, "_key", "left")
    # Keep hot keys even when they are not excluded, so the join can still detect their skew.
    excluded_or_hot = groups.filter(F.col("_value") | (F.col("_rows") >= HOT_KEY_ROWS))
    return (
        _join_group_aggregates(df, key, excluded_or_hot)
        .filter(F.col("_value").isNull())
        .drop("_value")
    )


def _aggregate_by_key(df: DataFrame, key: Column, *aggregates: Column) -> DataFrame:
    return (
        df.filter(key.isNotNull())
        .groupBy(key.alias("_key"))
        .agg(F.count("*").alias("_rows"), *aggregates)
    )


def _join_group_aggregates(df: DataFrame, key: Column, groups: DataFrame) -> DataFrame:
    """Left-join each group's ``_value`` onto ``df``. It is null for keys not in ``groups``."""
    groups = materialize(groups)
    if is_broadcastable(groups):
        joined = df.join(F.broadcast(groups), key == F.col("_key"), "left")
    else:
        joined = _join_with_hot_key_broadcast(df, key, groups)
    return joined.select(*map(named, df.columns), "_value")


def _join_with_hot_key_broadcast(
    df: DataFrame, key: Column, groups: DataFrame
) -> DataFrame:
    """Use a broadcast join for the hottest keys and a shuffle join for the rest.

    Rows with a hot or null key need no match in the shuffle join, so they are salted with their
    partition ID to keep them spread across tasks.
    """
    hot_groups = (
        groups.filter(F.col("_rows") >= HOT_KEY_ROWS)
        .orderBy(F.desc("_rows"), "_key")
        .limit(MAX_HOT_KEYS)
        .select(F.struct("_key", "_value").alias("_hot"))
    )
    shuffle_lookup = groups.select(
        record(key=F.col("_key"), salt=-1).alias("_slot"), "_value"
    )
    needs_lookup = key.isNotNull() & F.col("_hot").isNull()
    salted_key = record(
        key=F.when(needs_lookup, key),
        salt=F.when(needs_lookup, -1).otherwise(F.spark_partition_id()),
    )
    return (
        df.join(F.broadcast(hot_groups), key == F.col("_hot._key"), "left")
        .withColumn("_slot", salted_key)
        .join(shuffle_lookup, "_slot", "left")
        .withColumn("_value", F.coalesce("_hot._value", "_value"))
    )
