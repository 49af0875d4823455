"""Size guards that must be applied before data is collected to the driver or broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 << 20

# Per-row hash table overhead, on top of the column values.
ROW_OVERHEAD_BYTES = 64

MAX_CONFIG_ROWS = 100_000

# A global sketch is merged in a single task, which receives one partial sketch per input task.
MAX_SKETCH_TASKS = 4_096


def collect_config(df: DataFrame, description: str) -> list[Row]:
    """Collect configuration such as rules or branches, raising if it exceeds the row limit."""
    rows = df.limit(MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(
            f"more than {MAX_CONFIG_ROWS:,} {description}: that is data, not configuration"
        )
    return rows


def estimate_row_bytes(*columns: Column | str) -> Column:
    """Estimate the per-row memory size of the given columns when broadcast."""
    return (
        F.octet_length(F.struct(*columns).cast("string")).cast("bigint")
        + ROW_OVERHEAD_BYTES
    )


def is_broadcastable(df: DataFrame, estimated_bytes: int | None = None) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    The size is computed unless ``estimated_bytes``, the sum of ``estimate_row_bytes``, is given.
    """
    if estimated_bytes is None:
        estimated_bytes = df.agg(F.sum(estimate_row_bytes("*"))).first()[0] or 0
    return estimated_bytes <= MAX_BROADCAST_BYTES


def prepare_for_skew_join(lookup: DataFrame) -> DataFrame:
    """Rebalance the lookup side of a join so Spark can split the other side's skewed partitions.

    Adaptive query execution splits a skewed partition only if both sides are shuffled for the
    join. A side already partitioned on the join key by an aggregation skips that shuffle unless
    it is rebalanced.
    """
    return lookup.hint("rebalance")


def broadcast_if_small(df: DataFrame, estimated_bytes: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast if it is small, otherwise prepare it for a skew join."""
    return (
        F.broadcast(df)
        if is_broadcastable(df, estimated_bytes)
        else prepare_for_skew_join(df)
    )


def prefilter_by_keys(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    estimated_bytes: int | None = None,
) -> DataFrame:
    """Return a superset of the ``target`` rows whose keys appear in ``batch``.

    For a small batch, a broadcast semi-join filters the large table during the scan, so a later
    join or aggregation shuffles only matching rows. A large batch offers no such benefit, so
    ``target`` is returned unfiltered.
    """
    batch_keys = batch.select(*keys)
    if not is_broadcastable(batch_keys, estimated_bytes):
        return target
    return target.join(F.broadcast(batch_keys), list(keys), "left_semi")


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to few enough partitions that their partial sketches are cheap to merge."""
    return df.coalesce(MAX_SKETCH_TASKS)
