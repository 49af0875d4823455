"""Mergeable sketches that approximate counts where exact ones would need a large shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8% and use about 16 kB.
HLL_PRECISION = 14

# With this many counters, the error in a frequent value's count is under 0.03% of the row count.
TOP_K_MAX_ITEMS_TRACKED = 10_000


def hll_sketch(values: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first, because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(
        F.when(values.isNotNull(), F.xxhash64(values)), HLL_PRECISION
    )


def approx_most_frequent(values: Column, k: int) -> Column:
    """Aggregate the top ``k`` values and their approximate counts into (item, count) structs."""
    return F.call_function(
        "approx_top_k", values, F.lit(k), F.lit(TOP_K_MAX_ITEMS_TRACKED)
    )
