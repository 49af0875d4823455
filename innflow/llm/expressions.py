"""Helpers for building column expressions that process entire texts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return F.transform(F.array(value), body)[0]


def prefix_sums(array_col: Column) -> Column:
    """Compute the cumulative sums of an array in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        offset = F.pow(2, level).cast("int")
        return F.transform(acc, lambda x, i: F.coalesce(x + F.get(acc, i - offset), x))

    def scan(values: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(levels, values, scan_step)

    return let(array_col, scan)


def expand_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, replacing any columns of the same name.

    The struct is emitted by a generator (``explode``), so pushdown of later filters cannot cause
    Spark to recompute it.
    """
    nested_df = df.select(
        F.struct("*").alias("row"), F.explode(F.array(struct_col)).alias("added")
    )
    added_cols = nested_df.schema["added"].dataType.names
    replaced_cols = {name.lower() for name in added_cols}
    retained_cols = [name for name in df.columns if name.lower() not in replaced_cols]
    return nested_df.select(
        *(F.col("row")[name].alias(name) for name in retained_cols), "added.*"
    )
