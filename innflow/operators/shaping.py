"""Helpers for reshaping DataFrames without changing their values."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from innflow.functions.columns import named


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the top-level string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def flatten_one_level(df: DataFrame, separator: str = "_") -> DataFrame:
    """Expand each top-level struct into ``parent_child`` columns. Deeper values stay nested."""
    columns = []
    for field in df.schema:
        if isinstance(field.dataType, StructType):
            columns += [
                named(field.name)[child].alias(f"{field.name}{separator}{child}")
                for child in field.dataType.names
            ]
        else:
            columns.append(named(field.name))
    return df.select(*columns)
