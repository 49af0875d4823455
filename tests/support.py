"""Test helpers for building small DataFrames and comparing results with DuckDB."""

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def get_data_set_path(name: str) -> str:
    """Return the directory of the named sample data set."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(iso_string: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, values: list, data_type: str = "string"
) -> list:
    """Evaluate an expression on the ``value`` column and return one result per input value."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(expression).toArrow().column(0).to_pylist()


def _to_hashable(value: object) -> object:
    if isinstance(value, float):
        return f"{value + 0.0:.11e}"
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return value


def collect_rows(df: DataFrame, *columns: str | Column) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [(value is None, _to_sortable(value)) for value in row]
    )


def _to_sortable(value: object) -> object:
    return repr(value) if isinstance(value, dict | list) else value


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data set."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` matches the DuckDB result in column names, types and row multiset."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows, expected_rows = (
        Counter(map(_to_hashable, table.to_pylist())) for table in (actual, expected)
    )
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], []), "(unexpected, missing)"


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_parquet_files(directory: str) -> list[Path]:
    """Recursively list the Parquet files under a directory."""
    return sorted(Path(directory).rglob("*.parquet"))


class Stop(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(owner: object, method: str) -> Iterator[None]:
    """Abort the block when it calls ``method``, simulating a job killed just before the call."""
    with mock.patch.object(owner, method, side_effect=Stop), pytest.raises(Stop):
        yield
