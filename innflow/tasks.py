"""Helpers for running this package's code on executors when column expressions are not enough."""

import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import import_module
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from innflow.session import ARROW_BATCH_BYTES

Record = dict[str, Any]

_BATCH_ROWS = 10_000

_shipping_lock = threading.Lock()


def ship_package(spark: SparkSession, package: str = __package__) -> None:
    """Make a top-level package importable on executors, unless ``<package>.zip`` is already added.

    The archive is stored under the ``SparkFiles`` root, and Spark serves it to every executor,
    including those that join later.
    """
    archive_name = f"{package}.zip"
    with _shipping_lock:
        if any(
            file.endswith(f"/{archive_name}") for file in spark.sparkContext.listFiles
        ):
            return
        package_dir = Path(import_module(package).__file__).parent
        archive_path = Path(SparkFiles.getRootDirectory(), "shipped-code", archive_name)
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        spark.sparkContext.addPyFile(str(archive_path))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this package so executors need not install it."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_records(
    df: DataFrame,
    func: Callable[[Iterator[Record]], Iterable[Record]],
    schema: StructType,
) -> DataFrame:
    """Stream each partition's rows through ``func``, keeping memory bounded even for large rows."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for record in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(record)
            buffer_size += sum(
                len(value)
                for value in record.values()
                if isinstance(value, str | bytes)
            )
            if len(buffer) >= _BATCH_ROWS or buffer_size >= ARROW_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return map_batches(df, process_partition, schema)


def repartition_for_parallelism(
    df: DataFrame, *keys: Column | str, tasks: int | None = None
) -> DataFrame:
    """Repartition small, slow-to-process rows into ``tasks`` partitions, by default one per core.

    Spark sizes partitions by bytes and would otherwise assign all such rows to a single task.
    """
    return df.repartition(
        tasks or df.sparkSession.sparkContext.defaultParallelism, *keys
    )
