"""Helpers for streaming files from a landing directory and running ``foreachBatch`` queries."""

import json
from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from innflow.folders import HadoopDirectory
from innflow.session import run_concurrently
from innflow.sources.snapshots import JSON_OPTIONS
from innflow.sources.tables import Table, Warehouse
from innflow.tasks import ship_package

# A backlog is processed in batches of this size, which limits reprocessing after a failure.
MAX_BATCH_BYTES = 256 << 30


def get_format_options(file_format: str) -> dict[str, str]:
    """Return the reader and writer options for a lossless round trip in ``file_format``."""
    return JSON_OPTIONS if file_format == "json" else {}


def read_landing_stream(
    spark: SparkSession,
    landing_path: str,
    schema: StructType,
    file_format: str = "parquet",
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read the files arriving in ``landing_path`` as a streaming DataFrame."""
    options = get_format_options(file_format) | {"maxBytesPerTrigger": max_batch_bytes}
    path = HadoopDirectory(spark, landing_path).required().path
    return spark.readStream.load(path, file_format, schema, **options)


def get_batch_table(warehouse: Warehouse, *names: str) -> Table:
    """Return a streaming output table with one partition per micro-batch."""
    return warehouse.table("streamed", *names, partition_by=["batch_id"])


def write_batch(
    spark: SparkSession, batch_id: int, outputs: Mapping[Table, DataFrame]
) -> None:
    """Write one micro-batch's outputs concurrently to tables from ``get_batch_table``."""

    def write_table(table: Table) -> None:
        table.write_partition(outputs[table], batch_id=batch_id)

    run_concurrently(spark, write_table, outputs)


def _get_checkpoint_path(warehouse: Warehouse, name: str) -> str:
    return warehouse.path("checkpoints", name)


def get_batch_name(warehouse: Warehouse, name: str, batch_id: int) -> str:
    """Return a batch name that is stable across replays and unique across checkpoints."""
    metadata = HadoopDirectory(
        warehouse.spark, _get_checkpoint_path(warehouse, name)
    ).read("metadata")
    return f"{json.loads(metadata)['id']}-batch-{batch_id}"


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    every: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with ``every`` as its trigger interval.

    If ``every`` is None, the query processes the available data and stops. Its checkpoint is
    stored in the warehouse, next to the tables whose batch IDs depend on it.
    """
    # Ship the package first: code shipped inside a micro-batch is scoped to that run of the query.
    ship_package(stream_df.sparkSession)
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
        )
    return writer.option(
        "checkpointLocation", _get_checkpoint_path(warehouse, name)
    ).start()
