"""Replay of a stored table through a streaming job, for backfills and testing."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from innflow.operators.sizing import limit_sketch_partitions
from innflow.streaming.runtime import get_format_options, read_landing_stream
from innflow.workspace import new_scratch_path


def split_by_arrival_time(
    df: DataFrame, arrival_column: str, num_chunks: int
) -> list[DataFrame]:
    """Split ``df`` into roughly equal chunks by arrival time. Null times go in the first chunk."""
    seconds_df = limit_sketch_partitions(
        df.select(F.unix_seconds(arrival_column).alias("seconds"))
    )
    quantiles = seconds_df.approxQuantile(
        "seconds", [n / num_chunks for n in range(1, num_chunks)], 0.01
    )
    boundary_filters = [
        F.col(arrival_column) >= F.timestamp_seconds(F.lit(int(q)))
        for q in sorted(set(quantiles))
    ]
    if not boundary_filters:
        return [df]
    return [
        df.filter(~boundary_filters[0] | F.col(arrival_column).isNull()),
        *(
            df.filter(from_start & ~from_end)
            for from_start, from_end in pairwise(boundary_filters)
        ),
        df.filter(boundary_filters[-1]),
    ]


def replay(
    df: DataFrame,
    arrival_column: str,
    schema: StructType,
    start_query: Callable[[DataFrame], StreamingQuery],
    file_format: str = "parquet",
    num_chunks: int = 3,
) -> None:
    """Write ``df`` unchanged to a landing directory in chunks, running the query after each one.

    The query stops once it has caught up and resumes from its checkpoint for the next chunk.
    """
    spark = df.sparkSession
    landing_path = new_scratch_path(spark, "landing")
    for chunk_df in split_by_arrival_time(df, arrival_column, num_chunks):
        chunk_df.write.options(**get_format_options(file_format)).save(
            landing_path, file_format, "append"
        )
        start_query(
            read_landing_stream(spark, landing_path, schema, file_format)
        ).awaitTermination()
