"""Read and write JSON snapshots of an entity, partitioned by branch."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from innflow.folders import HadoopDirectory
from innflow.functions.text import null_if_empty
from innflow.functions.times import to_epoch_seconds
from innflow.operators.branches import BRANCH_COLUMN
from innflow.operators.skew import repartition_for_write
from innflow.schemas import BIGINT, STRING, struct
from innflow.sources.files import LandingFolder

# Spark's default format would truncate timestamps to milliseconds.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "ignoreNullFields": "false",
}

# Path layout of a saved response: <branch_code>/<entity>_<response_id>.json
_DOCUMENT_PATH_PATTERN = r"\A(?:(.*)/)?([^/]*)_(-?[0-9]+)\.json\z"


def write_json_snapshots(records: DataFrame, root: str, as_of: datetime) -> None:
    """Write each record as ``{"data": record, "ts": epoch_seconds}``, partitioned by branch.

    ``root`` must not exist yet, so earlier snapshots are never overwritten. Nothing is written if
    ``records`` is empty.
    """
    envelopes = records.select(
        F.col("branch_code").alias(BRANCH_COLUMN),
        F.struct("*").alias("data"),
        F.lit(to_epoch_seconds(as_of)).alias("ts"),
    )
    writer = (
        repartition_for_write(envelopes, BRANCH_COLUMN)
        .write.partitionBy(BRANCH_COLUMN)
        .options(**JSON_OPTIONS)
    )
    if not records.isEmpty():
        writer.json(root)


def scan_json_snapshots(
    spark: SparkSession, root: str, schema: StructType
) -> DataFrame:
    """Read the snapshot envelopes under ``root`` with their branch, dropping malformed records."""
    envelope_schema = struct(data=schema, ts=BIGINT, **{BRANCH_COLUMN: STRING})
    paths = [root] if HadoopDirectory(spark, root).exists() else []
    return spark.read.options(**JSON_OPTIONS).json(
        paths, envelope_schema, mode="DROPMALFORMED"
    )


def scan_json_documents(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per saved response under ``root``, with its ``body`` and path metadata."""

    def extract_path_group(group: int) -> Column:
        return F.regexp_extract("object_key", _DOCUMENT_PATH_PATTERN, group)

    return (
        LandingFolder(spark, root)
        .documents()
        .select(
            null_if_empty(extract_path_group(3))
            .try_cast("bigint")
            .alias("response_id"),
            extract_path_group(1).alias("branch_code"),
            extract_path_group(2).alias("entity"),
            F.col("file_text").alias("body"),
        )
    )
