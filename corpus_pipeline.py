"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input schema, including extra columns. Every stage handles
nulls in any column, empty or very long texts and duplicate rows. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from innflow.llm.mixing import CorpusMix
from innflow.llm.near_copies import drop_near_duplicates
from innflow.llm.quality import drop_low_quality
from innflow.llm.queries import pack_with_checksums, weigh_in_turn
from innflow.llm.secret_scan import train_secret_scanner
from innflow.sources.tables import InputTables
from innflow.workspace import materialize_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Keeps duplicates."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group. Texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, keeping all rows. Rows with no credentials or no text are unchanged."""
    return train_secret_scanner(docs).redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times, keeping its id. A null source is weighted last."""
    return CorpusMix(docs, weigh_in_turn).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates. A null text yields only an end token."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = InputTables(spark, sf_dir)["documents"]
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
