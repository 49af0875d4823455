"""Row keys for computing per-document decisions in a narrow table and joining them back."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY_COLUMNS = ["row_id", "row_digest"]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def row_key(*extra_columns: str) -> list[Column]:
    """Return a non-null composite key that identifies rows even if ``doc_id`` is null or duplicated.

    Rows with the same ``doc_id``, ``text`` and ``extra_columns`` share a key.
    """
    digest = F.xxhash64(text_or_empty(), *extra_columns)
    return [F.coalesce("doc_id", digest).alias("row_id"), digest.alias("row_digest")]


def with_row_key(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the ``row_key`` columns, nesting each document in a ``row`` struct to avoid name clashes."""
    return docs.select(F.struct("*").alias("row"), *row_key(*extra_columns))


def join_decisions(keyed_docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Inner join the output of ``with_row_key`` to ``decisions`` on the row key.

    The narrow table is the build side of a shuffle hash join, so texts are shuffled once and
    never sorted.
    """
    return keyed_docs.join(decisions.hint("shuffle_hash"), ROW_KEY_COLUMNS)
