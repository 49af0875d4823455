"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import zlib
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_data_set_path, create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    row row_id row_digest words count size rank length start fingerprint kept copies score
    n_words removed findings target
""".split()


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def in_fold(doc_id: int, num_folds: int, fold: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


def prose(
    seed: int, word_count: int, syllables: str = "ta ri mon el ka su der ing po lu"
) -> str:
    """Generate sentences of random words, three sentences per line."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    parts = []
    for i in range(word_count):
        word = "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        parts.append(word.capitalize() if i % 12 == 0 else word)
        parts.append(".\n" if i % 36 == 35 else ". " if i % 12 == 11 else " ")
    return "".join(parts[:-1]) + "."


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [
        (*(*row, None, None)[:4], row[1] and len(row[1]) or None) for row in rows
    ]
    return create_df(spark, DOCUMENT_SCHEMA, padded_rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blank and long texts, duplicate rows and IDs, and unusual characters."""
    return [
        (1, None, None, None),
        (2, "", "en", "web"),
        (3, " \t\r\n\x0b\x0c", "en", ""),
        (4, "One", None, "web"),
        (5, "\n  İ STRASSE straße 𝒳😀 \x00 \x1c x\x85y  ", "de", "books"),
        (6, prose(6, 60_000), "en", "web"),
        (7, prose(7, 80), "en", "web"),
        (7, prose(7, 80), "en", "web"),
        (8, prose(8, 50), "en", "books"),
        (8, prose(9, 120), "en", "books"),
        (None, prose(10, 70), "en", None),
        (None, prose(11, 70), "en", None),
        (None, None, None, None),
        (-(1 << 63), prose(9, 120), "en", "web"),
        ((1 << 63) - 1, prose(12, 40), "en", "web"),
    ]


def sample_rows(table: str = "documents") -> list[tuple]:
    rows = pq.read_table(f"{get_data_set_path('sf0.01')}/{table}.parquet").to_pylist()
    return [tuple(row.values()) for row in rows]
