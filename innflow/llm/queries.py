"""Predefined queries that each run an operator over a full table in the input directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innflow.llm.language_model import train_language_model
from innflow.llm.languages import train_language_identifier
from innflow.llm.mixing import CorpusMix
from innflow.llm.near_copies import find_near_duplicate_groups
from innflow.llm.neighbours import top_k_inner_products
from innflow.llm.packing import pack_documents
from innflow.llm.page_text import infer_templates, extract_main_text
from innflow.llm.passages import remove_repeated_passages
from innflow.llm.quality import fit_label_model, add_quality_signals
from innflow.llm.secret_scan import train_secret_scanner
from innflow.llm.words import split_words
from innflow.operators.ordering import with_global_row_number
from innflow.sources.tables import InputTables
from innflow.workspace import materialize_as_parquet

TOKENIZER_FILENAME = "byte_bpe_50k.json"
SOURCE_WEIGHTS = [5, 2, 1]


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir)["documents"]


def _is_in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` maps to ``fold``. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the quality filter."""
    texts = _load_documents(spark, data_dir).select("doc_id", "text")
    signals = materialize_as_parquet(
        add_quality_signals(texts).drop("text"), "quality-signals"
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    prediction_columns = "base_failed", "kept", "quality_probability", "objections"
    return (
        fit_label_model(signals)
        .judge(signals)
        .select("doc_id", *count_columns, *prediction_columns)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _load_documents(spark, data_dir)
    held_out = _is_in_fold(4, 2)
    predictions = train_language_identifier(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a fifth of them from training."""
    docs = _load_documents(spark, data_dir)
    held_out = _is_in_fold(5, 1)
    model = train_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations of credentials in each document, along with its redacted text."""
    docs = _load_documents(spark, data_dir)
    return train_secret_scanner(docs).scan(docs)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(_load_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates and a SHA-256 of the rest."""
    retained_words = F.array_join(split_words(F.col("text")), " ")
    return remove_repeated_passages(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(retained_words, 256).alias("kept_sha256"),
    )


def weigh_in_turn(sources: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, ordered by name with nulls last."""
    weight_index = ((F.col("position") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    ranked = with_global_row_number(sources, [F.asc_nulls_last("source")])
    return ranked.withColumn("weight", F.get(F.lit(SOURCE_WEIGHTS), weight_index)).drop(
        "position"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    return CorpusMix(_load_documents(spark, data_dir), weigh_in_turn).plan()


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into sequences and return each chunk with its token IDs and their checksum."""
    tokenizer_file = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_documents(docs, str(tokenizer_file)).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's packed position, with a checksum instead of its token IDs."""
    return pack_with_checksums(_load_documents(spark, data_dir)).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length."""
    pages = InputTables(spark, data_dir)["pages"]
    texts = extract_main_text(pages, infer_templates(pages))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for every 20th embedding, with vectors quantized to 1/64."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * 64
        return F.when(~F.isnan(scaled), F.floor(scaled))

    embeddings = InputTables(spark, data_dir)["embeddings"]
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("vector")
    )
    return top_k_inner_products(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )
