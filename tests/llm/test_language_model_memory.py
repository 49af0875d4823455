"""Tests that language model training and scoring use bounded memory. All texts are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark import AccumulatorParam

from innflow.llm import language_model, words
from innflow.llm.language_model import train_language_model
from innflow.llm.maxent import ModelShape
from innflow.tasks import map_batches
from tests.llm.corpus import documents, prose
from tests.support import collect_rows

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_SHAPE = ModelShape(width=8, hash_bits=12)


class MaxAccumulatorParam(AccumulatorParam):
    def zero(self, value):
        return 0

    def addInPlace(self, value1, value2):
        return max(value1, value2)


@pytest.fixture(autouse=True)
def as_in_a_new_session(spark):
    spark.conf.unset(ARROW_BATCH_SETTING)
    yield
    spark.conf.unset(ARROW_BATCH_SETTING)


def track_task_memory(spark, monkeypatch):
    """Patch ``map_batches`` and return accumulators for the largest input batch and peak task memory, in bytes."""
    max_batch_bytes, peak_memory_bytes = (
        spark.sparkContext.accumulator(0, MaxAccumulatorParam()) for _ in range(2)
    )

    def record_batch_size(batch):
        max_batch_bytes.add(batch.nbytes)
        return batch

    def instrumented_map_batches(df, task, schema):
        def run_with_tracing(batches):
            tracemalloc.start()
            try:
                yield from task(map(record_batch_size, batches))
                peak_memory_bytes.add(tracemalloc.get_traced_memory()[1])
            finally:
                tracemalloc.stop()

        return map_batches(df, run_with_tracing, schema)

    monkeypatch.setattr(language_model, "map_batches", instrumented_map_batches)
    return max_batch_bytes, peak_memory_bytes


def make_single_partition_df(spark, num_docs):
    """Create ``num_docs`` documents in one partition, each with 5,000 bytes and 1,001 tokens."""
    text_expr = "repeat(concat('w', 100 + id % 90, ' '), 1000) AS text"
    return spark.range(num_docs, numPartitions=1).selectExpr("id AS doc_id", text_expr)


def test_training_memory_is_bounded_by_one_copy_of_batch_features(spark, monkeypatch):
    max_batch_bytes, peak_memory_bytes = track_task_memory(spark, monkeypatch)
    model = train_language_model(
        make_single_partition_df(spark, 2000), SMALL_SHAPE, steps=1
    )
    assert model.train_tokens == 2000 * 1001
    assert 0 < peak_memory_bytes.value < 115 << 20
    assert 0 < max_batch_bytes.value < 5 << 20


def test_scoring_memory_is_bounded_by_features_of_a_few_texts(spark, monkeypatch):
    model = train_language_model(
        make_single_partition_df(spark, 90), SMALL_SHAPE, steps=1
    )
    spark.conf.unset(ARROW_BATCH_SETTING)
    max_batch_bytes, peak_memory_bytes = track_task_memory(spark, monkeypatch)
    scores_df = model.score(make_single_partition_df(spark, 2000))
    assert collect_rows(scores_df, "doc_id", "n_known") == [
        (n, 1001) for n in range(2000)
    ]
    assert 0 < peak_memory_bytes.value < 60 << 20
    assert 0 < max_batch_bytes.value < 5 << 20


def test_scores_are_independent_of_arrow_batch_size(spark):
    docs = documents(spark, [(n, prose(n, 200)) for n in range(60)]).coalesce(1)

    def train_and_score(batch_size):
        spark.conf.set(ARROW_BATCH_SETTING, batch_size)
        return collect_rows(
            train_language_model(docs, SMALL_SHAPE, steps=1).score(docs)
        )

    assert train_and_score("4k") == train_and_score("64m")


@pytest.mark.parametrize("rows", [7, 3000, 10_000, 25_000])
def test_rebatching_is_independent_of_input_batch_size_and_keeps_texts_intact(rows):
    texts = ["é" * size for size in np.random.default_rng(1).integers(9, size=25_000)]
    texts[5] = texts[9999] = texts[20_000] = "long " * 3000
    table = pa.table({"text": texts})
    expected = words.rebatch_by_size(table.to_batches(10_000), 4096)
    batches = table.to_batches(rows)
    actual = [
        batch.to_pylist()
        for batch in words.deterministic_text_batches([batches[0][:0], *batches], 4096)
    ]
    assert actual == [batch["text"].to_pylist() for batch in expected]
    assert [text for batch in actual for text in batch] == texts
