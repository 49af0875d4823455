from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from innflow.llm import block_shuffle, passages, queries
from innflow.llm.passages import rabin_karp_hashes, remove_repeated_passages
from innflow.llm.queries_sql import REPEATED_PASSAGES_SQL
from innflow.llm.words import hash_strings
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    sample_rows,
    split,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    get_data_set_path,
    get_executed_plan,
    collect_rows,
)


def brute_force_passage_dedup(rows, window):
    doc_words = [split(row[1]) for row in rows]
    doc_ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for row, words, ngrams in zip(rows, doc_words, doc_ngrams, strict=True):
        removed_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield row[0], len(words), len(removed_positions), remaining_text


def test_sample_documents_match_brute_force(spark):
    result = queries.repeated_passages(spark, get_data_set_path("sf0.01"))
    expected = brute_force_passage_dedup(sample_rows(), 35)
    assert collect_rows(result) == [
        (*row[:3], sha256(row[3].encode()).hexdigest()) for row in expected
    ]
    assert_matches_sql(
        result.toArrow(), REPEATED_PASSAGES_SQL, get_data_set_path("sf0.01")
    )


@pytest.mark.parametrize("window", [1, 3, 35])
def test_edge_case_rows_match_brute_force(spark, window):
    result = remove_repeated_passages(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), window
    )
    actual = [(*row[:3], " ".join(split(row[4]))) for row in collect_rows(result)]
    assert Counter(actual) == Counter(
        brute_force_passage_dedup(make_edge_case_rows(), window)
    )


def test_merges_adjacent_windows_and_preserves_whitespace(spark):
    rows = [(1, " x\n\na b c d\ty  a b z"), (2, "c d"), (3, "u u u v")]
    result = remove_repeated_passages(documents(spark, rows), window=2)
    assert collect_rows(result, "doc_id", "removed.start", "removed.end", "text") == [
        (1, [1, 6], [5, 8], " x\n\ny  z"),
        (2, [0], [2], ""),
        (3, [0], [3], "v"),
    ]


def test_removes_passage_shared_by_all_documents_across_partitions(spark):
    rows = [(n, f"first{n} {prose(0, 50)} last{n}") for n in range(600)]
    result = remove_repeated_passages(documents(spark, rows).repartition(12))
    assert collect_rows(result, "doc_id", "text") == [
        (n, f"first{n} last{n}") for n in range(600)
    ]


def test_multi_pass_shuffle_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(block_shuffle, "FAN_OUT", 3)
    monkeypatch.setattr(passages, "TEXT_BYTES_PER_RANGE", 40_000)
    rows = sample_rows()[:300]
    result = remove_repeated_passages(documents(spark, rows).repartition(3))
    actual = [(*row[:3], " ".join(split(row[4]))) for row in collect_rows(result)]
    assert actual == list(brute_force_passage_dedup(rows, 35))


def test_rolling_hash_collisions_do_not_remove_text(spark):
    # The Thue-Morse sequence and its complement collide under every polynomial hash modulo 2**64.
    doc_words = [
        [alphabet[n.bit_count() % 2] for n in range(1024)] for alphabet in ("ab", "ba")
    ]
    assert np.array_equal(
        *(rabin_karp_hashes(hash_strings(pa.array(words)), 1024) for words in doc_words)
    )
    docs = documents(spark, enumerate(map(" ".join, doc_words)))
    result = remove_repeated_passages(docs, 1024)
    assert collect_rows(result, "n_removed") == [(0,), (0,)]
    assert (
        get_executed_plan(result).count("ReusedExchange") == 2
    ), "texts and suspects move once"


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
