import re
from collections import Counter

import numpy as np
import pytest

from innflow.llm import queries
from innflow.llm.quality import (
    LabelingRule,
    drop_low_quality,
    fit_label_model,
    add_quality_signals,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    sample_rows,
    split,
    with_conflicting_columns,
)
from tests.support import get_data_set_path, get_executed_plan, create_df, collect_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def brute_force_quality_metrics(doc_id, text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)}
    )
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text or "")), len(
        lines
    ) - len(set(lines))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_sample_metrics_are_exact_and_predictions_agree_with_labels(spark):
    predictions_df = queries.quality_verdicts(spark, get_data_set_path("sf0.01"))
    assert collect_rows(predictions_df, *BASE_COLUMNS, "base_failed") == [
        brute_force_quality_metrics(*row[:2]) for row in sample_rows()
    ]
    assert predictions_df.where("base_failed AND kept").count() == 0
    predictions = dict(
        collect_rows(predictions_df.where("NOT base_failed"), "doc_id", "kept")
    )
    confusion_matrix = Counter(
        (label, predictions[doc_id])
        for doc_id, label, _ in sample_rows("labels")
        if doc_id in predictions
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_edge_case_metrics_match_brute_force(spark):
    texts = ["a\r\na\n \n \na\r\n#*$%&|<>", "w " * 8, "w " * 9, "a b c " * 9]
    rows = [*make_edge_case_rows(), *enumerate(texts, 20)]
    signals = add_quality_signals(with_conflicting_columns(documents(spark, rows)))
    actual = collect_rows(
        fit_label_model(signals).judge(signals), *BASE_COLUMNS, "base_failed"
    )
    assert Counter(actual) == Counter(
        brute_force_quality_metrics(*row[:2]) for row in rows
    )


def test_filter_preserves_clean_rows_and_uses_no_python_udfs(spark):
    low_quality_rows = [
        (30, "$$$ ".join(split(prose(30, 90)))),
        (31, "!! ".join(split(prose(31, 90))).upper()),
    ]
    single_violation_row = (32, prose(32, 90).replace(".", ""))
    docs = with_conflicting_columns(
        documents(
            spark, [*make_edge_case_rows(), *low_quality_rows, single_violation_row]
        )
    )
    filtered_df = drop_low_quality(docs)
    assert collect_rows(filtered_df) == [
        row for row in collect_rows(docs) if row[1] and row[0] not in (3, 4, 5, 30, 31)
    ]
    assert not re.search("Eval|InArrow|InPandas", get_executed_plan(filtered_df))
    assert not re.search(
        "Exchange|Eval|InArrow|InPandas", get_executed_plan(add_quality_signals(docs))
    )


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(1)
    positive_vote_rates = np.array(
        [[0.1, 0.2, 0.3, 0.15, 0.6], [0.95, 0.9, 0.85, 0.97, 0.6]]
    )
    true_labels = rng.random(20_000) < 0.6
    votes = np.where(
        rng.random((20_000, 5)) < positive_vote_rates[true_labels.astype(int)], 1, -1
    )
    votes[rng.random(votes.shape) < 0.3] = 0
    signals = create_df(
        spark,
        "n_words int, votes array<int>",
        [(50, doc_votes) for doc_votes in votes.tolist()],
    )
    rules = [
        LabelingRule(f"rule_{n}", f"votes[{n}] = 1", f"votes[{n}] = -1")
        for n in range(5)
    ]
    model = fit_label_model(signals, rules)
    assert model.good_share == pytest.approx(0.6, abs=0.04)
    assert model.approval == pytest.approx(positive_vote_rates, abs=0.08)


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(documents(spark, [])).count() == 0
