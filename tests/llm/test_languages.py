import math
import re
from collections import Counter, defaultdict

import pytest

from innflow.llm import queries
from innflow.llm.languages import train_language_identifier
from tests.llm.corpus import (
    documents,
    in_fold,
    make_edge_case_rows,
    sample_rows,
    split,
    with_conflicting_columns,
)
from tests.support import get_data_set_path, collect_rows

# The two extremes: broadcast the whole model (the default limits) or none of it.
LIMIT_OPTIONS = [{}, {"head_words": 0, "broadcast_grams": 0}]


def features(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def letter_runs(text):
    return re.findall(r"[^\W\d_]+", text.lower())


def brute_force_languages(train_rows, texts):
    doc_counts = Counter(row[2] for row in train_rows)
    languages = sorted(doc_counts, key=lambda lang: (-doc_counts[lang], lang))
    counts, totals = defaultdict(Counter), Counter()
    word_counts = Counter(
        (row[2], word) for row in train_rows for word in letter_runs(row[1])
    )
    for (lang, word), frequency in word_counts.items():
        for order in range(6):
            for feature in features(word, order):
                counts[order, feature][lang] += frequency
                totals[order, lang] += frequency
    log_prob_floor = -math.log10(max(totals.values())) - 0.7

    for words in map(letter_runs, texts):
        scores = dict.fromkeys(languages, 0.0)
        for word in words:
            for order in (0, 5, 4, 3, 2, 1):
                known_counts = [
                    counts[order, gram]
                    for gram in features(word, order)
                    if (order, gram) in counts
                ]
                for lang, count in (
                    entry
                    for lang_counts in known_counts
                    for entry in lang_counts.items()
                ):
                    scores[lang] += (
                        math.log10(count / totals[order, lang]) - log_prob_floor
                    ) / len(known_counts)
                if known_counts:
                    break
        best_lang = max(scores, key=scores.get)
        odds = (
            10 ** ((score - scores[best_lang]) / math.sqrt(len(words)))
            for score in scores.values()
        )
        yield (best_lang, 1 / sum(odds)) if words else ("und", 0.0)


def test_identifies_language_of_held_out_sample_documents(spark):
    predictions = collect_rows(
        queries.document_languages(spark, get_data_set_path("sf0.01"))
    )
    labeled_rows = sample_rows()
    assert [row[:2] for row in predictions] == [
        (row[0], in_fold(row[0], 4, 2)) for row in labeled_rows
    ]
    is_correct = [
        pred[2] == row[2]
        for pred, row in zip(predictions, labeled_rows, strict=True)
        if pred[1]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert all(0 <= row[3] <= 1 for row in predictions)


@pytest.mark.parametrize("bounds", LIMIT_OPTIONS)
def test_known_words_take_precedence_and_unknown_words_back_off_to_ngrams(
    spark, bounds
):
    rows = [
        (1, "abcde abcde abcdf zzz", "x"),
        (2, "abcd qrs qrs qrs", "y"),
        (3, "zzz zzz", None),
    ]
    model = train_language_identifier(documents(spark, rows))
    words_df = documents(
        spark, enumerate(["abcde", "zzz", "abcd", "qbcde", "mrm", "www"])
    )
    _, languages, scores = zip(
        *collect_rows(model.identify(words_df, **bounds)), strict=True
    )
    odds = [score / (1 - score) for score in scores]
    assert odds[0] / odds[1] == pytest.approx(2, rel=1e-4)
    assert "".join(languages) == "xxyxyx"
    assert min(odds[:5]) > odds[5] == 1


def test_results_match_brute_force_for_any_broadcast_limit(spark):
    train_rows = sample_rows()[:300]
    texts = [" ".join(split(row[1])[3:6]) for row in sample_rows()[300:]]
    model = train_language_identifier(documents(spark, train_rows))
    docs = documents(spark, enumerate(texts))
    baseline, *others = (
        collect_rows(model.identify(docs, **limits))
        for limits in [*LIMIT_OPTIONS, {"head_words": 500}]
    )
    assert others == [baseline, baseline]
    languages, scores = zip(*brute_force_languages(train_rows, texts), strict=True)
    assert tuple(row[1] for row in baseline) == languages
    assert [row[2] for row in baseline] == pytest.approx(scores, abs=1e-4)


def test_identify_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (20, "12 + 34 ́ ..."), (21, "日本語")]
    model = train_language_identifier(with_conflicting_columns(documents(spark, rows)))
    predictions = collect_rows(
        model.identify(with_conflicting_columns(documents(spark, rows)))
    )
    assert len(predictions) == len(rows)
    by_id = {row[0]: row[1:] for row in predictions}
    assert {by_id[doc_id] for doc_id in (1, 2, 3, 20)} == {("und", 0.0)}
    assert [by_id[doc_id][0] for doc_id in (5, 6, 7)] == ["de", "en", "en"]
    assert by_id[21] == ("en", 0.5)


def test_language_is_undetermined_without_training_rows(spark):
    model = train_language_identifier(documents(spark, []))
    assert collect_rows(model.identify(documents(spark, [(1, "word")]))) == [
        (1, "und", 0.0)
    ]
    assert model.identify(documents(spark, [])).count() == 0
