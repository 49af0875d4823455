from collections import Counter, defaultdict

import numpy as np
import pytest

from innflow.llm import queries
from innflow.llm.cube import MAX_LANDING_UNITS, run_flight_phase, run_landing_phase
from innflow.llm.mixing import CorpusMix
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sample_rows,
    split,
    with_conflicting_columns,
)
from tests.support import get_data_set_path, collect_rows


def brute_force_targets(rows):
    source_sizes = Counter()
    for row in rows:
        source_sizes[row[3]] += len(split(row[1]))
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (source_sizes.total() - sum(targets.values())) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * source_sizes[source]
        ]
        if not over_cap:
            return source_sizes, targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets[over_cap[0]] = 3 * source_sizes[over_cap[0]]
        del weights[over_cap[0]]


def test_sample_sources_meet_targets_within_tolerance(spark):
    plan = collect_rows(queries.source_mix(spark, get_data_set_path("sf0.01")))
    source_sizes, targets = brute_force_targets(sample_rows())
    sampled_words = Counter()
    for row, (doc_id, text, _, source, _) in zip(plan, sample_rows(), strict=True):
        assert row[:4] == (
            doc_id,
            len(split(text)),
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert row[4] == row[1] * row[5] and abs(row[5] - row[3] / row[2]) < 1
        sampled_words[source] += row[4]
    assert dict(sampled_words) == pytest.approx(targets, rel=0.03)


def test_skewed_source_is_balanced_hierarchically_and_deterministically(spark):
    doc_sizes = np.random.default_rng(1).lognormal(3, 1, 3000).astype(int)
    rows = [(n, "w " * size, "en", "abbbcc"[n % 6]) for n, size in enumerate(doc_sizes)]
    plan = collect_rows(
        CorpusMix(documents(spark, rows), queries.weigh_in_turn, group_units=100).plan()
    )
    reordered_mix = CorpusMix(
        documents(spark, rows[::-1]).repartition(5),
        queries.weigh_in_turn,
        group_units=100,
    )
    assert plan == collect_rows(reordered_mix.plan())
    errors = defaultdict(lambda: np.zeros(2))
    for _, size, source_size, target, _, copies, source in plan:
        errors[source] += (copies - target / source_size) * np.array([size, 1])
    assert all(
        abs(word_error) < doc_sizes.mean() and abs(doc_error) < 3
        for word_error, doc_error in errors.values()
    )


def test_edge_case_rows_are_planned_and_sampled_according_to_plan(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    mix = CorpusMix(docs, queries.weigh_in_turn)
    plan = collect_rows(mix.plan())
    mixed = collect_rows(mix.documents())
    expected_sizes = Counter(
        (row[0], len(split(row[1]))) for row in make_edge_case_rows()
    )
    assert Counter(row[:2] for row in plan) == expected_sizes
    assert {row[6]: row[3] for row in plan} == pytest.approx(
        brute_force_targets(make_edge_case_rows())[1]
    )
    assert set(mixed) <= set(collect_rows(docs))
    planned_counts = Counter(row[:2] for row in plan for _ in range(row[5]))
    assert Counter((row[0], len(split(row[1]))) for row in mixed) == planned_counts


def test_empty_input_returns_no_rows(spark):
    mix = CorpusMix(documents(spark, []), queries.weigh_in_turn)
    assert (mix.plan().count(), mix.documents().count()) == (0, 0)


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(1)
    inclusion_probs = rng.random(90)
    word_counts = rng.integers(0, 5, 90) * 40.0
    ones = np.ones(90)
    flight_results = np.array(
        [run_flight_phase(inclusion_probs, word_counts, ones, rng) for _ in range(1500)]
    )
    assert ((flight_results > 0) & (flight_results < 1)).sum(
        axis=1
    ).max() <= MAX_LANDING_UNITS
    assert flight_results @ word_counts == pytest.approx(inclusion_probs @ word_counts)
    assert flight_results.sum(axis=1) == pytest.approx(inclusion_probs.sum())
    assert flight_results.mean(axis=0) == pytest.approx(inclusion_probs, abs=0.05)
    assert set(run_landing_phase(flight_results[0], word_counts, ones, rng)) == {0, 1}
