import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from innflow.llm import language_model, maxent, queries
from innflow.llm.language_model import HeadTokenIndex, Tokens, train_language_model
from innflow.llm.maxent import ModelShape, FactoredSoftmax
from tests.llm.corpus import (
    ascii_lower,
    documents,
    in_fold,
    make_edge_case_rows,
    sample_rows,
    split,
    with_conflicting_columns,
)
from tests.support import get_data_set_path, collect_rows

SMALL_SHAPE = ModelShape(width=8, hash_bits=12)


def brute_force_scores(train_rows, rows):
    counts = Counter(
        token for row in train_rows for token in [*split(ascii_lower(row[1])), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text, *_ in rows:
        tokens = [*split(ascii_lower(text)), None]
        score = math.fsum(math.log10((counts[token] + 0.5) / total) for token in tokens)
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), pytest.approx(score, 1e-9)


def test_unigram_baseline_is_exact_and_model_outperforms_it_on_held_out_text(spark):
    scores_df = queries.language_model_scores(spark, get_data_set_path("sf0.01"))
    rows = sample_rows()
    expected = list(
        brute_force_scores([row for row in rows if not in_fold(row[0], 5, 1)], rows)
    )
    assert (
        collect_rows(scores_df, "doc_id", "n_tokens", "n_known", "base_score")
        == expected
    )
    train_tokens = sum(row[1] for row in expected if not in_fold(row[0], 5, 1))
    assert set(collect_rows(scores_df, "train_tokens")) == {(train_tokens,)}
    gains = [
        gain
        for (gain,) in collect_rows(
            scores_df.filter("held_out").selectExpr("score - base_score")
        )
    ]
    assert sum(gain > 0 for gain in gains) > 0.95 * len(gains)


def test_counts_are_exact_for_edge_case_rows_and_rare_tokens(spark):
    rows = make_edge_case_rows()
    model = train_language_model(
        documents(spark, rows[4:9]), SMALL_SHAPE, head_tokens=50
    )
    actual = collect_rows(model.score(with_conflicting_columns(documents(spark, rows))))
    expected = list(brute_force_scores(rows[4:9], rows))
    assert len(actual) == len(expected) and all(row[:4] in expected for row in actual)
    assert all(-math.inf < row[4] < 0 for row in actual)

    # An output's mass is the sum of its tokens' smoothed counts. Shared outputs also reserve mass for unseen words.
    tokens, counts = zip(*collect_rows(model.vocabulary), strict=True)
    vocabulary_tokens = Tokens(
        np.array([len(tokens)]), np.arange(len(tokens)), pa.array(tokens)
    )
    _, outputs, _ = model.lexicon.value.read(vocabulary_tokens)
    reserved_mass = model.lexicon.value.masses - np.bincount(
        outputs, np.add(counts, 0.5), SMALL_SHAPE.outputs
    )
    num_dedicated_outputs = min(len(model.lexicon.value.head), SMALL_SHAPE.outputs // 2)
    assert Counter(reserved_mass.tolist()) == {
        0: num_dedicated_outputs,
        0.5: SMALL_SHAPE.outputs - num_dedicated_outputs,
    }


def test_learns_word_order_and_skip_grams_across_partitions(spark):
    rng = random.Random(1)

    def generate_text():
        templates = rng.choices(["open {} close", "left {} right"], k=200)
        return " ".join(
            template.format(f"w{rng.randrange(20)}") for template in templates
        )

    train_df = documents(spark, [(n, generate_text()) for n in range(120)]).repartition(
        3
    )
    test_rows = enumerate(
        ["open w1 close " * 5, "open w1 right " * 5, "close w1 open " * 5]
    )
    scores_df = train_language_model(train_df, SMALL_SHAPE).score(
        documents(spark, test_rows)
    )
    (_, correct_score), (_, wrong_skip_score), (_, reversed_score) = collect_rows(
        scores_df, "doc_id", "score"
    )
    assert correct_score > max(wrong_skip_score, reversed_score) + 3


@pytest.mark.parametrize("head_tokens", [41, 1000], ids=["joined", "broadcast"])
def test_distinguishes_words_with_same_suffix_as_target_and_as_context(
    spark, head_tokens
):
    common_words = [f"c{n}" for n in range(40)]
    texts = [" ".join(common_words * 200), *["c0 singing c1", "c2 ringing c3"] * 60]
    train_df = documents(spark, enumerate(texts)).coalesce(1)
    # Exclude trigrams: they span a word and its predecessor, which would mix the target and context roles.
    shape = replace(SMALL_SHAPE, contexts=((1,), (2,), (3,)))
    model = train_language_model(train_df, shape, head_tokens=head_tokens)
    assert ("singing" in model.lexicon.value.head.to_pylist()) == (head_tokens > 41)

    # The padding exceeds every context window, so each pair differs in only one role: target or context.
    padding = " c9 c9 c9 "
    templates = [
        "c0 {}" + padding + "c2 {}" + padding,
        padding + "{} c1" + padding + "{} c3" + padding,
    ]
    pairs = [("singing", "ringing"), ("ringing", "singing")]
    test_df = documents(
        spark,
        enumerate(template.format(*pair) for template in templates for pair in pairs),
    )
    scores = [
        score for _, score in collect_rows(model.score(test_df), "doc_id", "score")
    ]
    assert scores[0] > scores[1] + 0.02 and scores[2] > scores[3] + 0.02


def test_small_partitions_are_coalesced_into_one_update_per_core_without_losing_rows(
    spark,
):
    sc = spark.sparkContext
    num_cores, task_count, row_count = sc.defaultParallelism, *map(
        sc.accumulator, (0, 0)
    )

    def train_partition(batches, weights, rate):
        task_count.add(1)
        weights += rate
        for batch in batches:
            row_count.add(len(batch))
            yield len(batch)

    examples_df = spark.range(
        0, 100 * num_cores, numPartitions=5 * num_cores
    ).selectExpr("id % 1 AS step")
    weights = language_model._fit_weights(
        examples_df, train_partition, SMALL_SHAPE.zeros(), steps=1, rate=0.5
    )
    assert (task_count.value, row_count.value) == (num_cores, 100 * num_cores)
    assert (weights.value == 0.5).all()


@pytest.mark.parametrize("tokens", [1, 7, 2048])
def test_batched_updates_match_sequential_updates(tokens):
    rng = np.random.default_rng(tokens)
    rows = rng.zipf(1.3, (6, tokens)) % 4096
    weights, gradient = (
        rng.normal(size=(n, 8)).astype(np.float32) for n in (4096, tokens)
    )
    step_sizes = rng.random(4096, np.float32)
    expected = weights.copy()
    np.add.at(expected, rows, gradient * step_sizes[rows, None])
    unique_rows, use_counts, token_indices = maxent._group_tokens_by_row(rows)
    maxent._apply_row_gradients(
        weights,
        unique_rows,
        use_counts,
        step_sizes[unique_rows],
        token_indices,
        gradient,
    )
    assert np.array_equal(weights, expected)


@pytest.mark.parametrize("hash_bits", [3, 12, 18])
def test_updates_are_exact_for_any_table_size_with_row_shared_by_all_tokens(hash_bits):
    rng = np.random.default_rng(hash_bits)
    table_size = 1 << hash_bits
    rows = rng.integers(table_size, size=(8, 1500))
    rows[2] = table_size - 1
    weights, gradient = (
        rng.normal(size=(n, 8)).astype(np.float32) for n in (table_size, 1500)
    )
    step_sizes = rng.random(table_size, np.float32)
    expected = weights.copy()
    np.add.at(expected, rows, gradient * step_sizes[rows, None])
    unique_rows, use_counts, token_indices = maxent._group_tokens_by_row(rows)
    maxent._apply_row_gradients(
        weights,
        unique_rows,
        use_counts,
        step_sizes[unique_rows],
        token_indices,
        gradient,
    )
    assert np.array_equal(weights, expected)


def test_words_in_single_leaf_trees_have_zero_log_lift_and_do_not_affect_others():
    rng = np.random.default_rng(1)
    trees = maxent.WordTrees(*np.array([[0, 1, 1], [7, 90, 3], [1, 2, 40]]))
    tree_softmax = maxent.TreeSoftmax(
        trees, rng.normal(size=SMALL_SHAPE.zeros().shape).astype(np.float32)
    )
    leaves = np.append(np.zeros(3000, np.int64), rng.integers(43, size=3000))
    history = SMALL_SHAPE.features(leaves, np.array([len(leaves)]))
    lifts = tree_softmax.log10_lifts(history, leaves)
    assert not lifts[leaves == 0].any() and lifts[leaves > 0].all()
    unbatched_lifts = [
        tree_softmax.log10_lifts(history[:, [n]], leaves[[n]])[0]
        for n in range(0, 6000, 100)
    ]
    assert lifts[::100] == pytest.approx(unbatched_lifts, abs=1e-5)


def test_short_text_lookup_memory_does_not_scale_with_head_vocabulary(spark):
    vocabulary_df = spark.range(50_000).selectExpr(
        "concat('w', id) AS token", "id + 1 AS count"
    )
    lexicon = language_model._build_lexicon(vocabulary_df, SMALL_SHAPE, 50_000)
    tokens = Tokens.of(pa.array(["w7 unseen w49999"]))
    pool = pa.default_memory_pool()
    bytes_before = pool.total_bytes_allocated()
    _, _, leaves = lexicon.read(tokens)
    assert lexicon.leaf_counts[leaves].tolist() == [8, 0, 50_000, 0]
    assert pool.total_bytes_allocated() - bytes_before < len(lexicon.head)


@pytest.mark.parametrize("head", [["ab", "", "cd", "é", "ef"], ["cd"], []])
def test_token_ranks_are_correct_despite_hash_collisions(monkeypatch, head):
    def hash_by_length(strings):
        return np.array([len(value) for value in strings.to_pylist()], np.uint64)

    monkeypatch.setattr(language_model, "hash_strings", hash_by_length)
    tokens = pa.array(["ef", "gh", "", "longer", "cd", "e", "é", "ab"])
    ranks = HeadTokenIndex(pa.array(head, pa.string())).ranks(
        tokens, hash_by_length(tokens)
    )
    assert ranks.tolist() == [
        head.index(token) if token in head else -1 for token in tokens.to_pylist()
    ]


def test_cached_and_computed_paths_give_same_lifts(monkeypatch):
    rng = np.random.default_rng(1)
    trees = maxent.WordTrees(
        *np.array([[0, 1, 1, 2], [7, 90, 3, 1], [1, 2, 40, 40_000]])
    )
    tree_softmax = maxent.TreeSoftmax(
        trees, rng.normal(size=SMALL_SHAPE.zeros().shape).astype(np.float32)
    )
    leaves = np.append(np.arange(50), rng.integers(40_043, size=5000))
    history = SMALL_SHAPE.features(leaves, np.array([1, 2, len(leaves) - 3]))
    cached_lifts = tree_softmax.log10_lifts(history, leaves)
    monkeypatch.setattr(maxent, "_KEPT_LEAVES", 0)
    assert np.array_equal(tree_softmax.log10_lifts(history, leaves), cached_lifts)


def test_word_probabilities_are_normalized_per_output_for_any_weights():
    outputs, masses, word_counts = np.array(
        [[0, 1, 1, 1], [7, 90, 3, 1], [1, 2, 40, 5000]]
    )
    weights = (
        np.random.default_rng(1)
        .normal(size=SMALL_SHAPE.zeros().shape)
        .astype(np.float32)
    )
    history = SMALL_SHAPE.features(np.array([5, 9, 2, 7]), np.array([4]))[
        :, [3] * word_counts.sum()
    ]
    tree_softmax = maxent.TreeSoftmax(
        maxent.WordTrees(outputs, masses, word_counts), weights
    )
    lifts = tree_softmax.log10_lifts(history, np.arange(word_counts.sum()))
    totals = np.bincount(
        outputs.repeat(word_counts), masses.repeat(word_counts) * 10**lifts
    )
    assert totals == pytest.approx([7, 5300], 1e-5)


def test_output_probabilities_sum_to_one_for_any_weights():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=SMALL_SHAPE.zeros().shape).astype(np.float32)
    model = FactoredSoftmax(SMALL_SHAPE, rng.random(SMALL_SHAPE.outputs) + 0.5, weights)
    history = SMALL_SHAPE.features(np.array([5, 9, 2, 7]), np.array([4]))[
        :, [3] * SMALL_SHAPE.outputs
    ]
    total = (
        10 ** model.log10_probabilities(history, np.arange(SMALL_SHAPE.outputs))
    ).sum()
    assert total == pytest.approx(1, abs=1e-5)


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(documents(spark, []), SMALL_SHAPE)
    assert model.score(documents(spark, [])).count() == 0
    uniform_score = pytest.approx(-3 * math.log10(SMALL_SHAPE.outputs))
    actual = collect_rows(model.score(documents(spark, [(1, "two words")])))
    assert actual == [(1, 3, 0, pytest.approx(0, abs=1e-8), uniform_score)]
