"""Quality filtering by weak supervision, using only column expressions.

Each labeling rule votes positive, votes negative or abstains. No labeled data is needed: each
rule's accuracy on good and bad documents is estimated from the agreement between rules, using
expectation-maximisation (Dawid and Skene, 1979). A document is kept if its posterior probability
of being good is high enough, so one unreliable rule cannot reject it.

Fitting needs only the document count per vote pattern. That table covers the whole corpus but has
at most ``3 ** len(rules)`` rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.llm.expressions import expand_struct_fields
from innflow.llm.rows import text_or_empty
from innflow.llm.signals import compute_text_signals
from innflow.workspace import materialize_as_parquet

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Limits the vote pattern table to about half a million rows.
MAX_RULES = 12


class LabelingRule(NamedTuple):
    """A pair of SQL predicates over the signals that label a document as good or bad."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return 1 (good), -1 (bad) or 0 (abstain). Every rule abstains on text with no words."""
        vote_expr = F.when(F.col("n_words") == 0, 0).when(F.expr(self.bad), -1)
        return vote_expr.when(F.expr(self.good), 1).otherwise(0)


LABELING_RULES = (
    LabelingRule("symbols", "n_symbols / n_words < 0.02", "n_symbols / n_words > 0.1"),
    LabelingRule(
        "letters",
        "n_non_letters / word_chars < 0.08",
        "n_non_letters / word_chars > 0.25",
    ),
    LabelingRule(
        "real_words",
        "n_letterless_words / n_words < 0.05",
        "n_letterless_words / n_words > 0.3",
    ),
    LabelingRule(
        "stutter", "n_stutters / n_words < 0.05", "n_stutters / n_words > 0.25"
    ),
    LabelingRule(
        "capitals", "n_capitals / word_chars < 0.1", "n_capitals / word_chars > 0.4"
    ),
    LabelingRule(
        "shouting", "n_exclamations / n_words < 0.02", "n_exclamations / n_words > 0.25"
    ),
    LabelingRule(
        "word_length",
        "word_chars / n_words BETWEEN 4.5 AND 7",
        "word_chars / n_words NOT BETWEEN 3 AND 10",
    ),
    # Vocabulary size grows sublinearly with length, so normalize by a power of the word count.
    LabelingRule(
        "variety",
        "n_distinct_words / pow(n_words, 0.9) > 1.1",
        "n_distinct_words / pow(n_words, 0.8) < 1",
    ),
    LabelingRule("repeated_lines", "n_dup_lines = 0", "n_dup_lines / n_lines > 0.4"),
    LabelingRule(
        "repeated_phrases", "n_repeat_words = 0", "n_repeat_words / n_words > 0.3"
    ),
    LabelingRule(
        "sentences", "n_ended_lines = n_lines", "n_ended_lines / n_lines < 0.5"
    ),
)

# Priors: the fraction of good documents, and the probability of a positive vote on a bad and on a
# good document. Their pseudo-count is a few documents plus a small fraction of the corpus, which
# prevents small corpora and corpora without low-quality text from being split at random.
_PRIOR_GOOD = 0.8
_PRIOR_POSITIVE_VOTE_PROB = np.array([[0.7], [0.995]])
_PRIOR_DOCUMENTS = 20
_PRIOR_SHARE = 0.005


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model that combines rule votes into a quality probability.

    ``approval`` holds each rule's positive vote probability on bad (row 0) and good (row 1) texts.
    """

    rules: Sequence[LabelingRule]
    good_share: float
    approval: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray]:
        """Return the prior log odds of good and each rule's log-likelihood ratios for -1, 0 and 1."""
        p_given_bad, p_given_good = self.approval
        vote_weights = np.log(
            [
                (1 - p_given_good) / (1 - p_given_bad),
                np.ones_like(p_given_good),
                p_given_good / p_given_bad,
            ]
        ).T
        return float(np.log(self.good_share / (1 - self.good_share))), vote_weights

    def judge(self, signals: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Add ``base_failed``, ``kept``, ``quality_probability`` and ``objections`` columns.

        ``objections`` names the rules that voted negative. Texts that are too short or too
        repetitive fail the base check regardless of the votes. ``min_probability`` is inclusive.
        """
        log_odds, vote_weights = self.evidence()
        for rule, weights in zip(self.rules, vote_weights.tolist(), strict=True):
            log_odds = F.lit(weights)[rule.vote() + 1] + log_odds
        probability = 1 / (1 + F.exp(-F.lit(log_odds)))
        n_words = F.col("n_words")
        is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
        base_failed = (n_words < MIN_WORDS) | is_repetitive
        failed_rules = (F.when(rule.vote() < 0, rule.name) for rule in self.rules)
        return signals.withColumns(
            {
                "base_failed": base_failed,
                "kept": ~base_failed & (probability >= min_probability),
                "quality_probability": probability,
                "objections": F.array_compact(F.array(*failed_rules)),
            }
        )


def add_quality_signals(docs: DataFrame) -> DataFrame:
    """Add the ``compute_text_signals`` columns for each full text, replacing same-named columns.

    Null text is treated as empty, so all its signals are 0 and it fails the base check. Only
    ``text`` is read. Duplicate rows are preserved and get the same result.
    """
    return expand_struct_fields(docs, compute_text_signals(text_or_empty()))


def fit_label_model(
    signals: DataFrame,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    iterations: int = 200,
) -> LabelModel:
    """Estimate rule accuracies from the votes on all rows. Empty input yields the priors."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules can be weighed together")
    patterns = signals.groupBy(
        *(rule.vote().alias(f"vote_{n}") for n, rule in enumerate(rules))
    )
    pattern_counts = np.array(sorted(patterns.count().collect()), np.int64)
    votes, counts = np.split(
        pattern_counts.reshape(-1, len(rules) + 1), [len(rules)], axis=1
    )
    pseudo_count = _PRIOR_DOCUMENTS + _PRIOR_SHARE * counts.sum()

    model = LabelModel(
        rules, _PRIOR_GOOD, np.tile(_PRIOR_POSITIVE_VOTE_PROB, len(rules))
    )
    for _ in range(iterations):
        prior_log_odds, vote_weights = model.evidence()
        p_good = 1 / (
            1
            + np.exp(
                -prior_log_odds
                - vote_weights[np.arange(len(rules)), votes + 1].sum(axis=1)
            )
        )
        expected_counts = np.array([1 - p_good, p_good]) * counts.T
        positive_counts = (
            expected_counts @ (votes > 0) + pseudo_count * _PRIOR_POSITIVE_VOTE_PROB
        )
        positive_vote_prob = positive_counts / (
            expected_counts @ (votes != 0) + pseudo_count
        )
        # Clamp so that a rule can become uninformative but its polarity never flips.
        positive_vote_prob[0] = positive_vote_prob.min(axis=0)
        good_share = (expected_counts[1].sum() + pseudo_count * _PRIOR_GOOD) / (
            counts.sum() + pseudo_count
        )
        model = LabelModel(rules, good_share, positive_vote_prob)
    return model


def drop_low_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = LABELING_RULES
) -> DataFrame:
    """Fit a label model on ``docs`` and return the rows that pass, with all columns unchanged.

    Computing signals costs far more than writing the text, so rows are materialized with their
    signals. Signals are computed once per text, and no text is shuffled.
    """
    rows = docs.select(F.struct("*").alias("row"), "text")
    signals = materialize_as_parquet(add_quality_signals(rows).drop("text"), "signals")
    return fit_label_model(signals, rules).judge(signals).filter("kept").select("row.*")
