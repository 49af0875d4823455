"""Detect and redact credentials in text using only column expressions.

A high-recall regex extracts candidates, and a random forest filters out false positives. Its
features are the candidate's length, character transitions and dictionary coverage, the file path
and the surrounding words. The trained trees are compiled into one SQL expression that scores the
candidates within their document's row, so a scan needs no shuffle and runs entirely in the JVM.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.functions.columns import record
from innflow.llm.expressions import prefix_sums
from innflow.llm.secret_features import (
    CANDIDATE_PATTERN,
    VALUE_PREFIX_PATTERN,
    candidate_features,
    build_dictionary,
)
from innflow.llm.secret_seeds import generate_seed_findings
from innflow.workspace import materialize_as_parquet

REDACTION_MARKER = "[REDACTED]"

# Maximum number of labelled findings used to fit the forest, sampled by hash.
MAX_TRAINING_FINDINGS = 200_000

_FINDING_COLUMNS = ["value", "before", "after", "path"]


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree in a tree's debug string to SQL over the feature array ``x``."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(round(float(line.removeprefix("Predict:"))))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _tree_to_sql(lines)
    _ = next(lines)
    right = _tree_to_sql(lines)
    return f"if(x[{feature}] <= {threshold}D, {left}, {right})"


def forest_vote_share(
    forest: RandomForestClassificationModel, features_col: str
) -> Column:
    """Return the fraction of trees that predict 1 for each feature array in ``features_col``."""
    tree_exprs = [
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in forest.trees
    ]
    return F.expr(
        f"transform({features_col}, x -> ({' + '.join(tree_exprs)}) / {len(tree_exprs)})"
    )


@dataclass(frozen=True)
class SecretScanner:
    """Classifies a candidate as a secret if its vote share is at least ``min_votes``.

    The threshold is inclusive, so ties are redacted.
    """

    forest: RandomForestClassificationModel
    dictionary: Sequence[str]
    min_votes: float = 0.5

    def scan(self, docs: DataFrame, path_col: str = "source") -> DataFrame:
        """Return ``(doc_id, n_candidates, n_secrets, findings, text)`` for every row.

        ``findings`` holds each secret's ``start`` (0-based, in code points), ``length`` and
        ``probability``, but not its value. Secrets are redacted in ``text``. Null text stays null,
        null or empty text has no findings, and long text is scanned in full. A null path provides
        no signal. Rows are scanned independently, regardless of id. Extra columns are ignored.
        """
        return self._judge(docs, path_col).select(
            "row.doc_id",
            "n_candidates",
            F.size("findings").alias("n_secrets"),
            "findings",
            "text",
        )

    def redact(self, docs: DataFrame, path_col: str = "source") -> DataFrame:
        """Redact secrets and update ``n_chars`` if present, preserving all rows and columns."""
        text, row = F.col("text"), F.col("row")
        redacted_row = row.withField("text", text)
        if "n_chars" in docs.columns:
            length = F.when(text != row["text"], F.length(text)).otherwise(
                row["n_chars"]
            )
            redacted_row = redacted_row.withField("n_chars", length)
        return (
            self._judge(docs, path_col)
            .select(redacted_row.alias("row"))
            .select("row.*")
        )

    def _judge(self, docs: DataFrame, path_col: str) -> DataFrame:
        text = F.col("row.text")
        matches = F.col("matches")
        gaps = F.col("gaps")

        def build_candidate(match: Column, index: Column) -> Column:
            prefix = F.regexp_extract(match, VALUE_PREFIX_PATTERN, 0)
            value = F.regexp_replace(match, VALUE_PREFIX_PATTERN, "")
            return record(
                before=F.concat(gaps[index], prefix), value=value, after=gaps[index + 1]
            )

        def extract_features(candidate: Column, index: Column) -> Column:
            before = F.concat_ws("", F.get(matches, index - 1), candidate["before"])
            context = before, candidate["after"], F.col("row")[path_col]
            return candidate_features(candidate["value"], *context, self.dictionary)

        def build_finding(scored: Column) -> Column:
            length = F.length(scored["candidates"]["value"])
            return record(
                start=scored["ends"] - length,
                length=length,
                probability=scored["votes"],
            )

        def redact_candidate(candidate: Column, vote_share: Column) -> Column:
            value = F.when(vote_share >= self.min_votes, REDACTION_MARKER).otherwise(
                candidate["value"]
            )
            return F.concat(candidate["before"], value)

        all_matches = F.coalesce(
            F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0), F.array()
        )
        span_lengths = F.transform(
            "candidates", lambda x: F.length(x["before"]) + F.length(x["value"])
        )
        scored_df = (
            docs.select(F.struct("*").alias("row"))
            .withColumn("matches", all_matches)
            .withColumn(
                "gaps", F.when(F.size(matches) > 0, F.split(text, CANDIDATE_PATTERN))
            )
            .withColumn("candidates", F.transform(matches, build_candidate))
            .withColumn("features", F.transform("candidates", extract_features))
            .withColumn("votes", forest_vote_share(self.forest, "features"))
            .withColumn("ends", prefix_sums(span_lengths))
        )
        findings = F.transform(
            F.arrays_zip("candidates", "ends", "votes"), build_finding
        )
        segments = F.zip_with("candidates", "votes", redact_candidate)
        redacted_text = F.concat_ws("", segments, F.element_at(gaps, -1))
        return scored_df.select(
            "row",
            F.size(matches).alias("n_candidates"),
            F.filter(findings, lambda x: x["probability"] >= self.min_votes).alias(
                "findings"
            ),
            F.when(F.size(matches) > 0, redacted_text).otherwise(text).alias("text"),
        )


def train_secret_scanner(
    docs: DataFrame,
    reviewed_findings: DataFrame | None = None,
    max_findings: int = MAX_TRAINING_FINDINGS,
    num_trees: int = 25,
    max_depth: int = 9,
) -> SecretScanner:
    """Build the dictionary from all of ``docs`` and fit the random forest on labelled findings.

    The training data is the output of ``generate_seed_findings`` plus any ``reviewed_findings``,
    which must have the columns ``value``, ``before``, ``after``, ``path`` and the boolean
    ``is_secret``. Findings with a null value or label are dropped.
    """
    dictionary = build_dictionary(docs)
    findings = generate_seed_findings(docs.sparkSession, dictionary)
    if reviewed_findings is not None:
        findings = findings.union(reviewed_findings.select(*findings.columns))
    labelled_df = findings.dropna(subset=["value", "is_secret"])
    sample_df = labelled_df.orderBy(F.xxhash64(*_FINDING_COLUMNS)).limit(max_findings)
    features_df = sample_df.select(
        candidate_features(*map(F.col, _FINDING_COLUMNS), dictionary).alias("features"),
        F.col("is_secret").cast("double").alias("label"),
    )
    # Persist only features, never raw values. A single partition makes the fit deterministic.
    training_df = materialize_as_parquet(features_df, "secret-features").coalesce(1)
    training_df = training_df.withColumn("features", array_to_vector("features"))
    classifier = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.5",
        seed=1,
    )
    return SecretScanner(classifier.fit(training_df), dictionary)
