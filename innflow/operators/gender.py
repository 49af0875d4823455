"""Gender inference from first names, by dictionary lookup or a suffix model."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.functions.columns import record
from innflow.functions.text import scrub
from innflow.operators.shaping import union_all
from innflow.operators.sizing import broadcast_if_small
from innflow.workspace import materialize

FEMALE, MALE = "Female", "Male"

NAME = "name_lowercase"

# Longer values are notes typed into the name field.
MAX_NAME_LENGTH = 19

# A name goes into the test split if its MD5 starts with one of these hex digits (3/16 of names).
TEST_SPLIT_DIGITS = ("0", "1", "2")


def get_distinct_first_names(
    people: DataFrame, column: str = "first_name"
) -> DataFrame:
    """Return the distinct cleaned first names of at most ``MAX_NAME_LENGTH`` characters."""
    names = people.select(scrub(F.col(column)).alias(NAME))
    return names.filter(F.length(NAME) <= MAX_NAME_LENGTH).distinct()


def lookup_genders(
    people: DataFrame, given_names: DataFrame, column: str = "first_name"
) -> DataFrame:
    """Look up each first name's gender in the dictionary. Unknown names are dropped."""
    known_genders = given_names.filter(F.col("gender").isNotNull())
    return get_distinct_first_names(people, column).join(
        known_genders.select(F.col("given_name").alias(NAME), "gender"), NAME
    )


def split_labelled_names(given_names: DataFrame) -> DataFrame:
    """Assign each labelled dictionary name to the ``train`` or ``test`` split in ``name_set``."""
    is_held_out = F.left(F.md5("given_name"), F.lit(1)).isin(*TEST_SPLIT_DIGITS)
    return given_names.filter(F.col("gender").isin(FEMALE, MALE)).select(
        F.col("given_name").alias(NAME),
        F.when(is_held_out, "test").otherwise("train").alias("name_set"),
        F.col("gender").alias("known_gender"),
    )


def add_unlabelled_names(labelled: DataFrame, guests: DataFrame) -> DataFrame:
    """Append the guest first names missing from ``labelled``, with ``name_set`` set to ``new``."""
    unlabelled = get_distinct_first_names(guests).join(labelled, NAME, "left_anti")
    return union_all([labelled, unlabelled.withColumn("name_set", F.lit("new"))])


def _ending(length: int) -> Column:
    return F.when(F.length(NAME) >= length, F.right(NAME, F.lit(length)))


@dataclass(frozen=True)
class SuffixModel:
    """Label counts per name suffix, smoothed from the shortest suffix to the longest.

    The estimate for each suffix is the prior for the next longer one, with a pseudo-count of
    ``prior_weight``. A frequent long suffix therefore dominates the score while a rare one has
    little effect, which prevents overfitting to noisy labels.
    """

    endings: DataFrame
    longest_ending: int
    prior_weight: float

    def predict(self, names: DataFrame) -> DataFrame:
        """Add ``female_score`` and ``predicted_gender``."""
        suffix_counts = broadcast_if_small(self.endings)
        scored = names.withColumn("female_score", F.lit(0.5))
        for length in range(1, self.longest_ending + 1):
            smoothed_female_count = F.col("_ending.female") + self.prior_weight * F.col(
                "female_score"
            )
            posterior = smoothed_female_count / (
                F.col("_ending.names") + self.prior_weight
            )
            scored = (
                scored.join(
                    suffix_counts, _ending(length) == F.col("_ending.text"), "left"
                )
                .withColumn("female_score", F.coalesce(posterior, "female_score"))
                .drop("_ending")
            )
        prediction = F.when(F.col("female_score") >= 0.5, FEMALE).otherwise(MALE)
        return scored.withColumn("predicted_gender", prediction)


def fit_suffix_model(
    train: DataFrame, max_suffix_length: int = 4, prior_weight: float = 4.0
) -> SuffixModel:
    """Fit the model on names with a ``known_gender``, in a single aggregation."""
    suffixes = F.array_compact(
        F.array(*(_ending(n) for n in range(1, max_suffix_length + 1)))
    )
    counts = record(
        text=F.col("text"),
        names=F.count("*"),
        female=F.count_if(F.col("known_gender") == FEMALE),
    )
    suffix_counts = (
        train.select(F.explode(suffixes).alias("text"), "known_gender")
        .groupBy("text")
        .agg(counts.alias("_ending"))
        .select("_ending")
    )
    return SuffixModel(materialize(suffix_counts), max_suffix_length, prior_weight)


def compute_prediction_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the name count, correct prediction count and accuracy per labelled ``name_set``."""
    return (
        predictions.filter(F.col("known_gender").isNotNull())
        .groupBy("name_set")
        .agg(
            F.count("*").alias("name_count"),
            F.count_if(F.col("predicted_gender") == F.col("known_gender")).alias(
                "correct_count"
            ),
        )
        .withColumn("accuracy", F.col("correct_count") / F.col("name_count"))
    )
