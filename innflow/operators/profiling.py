"""Profile raw tables to choose their data quality rules and lookback windows."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.functions.columns import is_true, named, record
from innflow.functions.emails import is_contactable, is_quality_address
from innflow.functions.sketches import hll_sketch
from innflow.functions.times import MICROS_PER_SECOND, parse_date_text
from innflow.operators.quality import compute_rule_counts, suite_name_columns
from innflow.operators.rules import BUILT_IN_RULES, Check, Suite
from innflow.operators.shaping import get_string_columns, union_all
from innflow.operators.sizing import limit_sketch_partitions

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 5_000


def suggest_rules(
    df: DataFrame, configured: Sequence[Check], min_percent: int = 95
) -> DataFrame:
    """Evaluate every parameterless row-level rule on every string column in a single scan.

    A rule is ``suggested`` if it is not already configured for the column and at least
    ``min_percent`` percent of the tested values pass.
    """
    configured_pairs = {(check.column, check.rule.name) for check in configured}
    candidates = [
        rule for rule in BUILT_IN_RULES.values() if rule.test and not rule.takes_param
    ]
    # Unpivot to one row per cell so that the generated code does not grow with the column count.
    string_columns = get_string_columns(df)
    cells = df.unpivot(
        [], [named(name) for name in string_columns], "column_name", "cell"
    )
    # Placeholder rows do not affect the counts, but ensure every column appears for an empty table.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(string_columns))
    )
    cells = union_all(
        [cells.withColumn("is_cell", F.lit(True)), placeholders.toDF("column_name")]
    )
    rule_stats = (
        record(
            rule_name=rule.name,
            tested_count=F.count("is_cell" if rule.broken_by_null else "cell"),
            passed_count=F.count_if(Check("cell", rule).passes()),
            configured=F.col("column_name").isin(
                [
                    column
                    for column, rule_name in configured_pairs
                    if rule_name == rule.name
                ]
            ),
        )
        for rule in candidates
    )
    tested_count = F.col("tested_count")
    passed_count = F.col("passed_count")
    meets_threshold = (tested_count > 0) & (
        passed_count * 100 >= tested_count * min_percent
    )
    return (
        cells.groupBy("column_name")
        .agg(F.array(*rule_stats).alias("trials"))
        .select("column_name", F.inline("trials"))
        .withColumn("suggested", ~F.col("configured") & meets_threshold)
    )


def estimate_distinct_values(df: DataFrame) -> DataFrame:
    """Return exact row and non-null counts and an approximate distinct count per string column.

    Only HLL sketches are shuffled, whereas the exact uniqueness rule shuffles every distinct value.
    """
    column_stats = (
        record(
            column_name=name,
            total_rows_count=F.count("*"),
            non_null_count=F.count(named(name)),
            distinct_estimate=F.hll_sketch_estimate(hll_sketch(named(name))),
        )
        for name in get_string_columns(df)
    )
    return (
        limit_sketch_partitions(df)
        .agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
        .withColumn("distinct_estimate", F.least("distinct_estimate", "non_null_count"))
    )


def _row_id_columns(df: DataFrame) -> list[Column]:
    """Return the file path and row index, or a partition-based ID if there is no file metadata."""
    try:
        metadata = df.metadataColumn("_metadata")
        df.select(metadata["row_index"])
    except AnalysisException:
        return [F.monotonically_increasing_id()]
    return [metadata["file_path"], metadata["row_index"]]


def sampled_pass_rates(
    df: DataFrame, suite: Suite, sample_rows: int = 20_000, seed: int = 0
) -> DataFrame:
    """Estimate each row-level check's pass rate on a uniform sample of about ``sample_rows`` rows.

    For a stored table, the sample is deterministic regardless of how the table is partitioned.
    """
    row_count = df.count()
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), *_row_id_columns(df)), F.lit(max(row_count, 1))
    )
    sample = df.filter(hash_bucket < sample_rows)
    return compute_rule_counts(sample, suite.row_checks()).select(
        *suite_name_columns(suite),
        "column_name",
        "rule_name",
        F.lit(row_count).cast("bigint").alias("total_rows_count"),
        F.col("total_rows_count").alias("sample_rows"),
        F.try_divide("validated_rows_count", "total_rows_count").alias(
            "pass_rate_estimate"
        ),
    )


def profile_date_values(df: DataFrame, column: str) -> DataFrame:
    """Return a string column's distinct non-null values with their row count and parsed date, if valid."""
    parsed = parse_date_text(named(column))
    return (
        df.filter(named(column).isNotNull())
        .groupBy(named(column))
        .agg(F.count("*").alias("row_count"))
        .withColumns({"is_valid": parsed.isNotNull(), "parsed_at": parsed})
    )


def compare_email_validators(df: DataFrame, column: str = "email") -> DataFrame:
    """Count rows and distinct addresses by outcome of the quality rule and the feeds' contactability check."""
    email = named(column)
    return (
        df.groupBy(email)
        .count()
        .groupBy(
            is_true(is_quality_address(email)).alias("quality_ok"),
            is_true(is_contactable(email)).alias("contact_ok"),
        )
        .agg(F.sum("count").alias("row_count"), F.count(email).alias("address_count"))
    )


def estimate_delay_quantiles(
    df: DataFrame,
    event_time: Column,
    arrival_time: Column,
    percentiles: Sequence[int] = (50, 90, 95, 99),
) -> DataFrame:
    """Estimate percentiles of the arrival delay in seconds, ignoring rows with a null timestamp."""
    delay_micros = F.unix_micros(arrival_time) - F.unix_micros(event_time)
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = limit_sketch_partitions(
        df.select((delay_micros / MICROS_PER_SECOND).alias("delay"))
    ).agg(
        F.count("delay").alias("row_count"),
        F.percentile_approx("delay", probabilities, QUANTILE_ACCURACY).alias("delays"),
    )
    return (
        summary.select(
            "row_count", F.posexplode("delays").alias("index", "delay_seconds")
        )
        .withColumn("percentile", F.lit(list(percentiles))[F.col("index")])
        .select("percentile", "row_count", "delay_seconds")
    )
