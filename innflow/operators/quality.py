"""Apply data quality checks to a table to build count reports and tag rows for quarantine."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innflow.functions.columns import named, record, explode_structs
from innflow.functions.times import to_epoch_seconds, start_of_day_utc, to_utc_date
from innflow.operators.rules import Check, Suite
from innflow.operators.shaping import union_all
from innflow.operators.skew import with_group_aggregate

TAGS_COLUMN = "validation_descriptions"

COUNT_COLUMNS = ("validated_rows_count", "total_rows_count", "diff")

_COUNTS_TYPE = (
    "array<struct<column_name:string,rule_name:string,"
    "validated_rows_count:bigint,total_rows_count:bigint>>"
)


def compute_rule_counts(
    df: DataFrame, checks: Sequence[Check], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count the validated and total rows per check and group in a single scan.

    A uniqueness check counts the distinct non-null values instead of passing rows.
    """
    return _aggregate_check_counts(df, checks, group_by, count_unique=F.count_distinct)


def _aggregate_check_counts(
    df: DataFrame,
    checks: Sequence[Check],
    group_by: Sequence[str],
    count_unique: Callable[[Column], Column],
) -> DataFrame:
    counts = (
        record(
            column_name=check.column,
            rule_name=check.rule.name,
            validated_rows_count=(
                count_unique(named(check.column))
                if check.is_uniqueness
                else F.count_if(check.passes())
            ),
            total_rows_count=F.count("*"),
        )
        for check in checks
    )
    aggregated = df.groupBy(*group_by).agg(
        F.array(*counts).cast(_COUNTS_TYPE).alias("_counts")
    )
    return aggregated.select(*group_by, F.inline("_counts"))


def with_diff(counts: DataFrame) -> DataFrame:
    """Add ``diff``, the total minus validated rows. It includes nulls that are not quarantined."""
    return counts.withColumn(
        "diff", F.col("total_rows_count") - F.col("validated_rows_count")
    )


def suite_name_columns(suite: Suite) -> list[Column]:
    """Return the ``db_name`` and ``table_name`` columns that every report starts with."""
    return [
        F.lit(suite.db_name).alias("db_name"),
        F.lit(suite.table_name).alias("table_name"),
    ]


def report_time(day: date) -> int:
    """Return the report timestamp for a day: its UTC midnight in epoch seconds."""
    return to_epoch_seconds(start_of_day_utc(day))


def build_quality_report(df: DataFrame, suite: Suite, day: date) -> DataFrame:
    """Build a table's daily count report, with ``column_name`` formatted as ``<column>_<rule>``."""
    return with_diff(compute_rule_counts(df, suite.checks)).select(
        *suite_name_columns(suite),
        F.concat_ws("_", "column_name", "rule_name").alias("column_name"),
        "rule_name",
        *COUNT_COLUMNS,
        F.lit(report_time(day)).cast("bigint").alias("report_time"),
    )


def format_daily_report(results: DataFrame, day: date) -> DataFrame:
    """Filter the stored count reports to one day and format the counts for display."""
    report = results.filter(F.col("report_time") == report_time(day)).drop(
        "report_time"
    )
    count_columns = [name for name, data_type in report.dtypes if data_type == "bigint"]
    return report.withColumns(
        {name: F.format_number(name, 0) for name in count_columns}
    )


def flag_duplicates(df: DataFrame, column: str, prefix: str | None = None) -> DataFrame:
    """Add ``<prefix>_copies``, the number of rows with the same value, and ``<prefix>_duplicate``.

    Every occurrence of a duplicated value is flagged, including the first. Nulls get a count of 0.
    """
    count_column = f"{prefix or column}_copies"
    flag_column = f"{prefix or column}_duplicate"
    return (
        with_group_aggregate(df, column, count_column, F.count("*"))
        .withColumn(
            count_column,
            F.coalesce(named(count_column), named(column).isNotNull().cast("bigint")),
        )
        .withColumn(flag_column, named(count_column) > 1)
    )


def tag_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add the tags of each row's failed checks, sorted by column and rule, or ``''`` if none fail.

    Without uniqueness checks this is a plain projection, so it also supports streaming.
    """
    flagged, tags = df, []
    for index, check in enumerate(
        sorted(checks, key=lambda c: (c.column, c.rule.name))
    ):
        if check.is_uniqueness:
            flagged = flag_duplicates(flagged, check.column, f"_check{index}")
            is_violation = F.col(f"_check{index}_duplicate")
        else:
            is_violation = check.is_broken()
        tags.append(F.when(is_violation, check.tag))
    source_columns = [named(name) for name in df.columns if name != TAGS_COLUMN]
    return flagged.select(*source_columns, F.concat_ws("", *tags).alias(TAGS_COLUMN))


def tag_counts(tagged: DataFrame, suite: Suite) -> DataFrame:
    """Return one row per check, with the number of rows that have its tag in ``tagged_rows``."""
    tags = F.concat(F.lit(";"), TAGS_COLUMN)
    counts = (
        record(
            column_name=f"{check.column}_{check.rule.name}",
            tagged_rows=F.count_if(tags.contains(f";{check.tag}")),
        )
        for check in suite.checks
    )
    aggregated = tagged.agg(F.array(*counts).alias("_counts"))
    return aggregated.select(*suite_name_columns(suite), F.inline("_counts"))


def is_clean() -> Column:
    """Return whether a tagged row has no rule violations."""
    return F.col(TAGS_COLUMN) == ""


def clean_rows(tagged: DataFrame) -> DataFrame:
    """Return the rows with no rule violations."""
    return tagged.filter(is_clean())


def filter_quarantined_rows(tagged: DataFrame) -> DataFrame:
    """Return the rows with at least one violation, the exact complement of ``clean_rows``."""
    return tagged.filter(~is_clean())


def explode_failing_values(
    df: DataFrame, checks: Sequence[Check], keys: Sequence[str]
) -> DataFrame:
    """Return one row per input row and failed row-level check, with the failing value."""
    check_results = (
        record(
            column_name=check.column,
            rule_name=check.rule.name,
            bad_value=named(check.column).cast("string"),
            broken=check.is_broken(),
        )
        for check in checks
    )
    return (
        df.select(*keys, explode_structs(check_results)).filter("broken").drop("broken")
    )


def violation_patterns(df: DataFrame, suite: Suite) -> DataFrame:
    """Return the count and fraction of a table's rows for each combination of violation tags."""
    total_rows = F.sum("row_count").over(Window.partitionBy("db_name", "table_name"))
    return (
        tag_violations(df, suite.checks)
        .groupBy(*suite_name_columns(suite), TAGS_COLUMN)
        .agg(F.count("*").alias("row_count"))
        .withColumn("row_share", F.col("row_count") / total_rows)
    )


def explode_checked_values(
    df: DataFrame, checks: Sequence[Check], keep: Sequence[str]
) -> DataFrame:
    """Return one row per input row and check with a non-null value, as a string in ``checked_value``."""
    values = (
        record(
            column_name=check.column,
            rule_name=check.rule.name,
            checked_value=named(check.column).cast("string"),
        )
        for check in checks
    )
    return df.select(*keep, explode_structs(values)).filter(
        F.col("checked_value").isNotNull()
    )


def compute_additive_counts(
    df: DataFrame, suite: Suite, period: str, new_values: DataFrame | None
) -> DataFrame:
    """Compute per-period rule counts that can be summed across batches.

    Distinct counts are not additive, so a uniqueness check counts ``new_values`` instead: the
    values from ``explode_checked_values`` that no other batch has counted.
    """
    counts = _aggregate_check_counts(
        df, suite.checks, [period], count_unique=lambda _: F.lit(0)
    )
    if new_values is None:
        return counts
    distinct_counts = new_values.groupBy(period, "column_name", "rule_name").agg(
        F.count("*").alias("validated_rows_count"), F.lit(0).alias("total_rows_count")
    )
    return union_all([counts, distinct_counts])


def sum_counts(counts: DataFrame, period: str) -> DataFrame:
    """Sum the output of ``compute_additive_counts`` into one row per period and check."""
    return counts.groupBy(period, "column_name", "rule_name").agg(
        F.sum("validated_rows_count").alias("validated_rows_count"),
        F.sum("total_rows_count").alias("total_rows_count"),
    )


def filter_arrived_before(df: DataFrame, arrival_column: str, day: date) -> DataFrame:
    """Return the rows that arrived before the start of ``day`` in UTC."""
    return df.filter(named(arrival_column) < F.lit(start_of_day_utc(day)))


def compute_rule_history(
    df: DataFrame, suite: Suite, arrival_column: str, first_day: date, last_day: date
) -> DataFrame:
    """Backfill the rule counts for each day in the range without scanning the table once per day.

    Each day's report covers the rows that arrived before that day began. Every row and distinct
    value is counted once, on the first day that covers it, and carried forward to all later days.
    """
    arrived_rows = filter_arrived_before(df, arrival_column, last_day).withColumn(
        "report_day",
        F.greatest(F.date_add(to_utc_date(F.col(arrival_column)), 1), F.lit(first_day)),
    )
    new_values = None
    if uniqueness_checks := suite.uniqueness_checks():
        new_values = (
            explode_checked_values(arrived_rows, uniqueness_checks, keep=["report_day"])
            .groupBy("column_name", "rule_name", "checked_value")
            .agg(F.min("report_day").alias("report_day"))
        )
    zero_counts = compute_rule_counts(df.limit(0), suite.checks).withColumn(
        "report_day", F.lit(first_day)
    )
    increments = union_all(
        [
            zero_counts,
            compute_additive_counts(arrived_rows, suite, "report_day", new_values),
        ]
    )
    carried_forward = increments.withColumn(
        "report_day", F.explode(F.sequence("report_day", F.lit(last_day)))
    )
    return sum_counts(carried_forward, "report_day").select(
        *suite_name_columns(suite),
        "column_name",
        "rule_name",
        "report_day",
        "validated_rows_count",
        "total_rows_count",
    )


def with_pass_rate_trend(history: DataFrame) -> DataFrame:
    """Add each day's ``pass_rate`` and the previous day's rate to ``compute_rule_history`` output."""
    check_window = Window.partitionBy(
        "db_name", "table_name", "column_name", "rule_name"
    )
    return history.withColumn(
        "pass_rate", F.try_divide("validated_rows_count", "total_rows_count")
    ).withColumn(
        "previous_rate", F.lag("pass_rate").over(check_window.orderBy("report_day"))
    )
