"""Data-quality queries: configured rules, individual checks and profiling."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innflow.functions.columns import record
from innflow.functions.times import utc_instant
from innflow.operators import profiling, quality
from innflow.operators.entities import BOOKING_STATES
from innflow.operators.rules import (
    BUILT_IN_RULES,
    Check,
    Suite,
    add_custom_rule,
    build_suites,
    get_suite,
)
from innflow.operators.shaping import union_all
from innflow.plans.quality import QualityJob, SplitTables
from innflow.queries.settings import TODAY, create_warehouse
from innflow.schemas import ARRIVAL_COLUMNS
from innflow.sources.tables import InputTables

FORM_TABLES = ("signup_forms", "quiz_forms")
RAW_TABLES = ("guests", "reservations", *FORM_TABLES)

HASH_CHECKS = {
    "signup_forms": [
        Check("account_hash", BUILT_IN_RULES["valid_hash_sha256"]),
        Check("device_hash", BUILT_IN_RULES["valid_hash_sha1"]),
    ],
    "quiz_forms": [
        Check("session_key", BUILT_IN_RULES["valid_hash_sha1_digits_appended"])
    ],
}


def _create_quality_job(spark: SparkSession, data_dir: str) -> QualityJob:
    inputs = InputTables(spark, data_dir)
    return QualityJob(inputs["rule_config"], inputs, create_warehouse(spark))


def _split_table(
    spark: SparkSession, data_dir: str, db_name: str, table_name: str
) -> SplitTables:
    inputs = InputTables(spark, data_dir)
    split_tables = SplitTables(
        create_warehouse(spark), get_suite(inputs["rule_config"], db_name, table_name)
    )
    split_tables.replace(inputs[table_name])
    return split_tables


def _union_per_table(
    names: Sequence[str], build_df: Callable[[str], DataFrame]
) -> DataFrame:
    return union_all(
        build_df(name).select(F.lit(name).alias("table_name"), "*") for name in names
    )


def quality_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all configured rules and return today's report with clean and quarantined row counts."""
    return _create_quality_job(spark, data_dir).run(TODAY)


def quality_quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotel database's quarantined guest rows with the rules each one violates."""
    quarantine_df = _split_table(spark, data_dir, "db_hotel", "guests").quarantine()
    return quarantine_df.select(
        "id",
        "landed_at",
        "first_name",
        "email",
        "birth_date",
        "loyalty_code",
        quality.TAGS_COLUMN,
    )


def quality_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quiz submissions that violate none of the web database's rules."""
    return _split_table(spark, data_dir, "db_web", "quiz_forms").clean()


def quality_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's formatted report after running for yesterday, today and a rerun of today."""
    job = _create_quality_job(spark, data_dir)
    for report_date in (TODAY - timedelta(days=1), TODAY, TODAY):
        job.store_report(report_date, ARRIVAL_COLUMNS)
    return quality.format_daily_report(job.results.read(), TODAY)


def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's daily counts and pass rate for today and the previous 30 days."""
    job = _create_quality_job(spark, data_dir)
    job.store_history(TODAY - timedelta(days=30), TODAY, ARRIVAL_COLUMNS)
    return quality.with_pass_rate_trend(job.history.read())


def quality_violation_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each combination of rule violations per table, to help prioritize fixes."""
    return _create_quality_job(spark, data_dir).over_suites(quality.violation_patterns)


def quality_sampled_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each row-level rule's pass rate from a sample, as a quick check before a full run."""
    return _create_quality_job(spark, data_dir).over_suites(
        profiling.sampled_pass_rates
    )


def quality_custom_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pass and quarantine counts for two custom rules and a built-in rule on reservations."""
    rules = add_custom_rule("valid_state", lambda state: state.isin(*BOOKING_STATES))
    rules = add_custom_rule(
        "valid_party_size", lambda adult_count: adult_count.between(1, 3), rules
    )
    checks = [
        Check("booking_state", rules["valid_state"]),
        Check("adult_count", rules["valid_party_size"]),
        Check("customer_id", rules["valid_is_not_null"]),
    ]
    suite = Suite("db_hotel", "reservations", checks)
    reservations_df = InputTables(spark, data_dir)["reservations"]
    split_tables = SplitTables(create_warehouse(spark), suite)
    split_tables.replace(reservations_df)

    count_structs = (
        record(
            rule_name=check.rule.name,
            tagged_rows=F.count_if(F.col(quality.TAGS_COLUMN).contains(check.tag)),
            quarantined_rows=F.count("*"),
        )
        for check in checks
    )
    quarantine_counts_df = (
        split_tables.quarantine()
        .agg(F.array(*count_structs).alias("rules"))
        .select(F.inline("rules"))
    )
    return (
        quality.build_quality_report(reservations_df, suite, TODAY)
        .select("rule_name", "column_name", *quality.COUNT_COLUMNS)
        .join(quarantine_counts_df, "rule_name")
    )


def quality_suggest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every candidate rule on every string column and flag those worth configuring."""
    inputs = InputTables(spark, data_dir)
    suites = build_suites(inputs["rule_config"])

    def suggest_for_table(name: str) -> DataFrame:
        configured_checks = [
            check
            for suite in suites
            if suite.table_name == name
            for check in suite.checks
        ]
        return profiling.suggest_rules(inputs[name], configured_checks)

    return _union_per_table(RAW_TABLES, suggest_for_table)


def quality_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every string column in the raw tables."""
    inputs = InputTables(spark, data_dir)
    return _union_per_table(
        RAW_TABLES, lambda name: profiling.estimate_distinct_values(inputs[name])
    )


def check_hash_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed hashed identifiers in both form tables."""
    inputs = InputTables(spark, data_dir)
    return _union_per_table(
        FORM_TABLES,
        lambda name: quality.explode_failing_values(
            inputs[name], HASH_CHECKS[name], keys=["fill_id"]
        ),
    )


def check_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct guest birth date string with its validity flag and parsed timestamp."""
    return profiling.profile_date_values(
        InputTables(spark, data_dir)["guests"], "birth_date"
    )


def flag_duplicate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return guest rows with occurrence counts and duplicate flags for e-mail and loyalty code."""
    return (
        InputTables(spark, data_dir)["guests"]
        .transform(quality.flag_duplicates, "email")
        .transform(quality.flag_duplicates, "loyalty_code", prefix="loyalty")
        .select(
            "id",
            "landed_at",
            "email",
            "email_copies",
            "email_duplicate",
            "loyalty_code",
            "loyalty_copies",
            "loyalty_duplicate",
        )
    )


def email_grammar_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the quality rule's e-mail validation with the feeds' validation, per source table."""
    inputs = InputTables(spark, data_dir)
    return _union_per_table(
        ("guests", *FORM_TABLES),
        lambda name: profiling.compare_email_validators(inputs[name]),
    )


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per source, to size the polling jobs' lookback windows."""
    inputs = InputTables(spark, data_dir)

    def estimate_delays(name: str) -> DataFrame:
        submitted_at = F.timestamp_seconds("epoch_time")
        updated_at = utc_instant(F.col("updated_utc"))
        event_time = submitted_at if name in FORM_TABLES else updated_at
        return profiling.estimate_delay_quantiles(
            inputs[name], event_time, F.col(ARRIVAL_COLUMNS[name])
        )

    return _union_per_table(RAW_TABLES, estimate_delays)
