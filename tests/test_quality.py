"""Tests for the data quality rules and QualityJob."""

from datetime import date
from pathlib import Path

import pytest

from innflow.operators.profiling import suggest_rules
from innflow.operators.quality import (
    TAGS_COLUMN,
    filter_quarantined_rows,
    compute_rule_counts,
    tag_violations,
)
from innflow.operators.rules import (
    BUILT_IN_RULES,
    Check,
    RuleConfigError,
    Suite,
    add_custom_rule,
)
from innflow.plans.quality import QualityJob, SplitTables
from innflow.sources.tables import Databases
from tests.support import create_df, collect_rows

RULE_CONFIG_SCHEMA = "db_name string, table_name string, column_name string, rule_name string, rule_param int"
DAY = date(2025, 1, 8)


@pytest.mark.parametrize(
    ("rule", "values", "validated", "tagged"),
    [
        ("valid_is_not_null", ["a", ""], 2, [None]),
        (
            "valid_numbers_only",
            ["007", "-1", "1.5", "", "7\n"],
            1,
            ["", "-1", "1.5", "7\n"],
        ),
        ("valid_length", ["abc", "abcd"], 1, ["abc"]),
        ("distinct_values", ["a", "a", "b", None], 2, ["a", "a"]),
        ("valid_text_only", ["Ann", "", "Ann Lee", "Zoë"], 2, ["Ann Lee", "Zoë"]),
        (
            "valid_date_format",
            ["2024-02-29", "2024-02-30", "2024"],
            1,
            ["2024", "2024-02-30"],
        ),
        (
            "valid_email",
            ["ann@example.com", "ann+x@example.com"],
            1,
            ["ann+x@example.com"],
        ),
        ("valid_hash_sha256", ["a" * 64, "A" * 64], 1, ["A" * 64]),
        ("valid_hash_sha1", ["a" * 40, "a" * 39], 1, ["a" * 39]),
        (
            "valid_hash_sha1_digits_appended",
            ["A" * 40 + "_12345", "a" * 40],
            1,
            ["a" * 40],
        ),
    ],
)
def test_rule_counts_valid_rows_and_tags_violations(
    spark, rule, values, validated, tagged
):
    df = create_df(spark, "cell string", [(value,) for value in [*values, None]])
    checks = [Check("cell", BUILT_IN_RULES[rule], param=3)]
    assert collect_rows(compute_rule_counts(df, checks)) == [
        ("cell", rule, validated, len(values) + 1)
    ]
    quarantined_df = filter_quarantined_rows(tag_violations(df, checks))
    assert collect_rows(quarantined_df) == [
        (value, f"{rule}(cell);") for value in tagged
    ]


@pytest.fixture
def people(spark):
    return create_df(
        spark,
        "name string, age int",
        [("Ann", 30), ("Ann", -1), ("B0", 5), ("Cy", None)],
    )


@pytest.mark.parametrize(
    ("row", "complaint"),
    [
        (
            ("db", "people", "name", "valid_nonsense", None),
            "unknown rule valid_nonsense",
        ),
        (("db", "nobody", "name", "valid_email", None), "unknown table db.nobody"),
        (
            ("db", "people", "shoe", "valid_email", None),
            "unknown column shoe in db.people",
        ),
        (
            ("db", "people", "age", "valid_length", None),
            "valid_length on db.people.age needs",
        ),
        (("db", "people", "name", "valid_length", 9), "two different values"),
    ],
)
def test_invalid_config_raises_descriptive_error_before_writing(
    spark, warehouse, people, row, complaint
):
    config_df = create_df(
        spark, RULE_CONFIG_SCHEMA, [("db", "people", "name", "valid_length", 1), row]
    )
    with pytest.raises(RuleConfigError, match=complaint):
        QualityJob(config_df, {"people": people}, warehouse).run(DAY)
    assert not Path(warehouse.root).exists()


def test_rerun_overwrites_same_day_results_and_split_tables(spark, warehouse, people):
    rules = add_custom_rule("valid_age", lambda age: age >= 0)
    checks = [("name", "distinct_values"), ("age", "valid_age"), ("age", "valid_age")]
    config_df = create_df(
        spark, RULE_CONFIG_SCHEMA, [("db", "people", *check, None) for check in checks]
    )

    first_job = QualityJob(config_df, {"people": people}, warehouse, rules)
    first_job.store_report(date(2025, 1, 7))
    report_df = first_job.run(DAY)
    assert collect_rows(
        report_df, "column_name", "diff", "quarantined_rows", "clean_rows"
    ) == [
        ("age_valid_age", 2, 2, 2),
        ("name_distinct_values", 1, 2, 2),
    ]
    assert collect_rows(SplitTables(warehouse, first_job.suites[0]).quarantine()) == [
        ("Ann", -1, "valid_age(age);distinct_values(name);"),
        ("Ann", 30, "distinct_values(name);"),
    ]

    rerun_report_df = QualityJob(
        config_df, {"people": people.filter("age > 99")}, warehouse, rules
    ).run(DAY)
    assert (
        collect_rows(
            rerun_report_df, "total_rows_count", "quarantined_rows", "clean_rows"
        )
        == [(0, 0, 0)] * 2
    )
    totals = collect_rows(first_job.results.read(), "report_time", "total_rows_count")
    assert totals == [(1736208000, 4)] * 2 + [(1736294400, 0)] * 2


def test_no_rules_are_suggested_for_empty_table(people):
    suggestions_df = suggest_rules(people.filter("age > 99"), configured=[]).drop(
        "rule_name"
    )
    assert collect_rows(suggestions_df) == [("name", 0, 0, False, False)] * 8


def test_custom_rule_does_not_modify_built_in_rules():
    assert (
        "mine" in add_custom_rule("mine", lambda value: value > 0)
        and "mine" not in BUILT_IN_RULES
    )
    with pytest.raises(RuleConfigError, match="already exists"):
        add_custom_rule("valid_email", lambda value: value > 0)


def test_empty_suite_marks_all_rows_clean_and_creates_both_tables(
    spark, warehouse, people
):
    split_tables = SplitTables(warehouse, Suite("db", "people", ()))
    split_tables.replace(people)
    assert collect_rows(split_tables.clean()) == [
        (*row, "") for row in collect_rows(people)
    ]
    output_path = warehouse.path("validated", "db", "people")
    quarantine_df = spark.read.parquet(f"{output_path}/quality_verdict=quarantine")
    assert (quarantine_df.columns, quarantine_df.count()) == (
        ["name", "age", TAGS_COLUMN],
        0,
    )


def test_rules_resolve_tables_in_their_configured_database(spark, warehouse, people):
    for db_name, df in (("north", people), ("south", people.limit(1))):
        spark.sql(f"CREATE DATABASE {db_name}")
        df.write.saveAsTable(f"{db_name}.people")
    rules = [
        (db, "people", "name", "distinct_values", None)
        for db in ("north", "south", "west")
    ]
    with pytest.raises(RuleConfigError, match="unknown table west.people"):
        QualityJob(
            create_df(spark, RULE_CONFIG_SCHEMA, rules),
            Databases(spark, "catalog:"),
            warehouse,
        )

    job = QualityJob(
        create_df(spark, RULE_CONFIG_SCHEMA, rules[:2]),
        Databases(spark, "catalog:"),
        warehouse,
    )
    assert collect_rows(job.run(DAY), "db_name", "total_rows_count") == [
        ("north", 4),
        ("south", 1),
    ]
    assert collect_rows(job.tag_counts(), "db_name", "tagged_rows") == [
        ("north", 2),
        ("south", 0),
    ]
