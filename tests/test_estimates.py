"""Tests that approximate and model-based queries stay within their stated error bounds."""

import hashlib
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from innflow.operators import forms, profiling
from innflow.operators.rules import BUILT_IN_RULES, Check, Suite
from innflow.plans.customers import rebuild_gender_predictions
from innflow.queries import customers, feeds, quality
from innflow.queries.quality_sql import CHECKED_CTE
from innflow.queries.shared_sql import (
    is_contactable,
    epoch_to_date,
    cleanse_text,
    parse_utc,
)
from tests.support import get_data_set_path, connect_duckdb, create_df, collect_rows


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def load_submissions(data_dir):
    sql = f"""
        SELECT {epoch_to_date("epoch_time")}, lower(email)
        FROM (FROM signup_forms UNION ALL BY NAME FROM quiz_forms) WHERE {is_contactable("email")}
    """
    return connect_duckdb(data_dir).sql(sql).fetchall()


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    estimates = collect_rows(quality.quality_distinct_approx(spark, data_dir))
    connection = connect_duckdb(data_dir)
    assert len(estimates) == 33
    for table, column, *counts in estimates:
        sql = f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        [(row_count, non_null_count, distinct_count)] = connection.sql(sql).fetchall()
        assert (
            counts == [row_count, non_null_count, approx_estimate(distinct_count)]
            and counts[2] <= non_null_count
        )


def test_distinct_count_includes_empty_strings_and_excludes_nulls(spark):
    df = create_df(
        spark, "blank string, missing string, n int", [("", None, 1), ("", None, 2)]
    )
    estimates = collect_rows(profiling.estimate_distinct_values(df))
    assert estimates == [("blank", 2, 2, 1), ("missing", 2, 0, 0)]


def test_small_tables_are_sampled_in_full(spark, data_dir):
    expected = connect_duckdb(data_dir).sql(f"""
        WITH {CHECKED_CTE}
        SELECT db_name, table_name, column_name, rule_name, count(*), count(*),
            count(*) FILTER (passes) / count(*)
        FROM checked WHERE rule_name <> 'distinct_values' GROUP BY ALL
    """)
    assert collect_rows(quality.quality_sampled_rates(spark, data_dir)) == sorted(
        expected.fetchall()
    )


def test_sampling_is_uniform_and_deterministic_on_large_sorted_table_with_duplicates(
    spark,
):
    code = F.when(F.col("id") < 100_000, "7").when(F.col("id") < 200_000, "x")
    df = spark.range(300_000).select(code.alias("code"))
    suite = Suite("db", "codes", [Check("code", BUILT_IN_RULES["valid_numbers_only"])])
    first, second = (profiling.sampled_pass_rates(df, suite).first() for _ in range(2))
    assert first == second and first.total_rows_count == 300_000
    assert 18_000 <= first.sample_rows <= 22_000
    assert first.pass_rate_estimate == pytest.approx(1 / 3, abs=0.02)
    assert (
        profiling.sampled_pass_rates(df.limit(0), suite).first().pass_rate_estimate
        is None
    )


def test_sampling_is_independent_of_input_partitioning(spark, tmp_path, configure):
    codes = spark.range(100_000).select(F.hex("id").alias("code"))
    codes.write.parquet(path := str(tmp_path / "codes"))
    suite = Suite("db", "codes", [Check("code", BUILT_IN_RULES["valid_numbers_only"])])
    samples = []
    for max_partition_bytes in ("10k", "100m"):
        configure({"spark.sql.files.maxPartitionBytes": max_partition_bytes})
        samples.append(
            profiling.sampled_pass_rates(spark.read.parquet(path), suite).first()
        )
    assert samples[0] == samples[1]


def test_daily_30_day_and_cumulative_reach_are_within_tolerance(spark, data_dir):
    emails_by_day = defaultdict(list)
    for day, email in load_submissions(data_dir):
        emails_by_day[day].append(email)

    def expected_reach(end_date, window_days):
        window_emails = (
            emails_by_day[day]
            for day in emails_by_day
            if end_date - timedelta(window_days) < day <= end_date
        )
        return approx_estimate(len(set().union(*window_emails)))

    assert collect_rows(feeds.audience_reach_approx(spark, data_dir)) == [
        (
            day,
            len(emails_by_day[day]),
            expected_reach(day, 1),
            expected_reach(day, 30),
            expected_reach(day, 10_000),
        )
        for day in sorted(emails_by_day)
    ]


def assert_frequency_estimates(estimates, exact_counts):
    total = exact_counts.total()
    assert {
        email for email, count in exact_counts.items() if count >= total * 0.005
    } <= set(estimates)
    for email, estimate in estimates.items():
        assert exact_counts[email] >= total * 0.004
        assert abs(estimate - exact_counts[email]) <= math.ceil(total * 0.001)


def test_frequent_submitter_estimates_are_within_tolerance(spark, data_dir):
    exact_counts = Counter(email for _, email in load_submissions(data_dir))
    assert_frequency_estimates(
        dict(collect_rows(feeds.frequent_submitters_approx(spark, data_dir))),
        exact_counts,
    )


def test_finds_frequent_submitters_when_cardinality_exceeds_sketch_size(spark):
    row_id = F.col("id")
    borderline_emails = F.when(row_id % 200 == 0, "just enough").when(
        row_id % 260 == 1, "too few"
    )
    email = borderline_emails.when(row_id % 3 == 0, "bot").otherwise(
        row_id.cast("string")
    )
    emails_df = spark.range(400_000).select(email.alias("email"))
    estimates = dict(collect_rows(forms.find_frequent_submitters(emails_df)))
    assert set(estimates) == {"bot", "just enough"}
    assert_frequency_estimates(
        estimates, Counter(emails_df.toArrow()["email"].to_pylist())
    )
    assert forms.find_frequent_submitters(emails_df.filter("email = ''")).count() == 0


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    quantiles = collect_rows(quality.arrival_delay_quantiles(spark, data_dir))
    assert [percentile for _, percentile, _, _ in quantiles] == [50, 90, 95, 99] * 4
    for table, percentile, count, delay in quantiles:
        delay_micros_sql = f"epoch_us(landed_at) - epoch_us({parse_utc('updated_utc')})"
        if table in quality.FORM_TABLES:
            delay_micros_sql = "epoch_us(received_at) - epoch_time * 1000000"
        sql = f"SELECT ({delay_micros_sql}) / 1e6 AS delay FROM {table} WHERE delay IS NOT NULL ORDER BY 1"
        delays = [value for (value,) in connect_duckdb(data_dir).sql(sql).fetchall()]
        min_rank = bisect_left(delays, delay) + 1
        max_rank = bisect_right(delays, delay)
        target_rank = count * percentile / 100
        tolerance = 0.002 * count + 1
        assert count == len(delays) and min_rank <= max_rank
        assert (
            min_rank <= target_rank + tolerance and max_rank >= target_rank - tolerance
        )


def test_gender_model_is_competitive_with_suffix_baseline_on_held_out_names(spark):
    data_dir = get_data_set_path("sf0.01")
    predictions = customers.name_gender_model(spark, data_dir).collect()
    expected = connect_duckdb(data_dir).sql(f"""
        SELECT given_name FROM given_names WHERE gender IN ('Female', 'Male')
        UNION SELECT {cleanse_text("first_name")} AS name FROM guests WHERE length(name) < 20
    """)
    assert sorted((row.name_lowercase,) for row in predictions) == sorted(
        expected.fetchall()
    )
    assert all(
        (row.female_score >= 0.5) == (row.predicted_gender == "Female")
        for row in predictions
    )

    female_margin_by_suffix = Counter()
    for train_row in (row for row in predictions if row.name_set == "train"):
        female_margin_by_suffix[train_row.name_lowercase[-2:]] += (
            1 if train_row.known_gender == "Female" else -1
        )
    held_out = [row for row in predictions if row.name_set == "test"]
    baseline_correct = sum(
        (female_margin_by_suffix[row.name_lowercase[-2:]] >= 0)
        == (row.known_gender == "Female")
        for row in held_out
    )
    model_correct = sum(row.predicted_gender == row.known_gender for row in held_out)
    assert model_correct / len(held_out) >= baseline_correct / len(held_out) - 0.01


def test_held_out_labels_do_not_leak_into_training(spark, warehouse):
    def is_held_out(name):
        return hashlib.md5(name.encode()).hexdigest()[0] in "012"

    # Synthetic names whose last letter determines the label.
    stems = [
        first + second for first in "bdklmé" for second in ("al", "en", "ir", "ov")
    ]
    true_labels = {
        stem + suffix: gender
        for stem in stems
        for suffix, gender in (("a", "Female"), ("o", "Male"))
    }
    guests = create_df(
        spark,
        "first_name string",
        [(name,) for name in (" ZORA", "zora", "xx", "A", None)],
    )

    def train_and_predict(labels):
        rows = [*labels.items(), ("zora", None), ("", "Male")]
        given_names_df = create_df(spark, "given_name string, gender string", rows)
        return collect_rows(
            rebuild_gender_predictions(guests, given_names_df, warehouse)
        )

    corrupted_results = train_and_predict(
        {
            name: "Male" if is_held_out(name) else gender
            for name, gender in true_labels.items()
        }
    )
    clean_results = train_and_predict(true_labels)
    assert [row[3] for row in clean_results] == [row[3] for row in corrupted_results]
    assert {row[0] for row in clean_results if row[1] == "test"} == set(
        filter(is_held_out, true_labels)
    )
    new_name_results = [
        (name, score > 0.9)
        for name, name_set, _, score, _ in clean_results
        if name_set == "new"
    ]
    assert new_name_results == [("xx", False), ("zora", True)]
    accuracy_df = warehouse.table("name_gender_accuracy").read()
    assert collect_rows(accuracy_df.filter("name_set = 'test'"), "accuracy") == [(1.0,)]
