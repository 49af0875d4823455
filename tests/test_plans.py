"""Regression tests for physical plan properties that affect performance at scale."""

import re
from datetime import timedelta

import pytest

from innflow.operators import forms, quality, responses
from innflow.operators.branches import BranchRegistry
from innflow.operators.cleansing import cleanse_customers
from innflow.operators.entities import BILLS, RESERVATIONS
from innflow.operators.extraction import extract_records
from innflow.operators.phones import DialPlan
from innflow.operators.rules import get_suite
from innflow.queries import customers, ingest
from innflow.queries.settings import INCREMENTAL_SYNC, NOW
from innflow.sources.tables import InputTables
from tests.support import get_data_set_path, get_executed_plan


@pytest.fixture
def inputs(spark, configure):
    """Return input tables with auto-broadcast disabled, so only size-checked broadcast hints apply."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return InputTables(spark, get_data_set_path("sf0.001"))


def extract_shuffle_keys(plan):
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


def get_pushed_filters(df):
    return " ".join(
        re.findall(r"PushedFilters: (.*), ReadSchema", get_executed_plan(df))
    )


def test_cleansing_avoids_udfs_and_shuffling_customers(inputs):
    plan = get_executed_plan(
        cleanse_customers(inputs["guests"], DialPlan(inputs["countries"]))
    )
    assert set(extract_shuffle_keys(plan)) == {"prefix"}
    assert not re.search("BatchEval|Arrow|NestedLoop|SortMergeJoin", plan)


def test_fuzzy_country_matching_uses_broadcast_hash_joins(spark, inputs):
    plan = get_executed_plan(
        customers.resolve_country_names(spark, get_data_set_path("sf0.001"))
    )
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin"] * 2


def test_rule_counts_use_single_scan_with_column_pruning(inputs):
    suite = get_suite(inputs["rule_config"], "db_hotel", "guests")
    plan = get_executed_plan(
        quality.compute_rule_counts(inputs["guests"], suite.checks)
    )
    [read_schema] = re.findall("ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == {
        check.column for check in suite.checks
    }


def test_time_range_filters_are_pushed_down(inputs):
    registry = BranchRegistry(inputs["branches"])
    extracted_df = extract_records(
        inputs["reservations"], RESERVATIONS, registry, INCREMENTAL_SYNC
    )
    for column in ("created_utc", "updated_utc"):
        assert (
            f"GreaterThanOrEqual({column},2025-01-07T00:00:00Z)"
            in get_pushed_filters(extracted_df)
        )
    assert extract_shuffle_keys(get_executed_plan(extracted_df)) == []

    recent_df = forms.filter_lookback_window(
        inputs["signup_forms"], NOW, timedelta(minutes=5)
    )
    assert "GreaterThanOrEqual(epoch_time,1736294100)" in get_pushed_filters(recent_df)


def test_response_body_is_parsed_once(inputs):
    raw_df = inputs["api_responses"]
    registry = BranchRegistry(inputs["branches"])
    bills_df = extract_records(
        responses.parse_entity_records(raw_df, BILLS), BILLS, registry, INCREMENTAL_SYNC
    )
    failed_df = responses.parse_responses(raw_df).filter(responses.is_failed_outcome())
    for df in (bills_df, failed_df, responses.profile_json_fields(raw_df)):
        plan = get_executed_plan(df)
        assert plan.count("ArrowEval") == 1 >= plan.count("parseJson")
    assert "EqualTo(entity,Bills)" in get_pushed_filters(bills_df)


def test_routing_does_not_read_file_content(spark):
    assert "file_text" not in get_executed_plan(
        ingest.route_files(spark, get_data_set_path("sf0.001"))
    )
