"""Unit tests for column expressions. All emails and phone numbers are synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from innflow.functions import consent, documents, emails, lines, phones, text, times
from innflow.functions.columns import map_lookup, named
from innflow.tasks import ship_package
from tests.support import at, evaluate_expression, create_df, collect_rows


def check(spark, function, cases, data_type="string"):
    values, expected = zip(*cases, strict=True)
    assert evaluate_expression(
        spark, function(F.col("value")), values, data_type
    ) == list(expected)


def test_whitespace_chars_match_isspace_except_separator_controls():
    whitespace = {chr(code) for code in range(0x10000) if chr(code).isspace()}
    assert set(text.WHITESPACE_CHARS) == whitespace - set("\x1c\x1d\x1e\x1f")


def test_scrub_nulls_placeholders_including_substring_matches(spark):
    cases = [
        (" Ann ", "ann"),
        ("\xa0Zoë\t", "zoë"),
        ("A", None),
        ("TBC", None),
        (None, None),
    ]
    check(
        spark, text.scrub, [*cases, ("Whitbcombe", None), ("\N{GRINNING FACE}", None)]
    )


def test_email_validators_accept_different_formats(spark):
    def run_validators(value):
        validators = (
            emails.is_quality_address,
            emails.is_contactable,
            emails.starts_with_address,
        )
        return F.array(*(validator(value) for validator in validators))

    cases = [
        ("ann@example.com", [True, True, True]),
        ("a@example.com", [True, False, True]),
        ("ann+x@example.com", [False, True, True]),
        ("ann@host.example", [False, True, True]),
        ("an..n@example.com", [True, True, False]),
        ("ann@example.com;", [False, False, True]),
        ("ann@example.com\n", [False, False, True]),
        ('"a\\"b"@[10.0.0.1]', [False, False, True]),
        ("ann@[10.0.0.01]", [False, False, False]),
        ("ann@example", [False, False, False]),
    ]
    check(spark, run_validators, cases)


def test_email_cleanup_strips_invalid_characters_sequentially(spark):
    cases = [
        ("Ann@Example.DE;", "ann@example.de"),
        ("a@b.test.;", "a@b.test."),
        ("#*;", ""),
    ]
    check(spark, emails.tidied, cases)


def test_relay_email_detection_is_case_sensitive_except_for_linking(spark):
    mixed_case_email = "x1@GUEST.example.com"
    check(
        spark,
        emails.masked,
        [("x1@guest.example.com", None), (mixed_case_email, mixed_case_email.lower())],
    )
    check(
        spark,
        emails.is_identifying,
        [(mixed_case_email, False), (" Ann@example.com", True)],
    )


def test_email_uuid(spark):
    check(
        spark,
        emails.email_uuid,
        [("ann@example.com", "257c5703-7d38-4ae3-7ea2-7a07e8a01665")],
    )


def test_phone_numbers_are_normalized_using_regional_prefixes(spark):
    def normalize_uk_phone(value):
        return phones.to_international_digits(
            phones.strip_separators(value), *map(F.lit, ["44", "0", "00"])
        )

    cases = [
        ("020 7946 0000", "442079460000"),
        ("20-7946", "44207946"),
        ("00 1 (202) 555", "1202555"),
        ("+1.202", "1202"),
        ("7", None),
        ("N/A", None),
    ]
    check(spark, normalize_uk_phone, cases)


def test_north_american_phone_checks_only_prefix_and_length(spark):
    cases = [
        ("+12025550101",) * 2,
        ("+1abcdefghij",) * 2,
        ("2025550101", ""),
        (None, ""),
    ]
    check(spark, phones.north_american_phone, cases)


def test_consent_value_parsing(spark):
    consent_cases = [
        (" YES ", "1"),
        ("No", "0"),
        ("y", None),
        ("\tyes", None),
        (None, None),
    ]
    check(spark, consent.normalize_consent, consent_cases)
    check(spark, consent.is_ticked, [("1", True), ("true", False), (None, False)])
    blacklist_cases = [
        (["PaymentBlacklist"], True),
        (["Black", "list", None], False),
        (None, False),
    ]
    check(spark, consent.is_blacklisted, blacklist_cases, "array<string>")


def test_format_local_time_handles_daylight_saving(spark):
    cases = [(1710053940, "2024-03-10 01:59"), (1710054000, "2024-03-10 03:00")]
    session_dst_gap_case = (1727591400, "2024-09-29 02:30")

    def format_new_york_time(value):
        return times.format_local_time(value, "America/New_York")

    check(spark, format_new_york_time, [*cases, session_dst_gap_case], "bigint")


def test_utc_instant_parses_only_full_iso_timestamps(spark):
    invalid_values = [
        "",
        "2024-01-02",
        "2024-01-02 03:04:05Z",
        "2023-02-29T00:00:00Z",
        None,
    ]
    cases = [("2024-01-02T03:04:05Z", at("2024-01-02 03:04:05"))]
    check(spark, times.utc_instant, cases + [(value, None) for value in invalid_values])


def test_parse_date_text_is_stricter_than_cast(spark):
    cases = [
        ("2024-02-29", at("2024-02-29")),
        ("2024-01-05T10:15:00.123456789Z", at("2024-01-05 10:15:00.123456")),
        *(
            (value, None)
            for value in ["2024", "12:30", "2024-02-30", "2024-01-05 10:15"]
        ),
    ]
    check(spark, times.parse_date_text, cases)


def test_epoch_day_floors_negative_timestamps(spark):
    check(
        spark,
        times.epoch_day,
        [(-1, date(1969, 12, 31)), (86_399, date(1970, 1, 1))],
        "bigint",
    )


def test_consecutive_time_ranges_have_no_overlap_or_gap(spark):
    now = at("1970-01-01 00:10:00.5")
    interval = timedelta(minutes=5)
    time_ranges = [
        times.TimeRange.trailing(end, interval) for end in (now, now + interval)
    ]

    def get_range_membership(value):
        return F.array(*(time_range.holds_epoch(value) for time_range in time_ranges))

    check(
        spark,
        get_range_membership,
        [(600, [True, False]), (601, [False, True])],
        "bigint",
    )


def test_to_epoch_seconds_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        times.to_epoch_seconds(datetime(2025, 1, 8))


def test_split_document_requires_exactly_one_json_object(spark):
    # Synthetic, intentionally malformed response bodies.
    malformed = [
        "",
        "[]",
        "null",
        '{"a":1',
        '{"a":1} x',
        "{}{}",
        "{}]",
        "{},1",
        "{'a':1}",
        None,
    ]
    cases = [
        ("{}", True),
        ('\n {"a":\n[1]} ', True),
        *((body, False) for body in malformed),
    ]
    ship_package(spark)
    check(
        spark,
        lambda value: documents.split_document(value, F.lit("a"))["readable"],
        cases,
    )


def test_json_types(spark):
    scalar_types = {
        '"7"': "string",
        "-7.5": "number",
        "1e400": "number",
        "false": "boolean",
    }
    cases = [*scalar_types.items(), ("[]", "array"), ("{}", "object"), ("null", None)]
    check(spark, lambda value: documents.json_type(F.parse_json(value)), cases)


def test_split_lines_and_line_count(spark):
    cases = [
        ("", []),
        ("\n", [""]),
        ("a", ["a"]),
        ("a\r\n\nb\rc\r", ["a", "", "b\rc\r"]),
    ]
    check(spark, lines.split_lines, cases)
    check(
        spark,
        lines.line_count,
        [(value, len(expected_lines)) for value, expected_lines in cases],
    )


def test_column_name_escaping_and_map_lookup(spark):
    df = create_df(spark, "x int", [(1,)]).toDF("a.`b")
    assert collect_rows(df, named("a.`b")) == [(1,)]
    check(
        spark,
        lambda value: map_lookup(value, {"a": "b"}),
        [("a", "b"), ("z", None), (None, None)],
    )
    check(spark, lambda value: map_lookup(value, {}), [("a", None)])
