"""Contact, consent and audience metrics derived from web form submissions."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innflow.functions.columns import is_true
from innflow.functions.consent import GIVEN, REFUSED, is_ticked, normalize_consent
from innflow.functions.emails import is_contactable
from innflow.functions.phones import north_american_phone
from innflow.functions.sketches import hll_sketch, approx_most_frequent
from innflow.functions.times import TimeRange, epoch_day, floor_seconds
from innflow.operators.shaping import union_all
from innflow.operators.sizing import limit_sketch_partitions


def filter_contactable(forms: DataFrame, unsubscribed: str | None = None) -> DataFrame:
    """Keep submissions whose email is usable as is. Whitespace-padded addresses are rejected.

    Consent is not checked here. If an ``unsubscribed`` column is given, its value must be 0.
    """
    contactable = forms.filter(is_contactable(F.col("email")))
    return contactable.filter(F.col(unsubscribed) == 0) if unsubscribed else contactable


def filter_lookback_window(
    forms: DataFrame, as_of: datetime, lookback: timedelta
) -> DataFrame:
    """Keep submissions made within the ``lookback`` period before ``as_of``."""
    return forms.filter(
        TimeRange.trailing(as_of, lookback).holds_epoch(F.col("epoch_time"))
    )


def normalize_quiz_contacts(
    quizzes: DataFrame, unsubscribed: str | None = None
) -> DataFrame:
    """Normalise the contactable quiz submissions, keeping duplicates."""
    return filter_contactable(quizzes, unsubscribed).select(
        F.lower("email").alias("email"),
        north_american_phone(F.col("phone_number")).alias("phone"),
        normalize_consent(F.col("marketing_consent")).alias("email_consent_flag"),
        F.col("sms_opt_in").alias("sms_consent_flag"),
        "epoch_time",
    )


def deduplicate_quiz_contacts(
    quizzes: DataFrame, unsubscribed: str | None = None
) -> DataFrame:
    """Deduplicate ``normalize_quiz_contacts``. Resubmissions at a different time are kept."""
    return normalize_quiz_contacts(quizzes, unsubscribed).distinct()


def build_consent_events(signups: DataFrame, quizzes: DataFrame) -> DataFrame:
    """Return one marketing consent event per email and second. Refusal takes precedence on ties."""
    consent_sources = [
        (signups, is_ticked(F.col("marketing_optin_2"))),
        (quizzes, normalize_consent(F.col("marketing_consent")) == GIVEN),
    ]
    events = union_all(
        filter_contactable(forms).select(
            F.lower("email").alias("email"), "epoch_time", has_consent.alias("consents")
        )
        for forms, has_consent in consent_sources
    )
    return (
        events.filter(F.col("consents").isNotNull())
        .groupBy("email", "epoch_time")
        .agg(F.bool_and("consents").alias("consents"))
    )


def get_latest_consent(events: DataFrame) -> DataFrame:
    """Return the latest consent status and the number of status changes for each email.

    Changes are counted within each day and then across days. An email has at most 86,400 events
    per day, so even a bot's full history is never sorted in a single window partition.
    """
    within_day = Window.partitionBy("email", "day").orderBy("epoch_time")
    daily_consent = (
        events.withColumn("day", floor_seconds(F.col("epoch_time"), timedelta(days=1)))
        .withColumn("changed", F.col("consents") != F.lag("consents").over(within_day))
        .groupBy("email", "day")
        .agg(
            F.min_by("consents", "epoch_time").alias("opening"),
            F.max_by("consents", "epoch_time").alias("closing"),
            F.max("epoch_time").alias("epoch_time"),
            F.count_if("changed").alias("changes"),
        )
    )
    between_days = Window.partitionBy("email").orderBy("day")
    return (
        daily_consent.withColumn(
            "changed", F.col("opening") != F.lag("closing").over(between_days)
        )
        .groupBy("email")
        .agg(
            F.when(F.max_by("closing", "day"), GIVEN)
            .otherwise(REFUSED)
            .alias("consent_flag"),
            F.max("epoch_time").alias("epoch_time"),
            (F.sum("changes") + F.count_if("changed")).alias("change_count"),
        )
    )


def extract_submission_emails(forms: Iterable[DataFrame]) -> DataFrame:
    """Return the lower-cased email and timestamp of every contactable submission."""
    return union_all(
        filter_contactable(df).select(F.lower("email").alias("email"), "epoch_time")
        for df in forms
    )


def estimate_audience_reach(submissions: DataFrame, month_days: int = 30) -> DataFrame:
    """Estimate the daily, trailing-month and cumulative distinct email counts for each day.

    Submissions are pre-aggregated to one HLL sketch per calendar day, so the window functions only
    process the sketches.
    """
    date_window = Window.orderBy(F.unix_date("fill_day"))
    reach_windows = {
        "month_reach": date_window.rangeBetween(1 - month_days, Window.currentRow),
        "total_reach": date_window.rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
    }
    return (
        submissions.groupBy(epoch_day(F.col("epoch_time")).alias("fill_day"))
        .agg(
            F.count("*").alias("row_count"), hll_sketch(F.col("email")).alias("sketch")
        )
        .select(
            "fill_day",
            "row_count",
            F.hll_sketch_estimate("sketch").alias("day_reach"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
                    name
                )
                for name, window in reach_windows.items()
            ),
        )
    )


def find_frequent_submitters(
    submissions: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find emails with at least ``min_share`` of all submissions, in one pass without a shuffle.

    The threshold is lowered by 10% so that the sketch's small error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    summary = limit_sketch_partitions(submissions).agg(
        F.count("*").alias("all_rows"),
        approx_most_frequent(F.col("email"), int(1 / threshold) + 1).alias("top"),
    )
    return (
        summary.select("all_rows", F.inline("top").alias("email", "row_estimate"))
        .filter(F.col("row_estimate") >= F.col("all_rows") * threshold)
        .drop("all_rows")
    )


def assign_signup_windows(signups: DataFrame, window_duration: timedelta) -> DataFrame:
    """Assign each sign-up to a tumbling event-time window, with mailable and opt-in flags."""
    is_mailable = is_true(is_contactable(F.col("email")))
    return signups.select(
        "fill_id",
        F.timestamp_seconds(floor_seconds(F.col("epoch_time"), window_duration)).alias(
            "window_start"
        ),
        F.lit(1).alias("fill_count"),
        is_mailable.cast("int").alias("mailable_count"),
        (is_mailable & is_ticked(F.col("marketing_optin_2")))
        .cast("int")
        .alias("opt_in_count"),
    )


def window_totals(fills: DataFrame) -> DataFrame:
    """Aggregate ``assign_signup_windows`` output, or earlier totals, to one row per window."""
    count_columns = ("fill_count", "mailable_count", "opt_in_count")
    return fills.groupBy("window_start").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
