"""Outbound feed queries: e-mail messages, SMS subscriptions, raw records and their audiences."""

from datetime import timedelta

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innflow.operators import forms, messages, subscriptions
from innflow.operators.audits import audit_polling_gaps
from innflow.operators.branches import BRANCH_COLUMN, BranchRegistry
from innflow.operators.shaping import union_all
from innflow.plans.email_feed import POLL_INTERVAL, EmailFeed
from innflow.plans.raw_feed import send_raw_records
from innflow.plans.sms_feed import SmsFeed
from innflow.queries.settings import (
    NEW_YEAR,
    NOW,
    QUIZ_LIST,
    WELCOME_CAMPAIGN,
    create_transport,
    create_warehouse,
)
from innflow.sources.outbox import Delivery
from innflow.sources.tables import InputTables
from innflow.sources.transport import Killed, FaultInjectingTransport

PROFILE = ("x_value", "other_x_value", "epoch_time")


def _read_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir)["signup_forms"]


def _read_quizzes(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir)["quiz_forms"]


def _read_submission_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return forms.extract_submission_emails(
        [_read_signups(spark, data_dir), _read_quizzes(spark, data_dir)]
    )


def _get_latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    contacts_df = forms.normalize_quiz_contacts(_read_quizzes(spark, data_dir))
    return subscriptions.get_latest_per_phone(
        subscriptions.build_sms_audience(contacts_df)
    )


def email_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send an e-mail for each valid sign-up in the last five minutes and return those delivered."""
    feed = EmailFeed(create_warehouse(spark), WELCOME_CAMPAIGN)
    sent_df = feed.send_recent(
        _read_signups(spark, data_dir), NOW, Delivery(create_transport(spark))
    )
    return sent_df.select(
        "position",
        "fill_id",
        "email",
        "first_name",
        "last_name",
        "opt_in",
        "submission_date",
        "message_key",
        "message_uuid",
    )


def email_message_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON message payload for each valid sign-up."""
    messages_df = messages.build_signup_messages(
        _read_signups(spark, data_dir), WELCOME_CAMPAIGN
    )
    return messages.with_message_payload(messages_df, WELCOME_CAMPAIGN).select(
        "fill_id", "message_key", "payload"
    )


def email_delivery_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver an outbox of all sign-ups in three runs, injecting a failure midway through the first."""
    feed = EmailFeed(create_warehouse(spark), WELCOME_CAMPAIGN)
    transport = create_transport(spark)
    feed.store_fills(_read_signups(spark, data_dir), "backlog")
    pending_count = feed.outbox.pending("backlog").count()
    num_connections = max(
        min(spark.sparkContext.defaultParallelism, pending_count // 2), 1
    )
    fail_after = max(pending_count // (2 * num_connections), 1)
    faulty_transport = FaultInjectingTransport(transport, fail_after)
    chunk_size = min(fail_after, Delivery.chunk_size)
    try:
        feed.outbox.deliver(
            "backlog",
            Delivery(faulty_transport, num_connections, chunk_size=chunk_size),
        )
    except PySparkException as error:
        if Killed.__name__ not in str(error):
            raise
    for _ in range(2):
        feed.outbox.deliver("backlog", Delivery(transport))

    received_counts_df = transport.received(spark).groupBy("request_key").count()
    return received_counts_df.join(
        feed.outbox.confirmed("backlog"), "request_key", "left"
    ).select(
        F.col("request_key").cast("bigint").alias("fill_id"),
        "message_key",
        F.col("delivery_run").alias("confirmed_in_run"),
        F.col("count").alias("times_received"),
    )


def email_polling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid sign-ups missed by five-minute polling, per day."""
    return audit_polling_gaps(_read_signups(spark, data_dir), POLL_INTERVAL)


def sms_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles sent by three runs sharing a ledger: at New Year, now, and a rerun."""
    quizzes_df = _read_quizzes(spark, data_dir)
    feed = SmsFeed(create_warehouse(spark), QUIZ_LIST)
    delivery_config = Delivery(create_transport(spark))
    snapshots = [
        quizzes_df.filter(F.col("received_at") < F.lit(NEW_YEAR)),
        quizzes_df,
        quizzes_df,
    ]
    return union_all(
        feed.send_new(snapshot_df, f"run-{run_no}", delivery_config).select(
            F.lit(run_no).alias("run_no"), "x_key", *PROFILE, "batch_no"
        )
        for run_no, snapshot_df in enumerate(snapshots, start=1)
    )


def sms_feed_resend_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send every submission in the SMS audience and flag those recorded in the ledger."""
    feed = SmsFeed(create_warehouse(spark), QUIZ_LIST)
    sent_df = feed.send_all(
        _read_quizzes(spark, data_dir), "resend", Delivery(create_transport(spark))
    )
    return sent_df.select("position", "batch_no", *PROFILE, "recorded")


def sms_subscription_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bulk request JSON payloads for the full audience, newest profiles first."""
    batched_df = subscriptions.assign_batches(
        _get_latest_profiles(spark, data_dir), QUIZ_LIST.batch_size
    )
    payloads_df = subscriptions.build_subscription_payloads(batched_df, QUIZ_LIST)
    return payloads_df.select("batch_no", "profile_count", "payload")


def sms_sharded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the full audience to request batches within 16 independent shards."""
    profiles_df = _get_latest_profiles(spark, data_dir)
    batched_df = subscriptions.assign_batches(
        profiles_df, QUIZ_LIST.batch_size, shards=16
    )
    return batched_df.select(*PROFILE, "shard", "batch_no")


def sms_recent_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SMS audience for the last ten minutes, excluding unsubscribed submissions."""
    recent_df = forms.filter_lookback_window(
        _read_quizzes(spark, data_dir), NOW, timedelta(minutes=10)
    )
    contacts_df = forms.normalize_quiz_contacts(
        recent_df, unsubscribed="is_unsubscribed"
    )
    return subscriptions.build_sms_audience(contacts_df).distinct()


def distinct_quiz_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated quiz contacts with consent flags and any North American phone number."""
    return forms.deduplicate_quiz_contacts(_read_quizzes(spark, data_dir))


def latest_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest marketing consent and change count per e-mail address across both forms."""
    consent_events_df = forms.build_consent_events(
        _read_signups(spark, data_dir), _read_quizzes(spark, data_dir)
    )
    return forms.get_latest_consent(consent_events_df)


def audience_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct e-mail addresses across both forms: daily, trailing 30-day and total."""
    return forms.estimate_audience_reach(_read_submission_emails(spark, data_dir))


def frequent_submitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return e-mail addresses with at least 0.5% of all submissions, and their estimated counts."""
    return forms.find_frequent_submitters(_read_submission_emails(spark, data_dir))


def deliver_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post every raw record to the ingest endpoint and return the records it received."""
    inputs = InputTables(spark, data_dir)
    transport = create_transport(spark)
    sent_df = send_raw_records(
        inputs["api_responses"],
        BranchRegistry(inputs["branches"]),
        create_warehouse(spark),
        "all",
        Delivery(transport),
    )
    received_df = transport.received(spark).select(
        "request_key",
        F.col("route").alias("target_table"),
        F.from_json("payload", "Id string")["Id"].alias("id"),
    )
    return (
        received_df.distinct()
        .join(sent_df, "request_key", "left")
        .select("response_id", "position", "target_table", BRANCH_COLUMN, "id")
    )
