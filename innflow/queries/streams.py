"""Streaming queries. Each replays an input table through a job and returns the job's output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from innflow.operators.branches import BRANCH_COLUMN, BranchRegistry
from innflow.operators.entities import (
    ACCOUNTING_ITEMS,
    BILLS,
    COMPANIES,
    CUSTOMERS,
    RATES,
)
from innflow.operators.preparation import build_default_transforms
from innflow.operators.quality import TAGS_COLUMN
from innflow.operators.rules import get_suite
from innflow.operators.shaping import union_all
from innflow.plans.email_feed import EmailFeed
from innflow.plans.quality import CLEAN, QUARANTINE
from innflow.plans.sms_feed import SmsFeed
from innflow.plans.sync import EntitySync
from innflow.queries.settings import (
    LAYOUT,
    QUIZ_LIST,
    WELCOME_CAMPAIGN,
    create_transport,
    create_warehouse,
)
from innflow.schemas import ARRIVAL_COLUMNS, SCHEMAS
from innflow.sources.outbox import Delivery
from innflow.sources.tables import InputTables
from innflow.streaming.entities import (
    CurrentGuestStream,
    EntityStream,
    ResponseStream,
    VersionStream,
)
from innflow.streaming.feeds import stream_messages, stream_subscriptions
from innflow.streaming.monitors import FileTotalStream, IntakeStream
from innflow.streaming.quality import DailyCountStream, QuarantineStream
from innflow.streaming.replay import replay


def _replay_table(
    inputs: InputTables,
    table_name: str,
    start: Callable[[DataFrame], StreamingQuery],
    file_format: str = "parquet",
) -> None:
    replay(
        inputs[table_name],
        ARRIVAL_COLUMNS[table_name],
        SCHEMAS[table_name],
        start,
        file_format,
    )


def stream_email_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sign-ups through the email feed and return the outbox requests."""
    feed = EmailFeed(create_warehouse(spark), WELCOME_CAMPAIGN)
    start = partial(
        stream_messages, feed=feed, delivery=Delivery(create_transport(spark))
    )
    _replay_table(InputTables(spark, data_dir), "signup_forms", start)
    return feed.outbox.requests.read().select(
        "fill_id",
        "email",
        "first_name",
        "last_name",
        "opt_in",
        "submission_date",
        "message_uuid",
    )


def stream_sms_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream quiz submissions and return the ledger's latest record time and send count per phone."""
    feed = SmsFeed(create_warehouse(spark), QUIZ_LIST)
    start = partial(
        stream_subscriptions, feed=feed, delivery=Delivery(create_transport(spark))
    )
    _replay_table(InputTables(spark, data_dir), "quiz_forms", start)
    return (
        feed.ledger.read()
        .groupBy("x_value")
        .agg(
            F.max("record_time").alias("record_time"), F.count("*").alias("send_count")
        )
    )


def stream_entity_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw API responses into four entity tables and return the union of their records."""
    entities = (COMPANIES, RATES, ACCOUNTING_ITEMS, BILLS)
    job = ResponseStream(create_warehouse(spark), entities, transforms={})
    _replay_table(InputTables(spark, data_dir), "api_responses", job.start)
    entity_dfs = (
        table.read().withColumn("entity", F.lit(name))
        for name, table in job.tables.items()
    )
    return union_all(entity_dfs).select(
        "entity",
        "response_id",
        F.col("Id").alias("id"),
        BRANCH_COLUMN,
        F.col("CreatedUtc").alias("created_utc"),
        F.col("ConsumedUtc").alias("consumed_utc"),
        F.col("ClosedUtc").alias("closed_utc"),
    )


def stream_guest_cleansing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream guest records from JSON files and return the cleansed customers table."""
    inputs = InputTables(spark, data_dir)
    registry = BranchRegistry(inputs["branches"])
    sync = EntitySync(
        create_warehouse(spark), registry, build_default_transforms(inputs["countries"])
    )
    job = EntityStream(sync, CUSTOMERS)
    _replay_table(inputs, "guests", job.start, file_format="json")
    return job.table.read().select(
        "id",
        "landed_at",
        "full_name_clean",
        "email_clean",
        "blacklist",
        "updated_utc",
        BRANCH_COLUMN,
    )


def stream_reservation_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reservations and return their versions, deduplicated across pulls."""
    job = VersionStream(create_warehouse(spark))
    _replay_table(InputTables(spark, data_dir), "reservations", job.start)
    return job.versions.read().select(
        BRANCH_COLUMN, "id", "updated_utc", "booking_state", "landed_at"
    )


def stream_current_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream guest versions and return the current profile for each guest."""
    job = CurrentGuestStream(create_warehouse(spark))
    _replay_table(InputTables(spark, data_dir), "guests", job.start)
    return job.profiles.read().select(
        "id",
        "email",
        "phone",
        "nationality_code",
        "updated_utc",
        "landed_at",
        "first_landed_at",
    )


def stream_quality_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sign-ups and return each with its validation tags and destination table."""
    inputs = InputTables(spark, data_dir)
    suite = get_suite(inputs["rule_config"], "db_web", "signup_forms")
    job = QuarantineStream(create_warehouse(spark), suite)
    _replay_table(inputs, suite.table_name, job.start)
    return union_all(
        table.read().select(
            "fill_id", "email", TAGS_COLUMN, F.lit(name).alias("destination")
        )
        for name, table in ((CLEAN, job.clean), (QUARANTINE, job.quarantine))
    )


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream quiz submissions and return daily validation counts per rule."""
    inputs = InputTables(spark, data_dir)
    suite = get_suite(inputs["rule_config"], "db_web", "quiz_forms")
    job = DailyCountStream(create_warehouse(spark), suite)
    _replay_table(inputs, suite.table_name, job.start)
    return job.report()


def stream_form_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sign-ups and return the email feed's input counts per five-minute window."""
    job = IntakeStream(create_warehouse(spark))
    _replay_table(InputTables(spark, data_dir), "signup_forms", job.start)
    return job.windows.read()


def stream_file_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed files and reconcile each table's file and data line counts with its row count."""
    inputs = InputTables(spark, data_dir)
    job = FileTotalStream(create_warehouse(spark), LAYOUT)
    _replay_table(inputs, "landed_files", job.start)
    return job.report(inputs["table_stats"])
