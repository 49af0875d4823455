"""Handlers for the CLI subcommands."""

import logging
import pkgutil
import tomllib
from argparse import Namespace
from collections.abc import Callable
from datetime import UTC, datetime
from functools import cached_property, partial
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from innflow.functions.times import to_epoch_seconds
from innflow.operators.branches import BranchRegistry
from innflow.operators.entities import CUSTOMERS, ENTITIES, SyncRun, get_entity
from innflow.operators.forms import filter_contactable, filter_lookback_window
from innflow.operators.messages import Campaign
from innflow.operators.preparation import build_default_transforms
from innflow.operators.quality import format_daily_report
from innflow.operators.reconciliation import Tolerance
from innflow.operators.routing import LandingLayout
from innflow.operators.rules import Suite, get_suite
from innflow.operators.sizing import MAX_CONFIG_ROWS
from innflow.operators.subscriptions import SubscriptionList
from innflow.plans import customers as lookups
from innflow.plans.catch_up import CatchUpJob
from innflow.plans.email_feed import EmailFeed
from innflow.plans.fetch import SourceClient
from innflow.plans.ingest import IngestJob, ParsedLineTables
from innflow.plans.quality import QualityJob
from innflow.plans.raw_feed import send_raw_records
from innflow.plans.reconcile import ReconciliationJob
from innflow.plans.sms_feed import SmsFeed
from innflow.plans.sync import EntitySync, LandedEntities, append_with_inferred_schema
from innflow.queries.catalog import QUERIES
from innflow.schemas import SCHEMAS
from innflow.sources.files import LandedTable, Landing, LandingFolder
from innflow.sources.outbox import Delivery
from innflow.sources.tables import Databases, InputTables, Warehouse
from innflow.sources.transport import FileTransport
from innflow.streaming import entities, feeds, monitors
from innflow.streaming.quality import DailyCountStream, QuarantineStream
from innflow.streaming.runtime import read_landing_stream

log = logging.getLogger(__name__)


class UsageError(ValueError):
    """Raised when a required option or setting is missing or invalid."""


class Context:
    """Builds job dependencies from the parsed command-line options."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark = spark
        self.options = options
        self.inputs = InputTables(spark, options.inputs)

    @cached_property
    def as_of(self) -> datetime:
        return self.options.as_of or datetime.now(UTC).replace(microsecond=0)

    @property
    def dispatch(self) -> str:
        """Dispatch ID derived from ``as_of``. Rerunning a feed with the same value resumes it."""
        return f"run-{to_epoch_seconds(self.as_of)}"

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    def settings[Kind](self, section: str, config_cls: Callable[..., Kind]) -> Kind:
        """Load a section of the settings file into an instance of ``config_cls``."""
        path = self.options.settings
        sections = tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
        try:
            return config_cls(**sections.get(section, {}))
        except TypeError as error:
            raise UsageError(
                f"--settings needs a valid [{section}] section: {error}"
            ) from None

    @property
    def delivery(self) -> Delivery:
        if self.options.transport:
            transport = pkgutil.resolve_name(self.options.transport)()
        elif self.options.send_to_folder:
            transport = FileTransport(self.spark, self.options.send_to_folder)
        else:
            raise UsageError("a feed needs --transport or --send-to-folder")
        return Delivery(transport, self.options.connections)

    @cached_property
    def entity_sync(self) -> EntitySync:
        return EntitySync(
            self.warehouse,
            BranchRegistry(self.inputs["branches"]),
            build_default_transforms(self.inputs["countries"]),
            self.options.drop_repeats,
        )

    @cached_property
    def landing(self) -> Landing:
        if self.options.landing:
            return LandingFolder(self.spark, self.options.landing)
        return LandedTable(self.inputs["landed_files"])

    @property
    def layout(self) -> LandingLayout:
        return self.settings("layout", LandingLayout)

    @property
    def email_feed(self) -> EmailFeed:
        return EmailFeed(self.warehouse, self.settings("campaign", Campaign))

    @property
    def sms_feed(self) -> SmsFeed:
        target = self.settings("subscription_list", SubscriptionList)
        return SmsFeed(self.warehouse, target, self.options.ledger, self.options.shards)

    def suite(self, table_name: str) -> Suite:
        suite = get_suite(self.inputs["rule_config"], self.options.database, table_name)
        if not suite.checks:
            raise UsageError(
                f"--database must name a database with rules for {table_name}"
            )
        return suite


def quality(context: Context) -> None:
    """Run the configured quality rules, split each table, and print the day's report."""
    location = context.options.databases
    tables = Databases(context.spark, location) if location else context.inputs
    job = QualityJob(context.inputs["rule_config"], tables, context.warehouse)
    run_date = context.as_of.date()
    report_df = format_daily_report(job.run(run_date), run_date).orderBy(
        "db_name", "table_name", "column_name"
    )
    report_df.show(MAX_CONFIG_ROWS, truncate=False)


def sync(context: Context) -> None:
    """Load the hotel entities of every branch, incrementally or in full."""
    options, inputs = context.options, context.inputs
    run = SyncRun(context.as_of, options.mode, options.years, options.lookback)
    if options.source:
        transport = pkgutil.resolve_name(options.source)()
        client = SourceClient(
            transport, context.warehouse, connections=options.connections
        )
        transforms = build_default_transforms(inputs["countries"])
        _, failed_requests_df = client.sync(
            inputs["branches"], run, transforms, options.entities, options.drop_repeats
        )
    else:
        failed_requests_df = context.entity_sync.run(
            LandedEntities.of(inputs), run, options.entities
        )
    log.info("%d requests gave no readable answer", failed_requests_df.count())


def catch_up(context: Context) -> None:
    """Backfill one entity, then make each day's incremental run up to the clock."""
    entity = get_entity(context.options.entity)
    job = CatchUpJob(context.entity_sync, entity, context.options.years)
    job.run_through(
        LandedEntities.of(context.inputs).records(entity), context.as_of.date()
    )


def load_inferred(context: Context) -> None:
    """Append the raw records of any entities to tables whose schemas come from the JSON."""
    tables = append_with_inferred_schema(
        context.inputs["api_responses"], context.warehouse, context.as_of
    )
    log.info("loaded %s", ", ".join(tables) or "nothing")


def customers(context: Context) -> None:
    """Rebuild the combined customer table and the name-to-gender tables."""
    inputs = context.inputs
    warehouse = context.warehouse
    guests_df = inputs["guests"]
    names_df = inputs["given_names"]
    form_dfs = inputs["signup_forms"], inputs["quiz_forms"]
    combined_df = lookups.rebuild_combined_customers(guests_df, *form_dfs, warehouse)
    lookups.rebuild_enriched_customers(combined_df, names_df, warehouse)
    lookups.rebuild_gender_predictions(guests_df, names_df, warehouse)


def email_feed(context: Context) -> None:
    """Send a message for each valid sign-up of the last five minutes."""
    signups_df = context.inputs["signup_forms"]
    sent_df = context.email_feed.send_recent(
        signups_df, context.as_of, context.delivery
    )
    log.info("%d messages delivered", sent_df.count())


def sms_feed(context: Context) -> None:
    """Subscribe the consenting phones that are newer than the ledger."""
    options = context.options
    feed = context.sms_feed
    quizzes_df = context.inputs["quiz_forms"]
    if options.within:
        quizzes_df = filter_lookback_window(quizzes_df, context.as_of, options.within)
    if options.skip_unsubscribed:
        quizzes_df = filter_contactable(quizzes_df, unsubscribed="is_unsubscribed")
    send = feed.send_all if options.resend_all else feed.send_new
    sent_df = send(quizzes_df, context.dispatch, context.delivery)
    log.info("%d profiles delivered", sent_df.count())


def raw_feed(context: Context) -> None:
    """Post each raw entity record to an ingest endpoint."""
    responses_df = context.inputs["api_responses"]
    registry = BranchRegistry(context.inputs["branches"])
    sent_df = send_raw_records(
        responses_df, registry, context.warehouse, context.dispatch, context.delivery
    )
    log.info("%d records delivered", sent_df.count())


def reconcile(context: Context) -> None:
    """Compare landed files with loaded rows, and list the sources that need a reload."""
    if context.options.own:
        ingest_job = _build_ingest_job(context)
        sources_df = ingest_job.sources.read()
        row_counts_df = ingest_job.row_counts()
    else:
        sources_df = context.inputs["ingest_sources"]
        row_counts_df = context.inputs["table_stats"]
    reconciliation_job = ReconciliationJob(
        sources_df,
        row_counts_df,
        context.landing,
        context.layout,
        context.settings("tolerance", Tolerance),
        context.options.tables,
    )
    reconciliation_job.store_report(context.warehouse)
    actions_df = reconciliation_job.store_actions(context.warehouse)
    log.info("%d sources need a reload", actions_df.count())
    if context.options.reload:
        log.info(
            "%d tables reloaded", _build_ingest_job(context).reload(actions_df).count()
        )


def _build_ingest_job(context: Context) -> IngestJob:
    job = IngestJob(context.warehouse, context.landing, context.layout)
    job.register(context.inputs["ingest_sources"])
    return job


def ingest(context: Context) -> None:
    """Run each incremental ingest source once, or until none finds a file."""
    job = _build_ingest_job(context)
    load_stats_df = (
        job.load_until_idle() if context.options.until_idle else job.load_new_files()
    )
    log.info(
        "%d sources took new files", load_stats_df.filter("files_taken > 0").count()
    )


def parse(context: Context) -> None:
    """Parse all production files into typed rows, and quarantine the lines that do not fit."""
    file_stats_df = ParsedLineTables(context.warehouse).replace(
        context.landing, context.layout
    )
    log.info("%d files have bad lines", file_stats_df.filter("bad_rows > 0").count())


# Maps each streaming job name to its input table and a factory for its start function.
STREAMS: dict[str, tuple[str, Callable[[Context], Callable[..., StreamingQuery]]]] = {
    "email": (
        "signup_forms",
        lambda ctx: partial(
            feeds.stream_messages, feed=ctx.email_feed, delivery=ctx.delivery
        ),
    ),
    "sms": (
        "quiz_forms",
        lambda ctx: partial(
            feeds.stream_subscriptions, feed=ctx.sms_feed, delivery=ctx.delivery
        ),
    ),
    "responses": (
        "api_responses",
        lambda ctx: entities.ResponseStream(
            ctx.warehouse, ENTITIES.values(), ctx.entity_sync.transforms
        ).start,
    ),
    "customers": (
        "guests",
        lambda ctx: entities.EntityStream(ctx.entity_sync, CUSTOMERS).start,
    ),
    "current-guests": (
        "guests",
        lambda ctx: entities.CurrentGuestStream(ctx.warehouse).start,
    ),
    "versions": (
        "reservations",
        lambda ctx: entities.VersionStream(ctx.warehouse).start,
    ),
    "split": (
        "signup_forms",
        lambda ctx: QuarantineStream(ctx.warehouse, ctx.suite("signup_forms")).start,
    ),
    "counts": (
        "quiz_forms",
        lambda ctx: DailyCountStream(ctx.warehouse, ctx.suite("quiz_forms")).start,
    ),
    "intake": ("signup_forms", lambda ctx: monitors.IntakeStream(ctx.warehouse).start),
    "files": (
        "landed_files",
        lambda ctx: monitors.FileTotalStream(ctx.warehouse, ctx.layout).start,
    ),
}


def stream(context: Context) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    options = context.options
    table, start_factory = STREAMS[options.job]
    stream_df = read_landing_stream(
        context.spark, options.folder, SCHEMAS[table], options.format
    )
    start_factory(context)(stream_df, every=options.every).awaitTermination()


def query(context: Context) -> None:
    """Run a ready-made query over the input tables."""
    result_df = QUERIES[context.options.name](context.spark, context.options.inputs)
    if context.options.output:
        result_df.write.parquet(context.options.output)
    else:
        result_df.show(truncate=60)
