"""The command line: one subcommand per job, for a scheduler to call."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from innflow import commands
from innflow.operators.entities import ENTITIES, SyncMode, SyncRun
from innflow.operators.rules import RuleConfigError
from innflow.plans.fetch import FetchFailed
from innflow.queries.catalog import QUERIES
from innflow.session import build_session
from innflow.sources.outbox import DeliveryInterrupted
from innflow.sources.tables import MissingTable
from innflow.sources.transport import AuthenticationError

# The failures that an operator can act on without a stack trace.
_EXPECTED_FAILURES = (
    AuthenticationError,
    DeliveryInterrupted,
    FetchFailed,
    FileExistsError,
    FileNotFoundError,
    MissingTable,
    RuleConfigError,
    commands.UsageError,
)


def instant(text: str) -> datetime:
    """An ISO date or time. Without an offset it is UTC."""
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def years(text: str) -> range:
    """``2019-2024`` or ``2024``, both ends included."""
    first, _, last = text.partition("-")
    if int(last or first) < int(first):
        raise ValueError(text)
    return range(int(first), int(last or first) + 1)


def count(text: str) -> int:
    """A whole number from 1 up."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def minutes(text: str) -> timedelta:
    """A number of minutes."""
    return timedelta(minutes=float(text))


def setting(text: str) -> tuple[str, str]:
    """``key=value``."""
    key, value = text.split("=", 1)
    return key, value


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, ...]:
    session, job, sending, landing = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    session.add_argument(
        "--inputs",
        required=True,
        help="a folder of <table>.parquet, or catalog:<database>",
    )
    session.add_argument(
        "--master", help="a Spark master, unless spark-submit names one"
    )
    session.add_argument(
        "--conf", type=setting, action="append", default=[], metavar="KEY=VALUE"
    )

    job.add_argument(
        "--warehouse", required=True, help="the folder for tables and progress"
    )
    job.add_argument("--as-of", type=instant, help="the run's clock (default: now)")
    job.add_argument("--settings", help="a TOML file like settings.example.toml")

    target = sending.add_mutually_exclusive_group()
    target.add_argument(
        "--transport", metavar="MODULE:FACTORY", help="makes a service's client"
    )
    target.add_argument(
        "--send-to-folder", metavar="FOLDER", help="deliver as JSON lines instead"
    )
    sending.add_argument(
        "--connections", type=count, help="senders (default: one per core)"
    )

    landing.add_argument(
        "--landing", help="a folder of files (default: the table landed_files)"
    )
    return session, job, sending, landing


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. Each sets ``run`` to the function that carries it out."""
    parser = argparse.ArgumentParser(
        prog="innflow", description="Customer-data jobs on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    parser.set_defaults(drop_repeats=False, ledger=None, shards=1)
    session, job, sending, landing = _build_parent_parsers()

    def add(
        run: Callable, *options: argparse.ArgumentParser
    ) -> Callable[..., argparse.Action]:
        command = subcommands.add_parser(
            run.__name__.replace("_", "-"),
            parents=[session, *options],
            help=run.__doc__,
            description=run.__doc__,
        )
        command.set_defaults(run=run)
        return command.add_argument

    option = add(commands.quality, job)
    option("--databases", help="a folder with a subfolder per database, or catalog:")

    option = add(commands.sync, job)
    option("--mode", type=SyncMode, choices=list(SyncMode), default=SyncRun.mode)
    option(
        "--years",
        type=years,
        default=SyncRun.years,
        help="for a full sync, like 2019-2024",
    )
    option("--lookback", type=minutes, default=SyncRun.lookback, metavar="MINUTES")
    option("--entities", nargs="+", choices=list(ENTITIES), default=list(ENTITIES))
    option(
        "--drop-repeats",
        action="store_true",
        help="load a record once if both pulls take it",
    )
    option(
        "--source", metavar="MODULE:FACTORY", help="fetch first, through this transport"
    )
    option("--connections", type=count, help="callers (default: one per core)")

    option = add(commands.catch_up, job)
    option(
        "entity", choices=[name for name, entity in ENTITIES.items() if entity.bases]
    )
    option(
        "--years", type=years, default=SyncRun.years, help="to backfill, like 2019-2024"
    )

    add(commands.load_inferred, job)
    add(commands.customers, job)
    add(commands.email_feed, job, sending)

    option = add(commands.sms_feed, job, sending)
    option("--ledger", help="the ledger's folder (default: in the warehouse)")
    option(
        "--shards", type=count, default=1, help="cut batches within this many shards"
    )
    option(
        "--within", type=minutes, metavar="MINUTES", help="only submissions this recent"
    )
    option(
        "--skip-unsubscribed",
        action="store_true",
        help="require is_unsubscribed to be 0",
    )
    option(
        "--resend-all",
        action="store_true",
        help="send everything, whatever the ledger says",
    )

    add(commands.raw_feed, job, sending)

    option = add(commands.reconcile, job, landing)
    option("--tables", nargs="+", help="only the sources of these tables")
    option(
        "--own", action="store_true", help="use the warehouse's cursors and row counts"
    )
    option(
        "--reload", action="store_true", help="also clear and load the flagged tables"
    )

    option = add(commands.ingest, job, landing)
    option(
        "--until-idle",
        action="store_true",
        help="take all pending files, in a single load",
    )

    add(commands.parse, job, landing)

    option = add(commands.stream, job, sending)
    option("job", choices=list(commands.STREAMS))
    option(
        "--from", dest="folder", required=True, help="the folder in which files arrive"
    )
    option("--format", choices=["parquet", "json"], default="parquet")
    option("--database", help="whose rules the split and counts jobs apply")
    option(
        "--every",
        type=minutes,
        metavar="MINUTES",
        help="keep polling (default: catch up)",
    )

    option = add(commands.query)
    option("name", choices=list(QUERIES), metavar="NAME", help=", ".join(QUERIES))
    option(
        "--output", help="a new folder for the result (default: show its first rows)"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. The process exits with a message if the job cannot be done."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    try:
        options.run(commands.Context(spark, options))
    except _EXPECTED_FAILURES as failure:
        sys.exit(f"innflow: {failure}")
