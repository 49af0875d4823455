"""Tests that every job can be run from the CLI."""

import tomllib
from pathlib import Path

import pytest

from innflow import cli, commands
from innflow.operators.messages import Campaign
from innflow.operators.subscriptions import SubscriptionList
from innflow.queries.settings import QUIZ_LIST, WELCOME_CAMPAIGN
from innflow.sources.tables import InputTables
from tests.support import list_parquet_files, get_data_set_path

SETTINGS_PATH = Path(__file__).parent.parent / "settings.example.toml"


@pytest.fixture(autouse=True)
def keep_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, conf: spark)


@pytest.fixture
def run(warehouse, tmp_path):
    def run_command(command_line):
        args = command_line.format(folder=tmp_path).split()
        path_args = [
            "--inputs",
            get_data_set_path("sf0.001"),
            "--warehouse",
            warehouse.root,
        ]
        cli.main(
            [
                *args,
                *path_args,
                "--settings",
                str(SETTINGS_PATH),
                "--as-of",
                "2025-01-08",
            ]
        )

    return run_command


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("quality", "validation_results"),
        ("sync --mode full --years 2023-2024 --entities Companies", "companies"),
        ("catch-up Companies", "companies_by_run"),
        ("load-inferred", "inferred/bills"),
        ("customers", "enriched_customers"),
        ("email-feed --send-to-folder {folder}/sent", "receipts/email-welcome"),
        ("sms-feed --send-to-folder {folder}/sent --shards 2", "ledgers/sms-list-1"),
        (
            "sms-feed --send-to-folder {folder}/sent --within 10 --skip-unsubscribed",
            "outbox",
        ),
        (
            "raw-feed --send-to-folder {folder}/sent --connections 2",
            "receipts/raw-records",
        ),
        ("reconcile --own --reload", "raw_lines"),
        ("reconcile --tables db_raw.kiosk", "load_reconciliation"),
        ("ingest", "ingest_sources"),
        ("ingest --until-idle", "raw_lines"),
        ("parse", "parsed_lines"),
    ],
)
def test_batch_commands_write_output_tables(run, warehouse, line, table):
    run(line)
    assert list_parquet_files(f"{warehouse.root}/{table}")


@pytest.mark.parametrize("job", commands.STREAMS)
def test_streaming_jobs_process_available_data_and_stop(
    spark, run, warehouse, tmp_path, job
):
    table, _ = commands.STREAMS[job]
    InputTables(spark, get_data_set_path("sf0.001"))[table].write.parquet(
        str(tmp_path / "landing")
    )
    run(
        f"stream {job} --from {{folder}}/landing --database db_web --send-to-folder {{folder}}/out"
    )
    assert list_parquet_files(warehouse.root)


def test_query_command_writes_result_to_parquet(spark, tmp_path):
    output = str(tmp_path / "result")
    cli.main(
        [
            "query",
            "route_files",
            "--inputs",
            get_data_set_path("sf0.001"),
            "--output",
            output,
        ]
    )
    assert "skip_reason" in spark.read.parquet(output).columns


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("email-feed", "needs --transport"),
        ("parse --landing {folder}/absent", "no folder"),
        ("stream intake --from {folder}/absent", "no folder"),
        ("stream split --from {folder}", "--database must name"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, line, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(line)


def test_example_settings_match_query_settings():
    sections = tomllib.loads(SETTINGS_PATH.read_text())
    assert Campaign(**sections["campaign"]) == WELCOME_CAMPAIGN
    assert SubscriptionList(**sections["subscription_list"]) == QUIZ_LIST
