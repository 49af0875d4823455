"""Tests for streaming jobs across restarts and batch replays. All personal data is synthetic."""

from collections import Counter
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from innflow import schemas
from innflow.operators.branches import BranchRegistry
from innflow.operators.entities import RATES, RESERVATIONS
from innflow.operators.rules import BUILT_IN_RULES, Check, Suite
from innflow.plans.email_feed import EmailFeed
from innflow.plans.sms_feed import SmsFeed
from innflow.plans.sync import EntitySync
from innflow.queries import streams
from innflow.queries.feeds_sql import AUDIENCE_CTE
from innflow.queries.settings import LAYOUT, QUIZ_LIST, WELCOME_CAMPAIGN
from innflow.queries.shared_sql import format_utc, parse_utc
from innflow.sources.outbox import Delivery
from innflow.sources.tables import InputTables, Warehouse
from innflow.sources.transport import FileTransport
from innflow.streaming import entities, feeds, monitors, quality
from innflow.streaming.first_arrivals import FirstArrivalTable
from innflow.streaming.replay import split_by_arrival_time
from innflow.streaming.runtime import read_landing_stream
from tests.support import (
    Stop,
    at,
    get_data_set_path,
    connect_duckdb,
    create_df,
    collect_rows,
)

MONDAY = at("2024-01-01")
TUESDAY = at("2024-01-02")
NEXT_YEAR = at("2025-01-01")
EARLY = "2024-01-01T00:00:00Z"
LATE = "2024-06-01T00:00:00Z"


@pytest.fixture
def run_with_a_replay(spark, tmp_path, monkeypatch):
    """Run a job on two micro-batches, failing the second after its writes but before its commit.

    Spark then replays the second batch when the job restarts.
    """

    def run(start_query, handler_target, schema, first_batch, second_batch):
        landing_dir, (owner, method_name) = str(tmp_path / "landing"), handler_target
        original_handler = getattr(owner, method_name)

        def process_available():
            start_query(
                read_landing_stream(spark, landing_dir, schema)
            ).awaitTermination()

        def handle_then_fail(*args):
            original_handler(*args)
            raise Stop

        create_df(spark, schema, first_batch).write.parquet(landing_dir)
        process_available()
        create_df(spark, schema, second_batch).write.parquet(landing_dir, mode="append")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            patch.setattr(owner, method_name, handle_then_fail)
            process_available()
        process_available()

    return run


def test_messages_are_sent_exactly_once(spark, warehouse, tmp_path, run_with_a_replay):
    feed = EmailFeed(warehouse, WELCOME_CAMPAIGN)
    transport = FileTransport(spark, tmp_path / "inbox")
    ann, bo = (
        {"fill_id": n, "email": f"guest{n}@example.com", "epoch_time": -n}
        for n in (1, 2)
    )
    start_query = partial(
        feeds.stream_messages, feed=feed, delivery=Delivery(transport)
    )
    run_with_a_replay(
        start_query,
        (feed, "send_rows"),
        schemas.SIGNUP_FORMS,
        [ann, ann],
        [bo, ann, {}],
    )
    assert collect_rows(feed.outbox.requests.read(), "fill_id") == [
        (1,),
        (1,),
        (1,),
        (2,),
    ]
    assert (
        list(Counter(collect_rows(transport.received(spark), "request_key")).values())
        == [1] * 4
    )


def test_ledger_is_idempotent_on_batch_replay(
    spark, warehouse, tmp_path, run_with_a_replay
):
    def make_quiz_forms(*epoch_times):
        common_fields = {"email": "ann@example.com", "sms_opt_in": "1"}
        return [
            common_fields
            | {"phone_number": f"+1202555010{n}", "epoch_time": epoch_time}
            for n, epoch_time in enumerate(epoch_times)
        ]

    feed = SmsFeed(warehouse, QUIZ_LIST)
    transport = FileTransport(spark, tmp_path / "inbox")
    start_query = partial(
        feeds.stream_subscriptions, feed=feed, delivery=Delivery(transport)
    )
    batches = make_quiz_forms(50, 50, 50), make_quiz_forms(49, 50, 51)
    run_with_a_replay(start_query, (feed, "send_new"), schemas.QUIZ_FORMS, *batches)
    assert collect_rows(feed.ledger.read(), "record_time") == [
        (50,),
        (50,),
        (50,),
        (51,),
    ]
    assert transport.received(spark).count() == 2


def test_invalid_responses_are_quarantined(warehouse, run_with_a_replay):
    def make_response(response_id, body, status=200, entity="Rates"):
        return (response_id, response_id, "H1", entity, 1, status, body, MONDAY)

    valid_body = '{"Rates": [{"Id": "r"}]}'
    first_batch = [
        make_response(1, valid_body),
        make_response(2, valid_body, status=500),
        make_response(3, "{}"),
    ]
    second_batch = [
        make_response(4, valid_body),
        make_response(5, valid_body[:-1]),
        make_response(6, "{}", entity="Spaces"),
    ]
    job = entities.ResponseStream(warehouse, [RATES], transforms={})
    run_with_a_replay(
        job.start, (job, "load"), schemas.API_RESPONSES, first_batch, second_batch
    )
    assert collect_rows(job.tables["Rates"].read(), "response_id") == [(1,), (4,)]
    quarantined_rows = collect_rows(job.set_aside.read(), "response_id", "outcome")
    assert quarantined_rows == [(2, "failed"), (5, "unreadable"), (6, "missing_key")]


def version(updated_utc, landed_at, **overrides):
    return {
        "id": "a",
        "branch_code": "H1",
        "updated_utc": updated_utc,
        "landed_at": landed_at,
        **overrides,
    }


def test_versions_are_deduplicated_regardless_of_arrival_delay(
    warehouse, run_with_a_replay
):
    first_batch = [version(LATE, TUESDAY), version(LATE, MONDAY), version("", MONDAY)]
    second_batch = [
        version(LATE, NEXT_YEAR),
        version(EARLY, NEXT_YEAR),
        version("soon", NEXT_YEAR),
    ]
    job = entities.VersionStream(warehouse)
    run_with_a_replay(
        job.start, (job, "load"), schemas.RESERVATIONS, first_batch, second_batch
    )
    assert collect_rows(job.versions.read(), "updated_utc", "landed_at") == [
        ("2024-01-01 00:00:00Z", NEXT_YEAR),
        ("2024-06-01 00:00:00Z", MONDAY),
    ]
    assert collect_rows(job.undated.read(), "updated_utc") == [("",), ("soon",)]


def test_watermark_drops_duplicates_but_keeps_late_rows(
    spark, warehouse, run_with_a_replay
):
    registry = BranchRegistry(
        InputTables(spark, get_data_set_path("sf0.001"))["branches"]
    )
    job = entities.EntityStream(
        EntitySync(warehouse, registry), RESERVATIONS, timedelta(days=2)
    )
    first_batch = [version(EARLY, NEXT_YEAR)] * 2
    second_batch = [version(EARLY, TUESDAY), version(LATE, MONDAY)]
    run_with_a_replay(
        job.start, (job, "load"), schemas.RESERVATIONS, first_batch, second_batch
    )
    assert collect_rows(job.table.read(), "landed_at") == [(MONDAY,), (NEXT_YEAR,)]


def test_late_stale_profile_does_not_overwrite_latest(warehouse, run_with_a_replay):
    first_batch = [
        version(LATE, TUESDAY, phone=None),
        version(EARLY, NEXT_YEAR, phone="old"),
    ]
    second_batch = [
        version(EARLY, MONDAY, phone="old"),
        version(None, NEXT_YEAR, id="b", phone="new"),
    ]
    job = entities.CurrentGuestStream(warehouse)
    run_with_a_replay(
        job.start, (job, "load"), schemas.GUESTS, first_batch, second_batch
    )
    profiles = collect_rows(
        job.profiles.read(), "id", "phone", "landed_at", "first_landed_at"
    )
    assert profiles == [
        ("a", None, TUESDAY, MONDAY),
        ("b", "new", NEXT_YEAR, NEXT_YEAR),
    ]


EMAIL_RULES = Suite(
    "db",
    "forms",
    [
        Check("email", BUILT_IN_RULES[name])
        for name in ("distinct_values", "valid_email")
    ],
)


def make_signup(fill_id, email, epoch_time):
    return {
        "fill_id": fill_id,
        "email": email,
        "epoch_time": epoch_time,
        "marketing_optin_2": "1",
    }


SIGNUP_BATCHES = (
    [
        make_signup(1, "ann@example.com", 0),
        make_signup(2, "ann@example.com", 86_400 * 400),
    ],
    [
        make_signup(1, "ann@example.com", 0),
        make_signup(3, "junk", 299),
        make_signup(4, None, 300),
    ],
)


def test_each_row_is_routed_to_clean_or_quarantine_exactly_once(
    warehouse, run_with_a_replay
):
    job = quality.QuarantineStream(warehouse, EMAIL_RULES)
    run_with_a_replay(job.start, (job, "load"), schemas.SIGNUP_FORMS, *SIGNUP_BATCHES)
    assert collect_rows(job.clean.read(), "fill_id") == [(1,), (1,), (2,), (4,)]
    assert collect_rows(job.quarantine.read(), "fill_id") == [(3,)]


def test_late_rows_update_counts_for_their_event_date(warehouse, run_with_a_replay):
    job = quality.DailyCountStream(warehouse, EMAIL_RULES)
    run_with_a_replay(job.start, (job, "load"), schemas.SIGNUP_FORMS, *SIGNUP_BATCHES)
    counts = [(day.year, *rest) for day, _, *rest in collect_rows(job.report())]
    assert counts == [
        (1970, "distinct_values", 2, 4, 2),
        (1970, "valid_email", 2, 4, 2),
        (1971, "distinct_values", 1, 1, 0),
        (1971, "valid_email", 1, 1, 0),
    ]


def test_form_submission_is_counted_once_in_its_window(warehouse, run_with_a_replay):
    job = monitors.IntakeStream(warehouse)
    run_with_a_replay(job.start, (job, "load"), schemas.SIGNUP_FORMS, *SIGNUP_BATCHES)
    windows = [
        (start.timestamp(), *counts)
        for start, *counts in collect_rows(job.windows.read())
    ]
    assert windows == [(0, 2, 1, 1), (300, 1, 0, 0), (86_400 * 400, 1, 1, 1)]


def test_millisecond_epoch_time_does_not_fail_stream(warehouse, run_with_a_replay):
    millis_signup = make_signup(9, "ann@example.com", 1_709_600_000_000)
    job = monitors.IntakeStream(warehouse)
    run_with_a_replay(
        job.start,
        (job, "load"),
        schemas.SIGNUP_FORMS,
        [millis_signup],
        [millis_signup, *SIGNUP_BATCHES[0]],
    )
    assert collect_rows(job.windows.read().drop("window_start")) == [(1, 1, 1)] * 3


def test_first_arrival_table_file_count_stays_bounded(spark, warehouse):
    seen_ids = FirstArrivalTable(
        warehouse, "ids", ["id"], F.date_from_unix_date(F.col("id").cast("int"))
    )
    for batch_id in range(50):
        seen_ids.admit(
            spark.range(batch_id // 2, batch_id + 1, numPartitions=1), batch_id
        )
        assert len(seen_ids.table.read().inputFiles()) <= 8
    assert collect_rows(seen_ids.table.read(), "id", "batch_id") == [
        (n, n) for n in range(50)
    ]


def test_request_keys_are_unique_across_checkpoints(spark, tmp_path):
    transport = FileTransport(spark, tmp_path / "inbox")
    landing_dir = str(tmp_path / "landing")
    create_df(spark, schemas.SIGNUP_FORMS, SIGNUP_BATCHES[0]).write.parquet(landing_dir)
    for name in ("first", "second"):
        feed = EmailFeed(Warehouse(spark, tmp_path / name), WELCOME_CAMPAIGN)
        signups_df = read_landing_stream(spark, landing_dir, schemas.SIGNUP_FORMS)
        feeds.stream_messages(signups_df, feed, Delivery(transport)).awaitTermination()
    assert len(set(collect_rows(transport.received(spark), "request_key"))) == 4


def test_landed_file_is_counted_once_in_table_totals(
    spark, warehouse, run_with_a_replay
):
    def make_file(name, content):
        return (f"Landing/dx_CRM_prod_Landing/{name}", len(content), MONDAY, content)

    first_batch = [make_file("A_2", "h\n1\n2"), make_file("B_1", "")]
    second_batch = [make_file("A_1", "h\n3\n4\n")]
    job = monitors.FileTotalStream(warehouse, LAYOUT)
    run_with_a_replay(
        job.start, (job, "load"), schemas.LANDED_FILES, first_batch, second_batch
    )
    stats_df = create_df(
        spark, "table_name string, row_count bigint", [("db_raw.a", 3), ("db_raw.b", 1)]
    )
    assert collect_rows(job.report(stats_df)) == [
        ("db_raw.a", 2, 4, first_batch[0][0], 3, 0.75),
        ("db_raw.b", 1, 0, first_batch[1][0], 1, None),
    ]


def test_stream_with_trigger_interval_stays_active(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    job = quality.QuarantineStream(warehouse, EMAIL_RULES)
    landing_dir.mkdir()
    signups_df = read_landing_stream(spark, str(landing_dir), schemas.SIGNUP_FORMS)
    query = job.start(signups_df, every=timedelta(milliseconds=100))
    try:
        create_df(spark, schemas.SIGNUP_FORMS, SIGNUP_BATCHES[0]).write.parquet(
            str(landing_dir), mode="append"
        )
        # The first call may return on a trigger that listed the directory just before the files landed.
        for _ in range(2):
            query.processAllAvailable()
        assert query.isActive and job.clean.read().count() == 2
    finally:
        query.stop()


@pytest.mark.parametrize(
    "arrivals", [[], [None], [MONDAY] * 4, [None, MONDAY, TUESDAY, NEXT_YEAR]]
)
def test_split_by_arrival_time_emits_each_row_once(spark, arrivals):
    df = create_df(spark, "arrived timestamp", [(arrived,) for arrived in arrivals])
    batches = split_by_arrival_time(df, "arrived", 3)
    assert [
        arrived for batch_df in batches for (arrived,) in collect_rows(batch_df)
    ] == arrivals


def test_ledger_holds_latest_timestamp_per_phone(spark, data_dir):
    ledger_rows = collect_rows(streams.stream_sms_subscriptions(spark, data_dir))
    sql = "SELECT x_value, max(epoch_time), count(DISTINCT epoch_time) FROM audience GROUP BY ALL"
    phone_stats = sorted(
        connect_duckdb(data_dir).sql(f"WITH {AUDIENCE_CTE} {sql}").fetchall()
    )
    assert [row[:2] for row in ledger_rows] == [row[:2] for row in phone_stats]
    assert all(
        1 <= row[2] <= stats[2]
        for row, stats in zip(ledger_rows, phone_stats, strict=True)
    )


def test_each_stored_version_matches_an_input_row(spark, data_dir):
    stored_rows = collect_rows(streams.stream_reservation_versions(spark, data_dir))
    sql = f"""
        SELECT branch_code, id, {format_utc("updated_utc")}, booking_state, landed_at
        FROM reservations WHERE {parse_utc("updated_utc")} IS NOT NULL
    """
    valid_input_rows = set(connect_duckdb(data_dir).sql(sql).fetchall())
    assert [row[:3] for row in stored_rows] == sorted(
        {row[:3] for row in valid_input_rows}
    )
    assert set(stored_rows) <= valid_input_rows
