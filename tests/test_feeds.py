"""Tests for feed delivery and failure recovery. All emails and phone numbers are synthetic."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException

from innflow.operators.subscriptions import assign_batches
from innflow.plans.email_feed import EmailFeed
from innflow.plans.sms_feed import SmsFeed
from innflow.queries import feeds
from innflow.queries.feeds_sql import AUDIENCE_CTE, MESSAGES_CTE
from innflow.queries.settings import QUIZ_LIST, WELCOME_CAMPAIGN
from innflow.schemas import QUIZ_FORMS, SIGNUP_FORMS
from innflow.sources.outbox import Delivery, DeliveryInterrupted
from innflow.sources.retry import RetryPolicy
from innflow.sources.tables import Warehouse
from innflow.sources.transport import (
    AuthenticationError,
    FileTransport,
    FaultInjectingTransport,
)
from tests.services import (
    AuthFailingService,
    UnreachableService,
    UnreliableService,
    WorkerKillingService,
)
from tests.support import at, connect_duckdb, create_df, collect_rows, stopping_at

CLOCK = at("1970-01-01 00:05")
NO_DELAY_RETRY = RetryPolicy(pause_seconds=0)


@pytest.fixture
def signups(spark):
    rows = [
        {"fill_id": n, "email": f"guest{n:02}@example.com", "epoch_time": n}
        for n in range(40)
    ]
    return create_df(spark, SIGNUP_FORMS, rows)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


def count_received_keys(spark, inbox):
    return Counter(
        collect_rows(FileTransport(spark, inbox).received(spark), "request_key")
    )


def make_quiz_forms(spark, times_by_phone):
    rows = [
        {"email": "ann@example.com", "sms_opt_in": "1"}
        | {"phone_number": f"+1202555{phone:04}", "epoch_time": time}
        for phone, time in times_by_phone.items()
    ]
    return create_df(spark, QUIZ_FORMS, rows)


def test_nothing_is_sent_until_authentication_succeeds(
    spark, warehouse, signups, inbox
):
    feed = EmailFeed(warehouse, WELCOME_CAMPAIGN)
    with pytest.raises(AuthenticationError):
        feed.send_recent(signups, CLOCK, Delivery(AuthFailingService(spark, inbox)))
    assert (feed.outbox.requests.read().count(), count_received_keys(spark, inbox)) == (
        40,
        {},
    )

    service = FileTransport(spark, inbox)
    for _ in range(2):
        assert feed.send_recent(signups, CLOCK, Delivery(service)).count() == 40
    requests = collect_rows(service.received(spark), "route", "payload")
    recipients = [
        (route, json.loads(payload)["recipient"]["to"]) for route, payload in requests
    ]
    assert recipients == [(email, email) for (email,) in collect_rows(signups, "email")]


def test_outage_preserves_existing_receipts(spark, warehouse, signups, inbox):
    feed = EmailFeed(warehouse, WELCOME_CAMPAIGN)
    flaky_service = UnreliableService(spark, inbox, times_out=["guest17"])
    with pytest.raises(DeliveryInterrupted, match="TimeoutError"):
        feed.send_recent(
            signups, CLOCK, Delivery(flaky_service, 2, NO_DELAY_RETRY, wave_size=15)
        )
    assert 0 < len(count_received_keys(spark, inbox)) < 40
    assert collect_rows(
        feed.outbox.receipts.read().filter("status = 'failed'"), "attempts"
    ) == [(4,)]

    feed.send_recent(signups, CLOCK, Delivery(FileTransport(spark, inbox)))
    assert list(count_received_keys(spark, inbox).values()) == [1] * 40


def test_next_poll_sends_pending_requests_after_outage(
    spark, warehouse, signups, inbox
):
    outage_config = Delivery(UnreachableService(spark, inbox), retry=NO_DELAY_RETRY)
    with pytest.raises(DeliveryInterrupted, match="ConnectionRefusedError"):
        EmailFeed(warehouse, WELCOME_CAMPAIGN).send_recent(
            signups, CLOCK, outage_config
        )

    next_poll = at("1970-01-01 00:10")
    healthy_config = Delivery(FileTransport(spark, inbox))
    assert (
        EmailFeed(warehouse, WELCOME_CAMPAIGN)
        .send_recent(signups, next_poll, healthy_config)
        .count()
        == 0
    )
    assert list(count_received_keys(spark, inbox).values()) == [1] * 40


def test_rejected_request_is_not_retried_and_does_not_block_others(
    spark, warehouse, signups, inbox
):
    feed = EmailFeed(warehouse, WELCOME_CAMPAIGN)
    rejecting_service = UnreliableService(spark, inbox, rejects=["guest0"])
    for service in (rejecting_service, FileTransport(spark, inbox)):
        assert (
            feed.send_recent(
                signups, CLOCK, Delivery(service, 1, NO_DELAY_RETRY)
            ).count()
            == 30
        )
    assert count_received_keys(spark, inbox).total() == 30


def test_worker_failure_delivers_at_least_once(spark, warehouse, signups, inbox):
    delivery = Delivery(WorkerKillingService(spark, inbox))
    assert (
        EmailFeed(warehouse, WELCOME_CAMPAIGN)
        .send_recent(signups, CLOCK, delivery)
        .count()
        == 40
    )
    assert Counter(count_received_keys(spark, inbox).values()) == {1: 39, 2: 1}


def test_interrupted_delivery_resumes_without_resending_confirmed_requests(
    spark, data_dir
):
    delivered = collect_rows(feeds.email_delivery_resume(spark, data_dir))
    expected = connect_duckdb(data_dir).sql(
        f"WITH {MESSAGES_CTE} SELECT DISTINCT fill_id, email FROM messages"
    )
    assert [row[:2] for row in delivered] == sorted(expected.fetchall())
    assert {row[2:] for row in delivered} - {(2, 2)} == {(1, 1), (2, 1)}


def test_crash_mid_wave_resends_less_than_one_chunk(spark, warehouse, signups, inbox):
    feed = EmailFeed(warehouse, WELCOME_CAMPAIGN)
    service = FileTransport(spark, inbox)
    with pytest.raises(PySparkException, match="Killed"):
        feed.send_recent(
            signups,
            CLOCK,
            Delivery(FaultInjectingTransport(service, 33), 1, chunk_size=5),
        )
    assert feed.send_recent(signups, CLOCK, Delivery(service)).count() == 40
    assert Counter(count_received_keys(spark, inbox).values()) == {1: 37, 2: 3}


def test_wave_size_of_one_splits_two_requests_into_two_waves(
    spark, warehouse, signups, inbox
):
    feed = EmailFeed(warehouse, WELCOME_CAMPAIGN)
    feed.store_fills(signups.filter("fill_id < 2"), "pair")
    feed.outbox.deliver(
        "pair", Delivery(FileTransport(spark, inbox), wave_size=1, max_waves=1)
    )
    assert (
        feed.outbox.confirmed("pair").count(),
        feed.outbox.pending("pair").count(),
    ) == (1, 1)


def test_only_strictly_newer_submissions_are_resent(spark, warehouse, inbox):
    delivery = Delivery(FileTransport(spark, inbox))
    forms_df = make_quiz_forms(spark, dict.fromkeys(range(101), 100))
    SmsFeed(warehouse, QUIZ_LIST).send_new(forms_df, "first", delivery)
    feed = SmsFeed(warehouse, QUIZ_LIST)
    sent_df = feed.send_new(
        make_quiz_forms(spark, {0: 99, 1: 100, 2: 101}), "second", delivery
    )
    assert collect_rows(sent_df, "x_value") == [("+12025550002",)]
    assert feed.send_new(forms_df, "third", delivery).count() == 0

    bodies = [
        json.loads(payload)
        for (payload,) in collect_rows(delivery.transport.received(spark), "payload")
    ]
    batch_sizes = [
        len(body["data"]["attributes"]["profiles"]["data"]) for body in bodies
    ]
    assert (sorted(batch_sizes), feed.ledger.read().count()) == ([1, 1, 50, 50], 102)


def test_ledger_records_only_confirmed_deliveries(spark, warehouse, inbox):
    feed = SmsFeed(warehouse, QUIZ_LIST)
    forms_df = make_quiz_forms(spark, {n: n for n in range(120)})
    flaky_service = UnreliableService(spark, inbox, times_out=["+12025550000"])
    with pytest.raises(DeliveryInterrupted):
        feed.send_new(forms_df, "daily", Delivery(flaky_service, retry=NO_DELAY_RETRY))
    assert feed.ledger.read().filter("x_value = '+12025550000'").count() == 0
    assert feed.ledger.read().count() == 50 * len(count_received_keys(spark, inbox)) > 0

    delivery = Delivery(FileTransport(spark, inbox))
    with stopping_at(feed.ledger, "add"):
        feed.send_new(forms_df, "daily", delivery)
    for _ in range(2):
        feed.send_new(forms_df, "daily", delivery)
        assert feed.ledger.read().count() == 120
    assert list(count_received_keys(spark, inbox).values()) == [1, 1, 1]


def test_reusing_ledger_in_new_warehouse_preserves_all_entries(spark, tmp_path, inbox):
    delivery = Delivery(FileTransport(spark, inbox))
    ledger_path = str(tmp_path / "ledger")
    for name, times_by_phone in (("first", {0: 5, 1: 5}), ("second", {1: 5, 2: 5})):
        feed = SmsFeed(Warehouse(spark, tmp_path / name), QUIZ_LIST, ledger_path)
        sent_df = feed.send_new(
            make_quiz_forms(spark, times_by_phone), "batch-0", delivery
        )
    assert (sent_df.count(), feed.ledger.read().count()) == (1, 3)


def test_send_all_records_only_newer_submissions(spark, warehouse, inbox):
    feed = SmsFeed(warehouse, QUIZ_LIST, shards=4)
    delivery = Delivery(FileTransport(spark, inbox))
    feed.send_new(make_quiz_forms(spark, {0: 100, 1: 100}), "first", delivery)
    sent_df = feed.send_all(
        make_quiz_forms(spark, {0: 100, 1: 101, 2: 5}), "again", delivery
    )
    assert collect_rows(sent_df, "epoch_time", "recorded") == [
        (5, True),
        (100, False),
        (101, True),
    ]
    assert collect_rows(feed.ledger.read(), "record_time") == [
        (5,),
        (100,),
        (100,),
        (101,),
    ]


def assert_batched_within_shards(rows):
    rows_by_shard = defaultdict(list)
    for phone, _, time, shard, batch_no in rows:
        rows_by_shard[shard].append((-time, phone, batch_no))
    assert set(rows_by_shard) <= set(range(16))
    for shard in rows_by_shard.values():
        assert [row[2] for row in sorted(shard)] == [
            index // 50 for index in range(len(shard))
        ]


def test_sharding_preserves_all_phone_numbers(spark, data_dir):
    sharded_rows = collect_rows(feeds.sms_sharded_batches(spark, data_dir))
    expected = connect_duckdb(data_dir).sql(f"""
        WITH {AUDIENCE_CTE} SELECT DISTINCT ON (x_value) x_value, other_x_value, epoch_time
        FROM audience ORDER BY epoch_time DESC, other_x_value
    """)
    assert [row[:3] for row in sharded_rows] == sorted(expected.fetchall())
    assert_batched_within_shards(sharded_rows)


def test_shards_are_balanced_and_keyed_only_by_phone(spark):
    def make_sharded_rows(count, period):
        rows = [
            (f"+1202555{n:04}", "ann@example.com", n % period) for n in range(count)
        ]
        profiles_df = create_df(
            spark, "x_value string, other_x_value string, epoch_time bigint", rows
        )
        return collect_rows(
            assign_batches(profiles_df, 50, 16),
            *profiles_df.columns,
            "shard",
            "batch_no",
        )

    large_sample = make_sharded_rows(1_600, 7)
    small_sample = make_sharded_rows(100, 3)
    assert_batched_within_shards(large_sample)
    assert max(Counter(row[3] for row in large_sample).values()) <= 200
    assert [row[3] for row in small_sample] == [row[3] for row in large_sample[:100]]
