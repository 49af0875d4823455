"""Streaming versions of the outbound feeds, driven by incoming submissions instead of polling."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from innflow.plans.email_feed import EmailFeed
from innflow.plans.sms_feed import SmsFeed
from innflow.sources.outbox import Delivery
from innflow.streaming.runtime import get_batch_name, start_foreach_batch


def _validate_no_wave_limit(delivery: Delivery) -> None:
    if delivery.max_waves is not None:
        raise ValueError(
            "a stream never returns to a batch, so max_waves would strand requests"
        )


def stream_messages(
    signups: DataFrame,
    feed: EmailFeed,
    delivery: Delivery,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Store and send a message for each incoming sign-up."""
    _validate_no_wave_limit(delivery)

    def send_batch(batch_df: DataFrame, batch_id: int) -> None:
        feed.send_rows(
            batch_df, get_batch_name(feed.warehouse, feed.name, batch_id), delivery
        )

    return start_foreach_batch(signups, send_batch, feed.warehouse, feed.name, every)


def stream_subscriptions(
    quizzes: DataFrame,
    feed: SmsFeed,
    delivery: Delivery,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Subscribe each incoming phone number that is new or newer than its feed ledger entry."""
    _validate_no_wave_limit(delivery)

    def send_batch(batch_df: DataFrame, batch_id: int) -> None:
        feed.send_new(
            batch_df, get_batch_name(feed.warehouse, feed.name, batch_id), delivery
        )

    return start_foreach_batch(quizzes, send_batch, feed.warehouse, feed.name, every)
