"""Email feed that sends one transactional message per sign-up."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.functions.times import to_epoch_seconds
from innflow.operators.forms import filter_lookback_window
from innflow.operators.messages import (
    Campaign,
    with_message_payload,
    build_signup_messages,
)
from innflow.operators.ordering import with_global_row_number
from innflow.sources.outbox import Delivery, Outbox
from innflow.sources.tables import Warehouse

POLL_INTERVAL = timedelta(minutes=5)


class EmailFeed:
    """Stores a campaign's messages in an outbox and sends them from there.

    Calling a method again with the same ``as_of`` or dispatch ID resumes that dispatch without
    resending confirmed messages.
    """

    def __init__(self, warehouse: Warehouse, campaign: Campaign):
        self.warehouse = warehouse
        self.name = f"email-{campaign.name}"
        self.outbox = Outbox(warehouse, self.name)
        self._campaign = campaign
        self._polls = warehouse.journal(self.name)

    def send_recent(
        self,
        signups: DataFrame,
        as_of: datetime,
        delivery: Delivery,
        lookback: timedelta = POLL_INTERVAL,
    ) -> DataFrame:
        """Poll once, sending a message per row submitted within ``lookback`` before ``as_of``.

        Also retries unsent messages from earlier polls, since no later window covers them.
        Returns this poll's delivered messages, numbered newest first.
        """
        dispatch_id = f"poll-{to_epoch_seconds(as_of)}"

        def build_requests() -> DataFrame:
            messages = build_signup_messages(
                filter_lookback_window(signups, as_of, lookback), self._campaign
            )
            numbered = with_global_row_number(
                messages, [F.desc("epoch_time"), F.asc("fill_id")]
            )
            return self._requests(numbered, F.lit(dispatch_id), F.col("position"))

        self.outbox.store(dispatch_id, build_requests)
        pending_ids = sorted(
            {*(self._polls.last() or {}).get("unfinished", []), dispatch_id}
        )
        self._polls.append({"unfinished": pending_ids})
        remaining_ids = [
            poll_id
            for poll_id in pending_ids
            if not self.outbox.deliver(poll_id, delivery)
        ]
        self._polls.append({"unfinished": remaining_ids})
        return self.outbox.confirmed(dispatch_id)

    def send_rows(
        self, signups: DataFrame, dispatch_id: str, delivery: Delivery
    ) -> None:
        """Send one message per row, without filtering by time or deduplicating."""

        def build_requests() -> DataFrame:
            messages = build_signup_messages(signups, self._campaign)
            return self._requests(
                messages, F.lit(dispatch_id), F.monotonically_increasing_id()
            )

        self.outbox.store(dispatch_id, build_requests)
        self.outbox.deliver(dispatch_id, delivery)

    def store_fills(self, signups: DataFrame, dispatch_id: str) -> None:
        """Queue a backlog in the outbox for later delivery, one message per distinct submission."""

        def build_requests() -> DataFrame:
            return self._requests(
                build_signup_messages(signups, self._campaign).distinct()
            )

        self.outbox.store(dispatch_id, build_requests)

    def _requests(self, messages: DataFrame, *extra_key_cols: Column) -> DataFrame:
        request_key = F.concat_ws("-", "fill_id", *extra_key_cols)
        return with_message_payload(messages, self._campaign).withColumns(
            {"request_key": request_key, "route": F.col("message_key")}
        )
