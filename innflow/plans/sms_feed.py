"""SMS feed: bulk-subscribe opted-in phone numbers and track what has been sent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innflow.operators import subscriptions
from innflow.operators.forms import deduplicate_quiz_contacts, normalize_quiz_contacts
from innflow.operators.subscriptions import SubscriptionList
from innflow.schemas import BIGINT, BOOLEAN, INT, STRING, struct
from innflow.sources.layers import LayeredTable, clustered_by
from innflow.sources.outbox import Delivery, DeliveryInterrupted, Outbox
from innflow.sources.tables import Warehouse
from innflow.workspace import materialize

# Columns added to each profile when it is batched for sending.
_BATCH_COLUMN_TYPES = {
    "shard": INT,
    "batch_no": BIGINT,
    "position": BIGINT,
    "recorded": BOOLEAN,
}


class SmsFeed:
    """Sends profiles to a subscription list and records the sent (phone, time) pairs in a ledger.

    A pair is recorded only after the service confirms it, so an interrupted run loses no profiles.
    The ledger is append-only, and rerunning a dispatch does not add duplicate pairs.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        subscription_list: SubscriptionList,
        ledger_path: str | None = None,
        shards: int = 1,
    ):
        self.warehouse = warehouse
        self.name = f"sms-{subscription_list.list_id}"
        self.outbox = Outbox(warehouse, self.name)
        ledger_path = ledger_path or warehouse.path("ledgers", self.name)
        clustering = clustered_by("record_time", "x_value")
        self.ledger = LayeredTable(warehouse.spark, ledger_path, clustering)
        self.ledger.create(struct(x_value=STRING, record_time=BIGINT, dispatch=STRING))
        self._target = subscription_list
        self._shards = shards

    def send_new(
        self, quizzes: DataFrame, dispatch_id: str, delivery: Delivery
    ) -> DataFrame:
        """Send and return each phone's latest submission, if newer than its ledger entries."""
        if not self.outbox.holds(dispatch_id):
            audience = subscriptions.build_sms_audience(
                normalize_quiz_contacts(quizzes)
            )
            unsent = materialize(subscriptions.get_latest_per_phone(audience))
            if self.ledger.layers():
                unsent = materialize(
                    subscriptions.filter_newer_than_ledger(unsent, self.ledger.read())
                )
            if unsent.isEmpty():
                return unsent.withColumns(
                    {
                        c: F.lit(None).cast(_BATCH_COLUMN_TYPES[c])
                        for c in _BATCH_COLUMN_TYPES
                    }
                )
            self._store(
                dispatch_id, self._batched(unsent).withColumn("recorded", F.lit(True))
            )
        return self._deliver(dispatch_id, delivery)

    def send_all(
        self, quizzes: DataFrame, dispatch_id: str, delivery: Delivery
    ) -> DataFrame:
        """Send and return every distinct submission, including those already in the ledger."""
        if not self.outbox.holds(dispatch_id):
            batched = self._batched(
                subscriptions.build_sms_audience(deduplicate_quiz_contacts(quizzes))
            )
            self._store(
                dispatch_id,
                subscriptions.mark_ledger_entries(batched, self.ledger.read()),
            )
        return self._deliver(dispatch_id, delivery)

    def _batched(self, profiles: DataFrame) -> DataFrame:
        return subscriptions.assign_batches(
            profiles, self._target.batch_size, self._shards
        )

    def _store(self, dispatch_id: str, batched: DataFrame) -> None:
        route = F.lit(self._target.list_id)
        request_key = F.concat_ws("-", route, F.lit(dispatch_id), "shard", "batch_no")
        payloads = subscriptions.build_subscription_payloads(batched, self._target)
        requests = payloads.withColumns({"request_key": request_key, "route": route})
        self.outbox.store(dispatch_id, lambda: requests)

    def _deliver(self, dispatch_id: str, delivery: Delivery) -> DataFrame:
        try:
            self.outbox.deliver(dispatch_id, delivery)
        except DeliveryInterrupted:
            self._record(dispatch_id)
            raise
        return self._record(dispatch_id)

    def _record(self, dispatch_id: str) -> DataFrame:
        """Append the deliveries confirmed so far to the ledger, and return their profiles."""
        sent = self.outbox.confirmed(dispatch_id).select(
            "shard", "batch_no", F.inline("profiles")
        )
        entries = sent.filter("recorded").select(
            "x_value", F.col("epoch_time").alias("record_time")
        )
        existing_entries = self.ledger.read().filter(F.col("dispatch") == dispatch_id)
        new_entries = entries.join(existing_entries, entries.columns, "left_anti")
        self.ledger.add(new_entries.withColumn("dispatch", F.lit(dispatch_id)))
        return sent
