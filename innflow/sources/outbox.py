"""At-least-once request delivery from executors, with few duplicates after a restart."""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cache, partial
from itertools import batched

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innflow.folders import HadoopDirectory
from innflow.schemas import INT, STRING, struct
from innflow.sources.files import resolve_filesystem
from innflow.sources.retry import RetryPolicy
from innflow.sources.tables import Table, Warehouse
from innflow.sources.transport import RequestRejectedError, Request, Send, Transport
from innflow.tasks import Record, map_records, repartition_for_parallelism
from innflow.workspace import new_scratch_path

CONFIRMED = "confirmed"
REJECTED = "rejected"
FAILED = "failed"

_RECEIPT_FIELDS = {
    "request_key": STRING,
    "status": STRING,
    "attempts": INT,
    "error": STRING,
}
_RECEIPT_PARTITIONS = {"dispatch": STRING, "delivery_run": INT, "wave": INT}


class DeliveryInterrupted(RuntimeError):
    """Raised when the service stops responding. Redeliver the dispatch to send pending requests."""


@dataclass(frozen=True)
class Delivery:
    """Delivery settings: transport, parallelism, retries and batch sizes.

    Each connection logs its receipts after every ``chunk_size`` requests, so a killed job or task
    resends at most that many per connection. Receipts are committed to the receipts table after
    each wave (a batch of about ``wave_size`` requests at most). ``max_waves`` stops a delivery
    early, for services with a per-run quota.
    """

    transport: Transport
    connections: int | None = None
    retry: RetryPolicy = RetryPolicy()
    wave_size: int = 1_000_000
    max_waves: int | None = None
    chunk_size: int = 200


def _send_with_retries(
    get_sender: Callable[[], Send], request: Request, retry: RetryPolicy
) -> Record:
    for attempt in retry:
        try:
            get_sender()(request)
            status, error = CONFIRMED, None
        except Exception as exc:
            # The message may contain credentials, so record only the exception type.
            status = REJECTED if isinstance(exc, RequestRejectedError) else FAILED
            error = type(exc).__name__
        if status != FAILED:
            break
    return {
        "request_key": request.key,
        "status": status,
        "attempts": attempt,
        "error": error,
    }


def _send_requests(
    delivery: Delivery, token: str | None, rows: Iterator[Record]
) -> Iterator[Record]:
    """Send each request and yield its receipt.

    Stops without raising when the service is down, so the task's receipts are still committed.
    """
    with ExitStack() as stack:
        # Connect lazily so that a connection error counts as a failed attempt of the first request.
        get_sender = cache(
            lambda: stack.enter_context(delivery.transport.connect(token))
        )
        for row in rows:
            receipt = _send_with_retries(get_sender, Request(**row), delivery.retry)
            yield receipt
            if receipt["status"] == FAILED:
                return


def _send_and_log(
    delivery: Delivery, token: str | None, log_uri: str, rows: Iterable[Record]
) -> Iterator[Record]:
    """Send the requests not logged by earlier task attempts, logging their receipts in chunks."""
    filesystem, root = resolve_filesystem(log_uri)
    log_dir = f"{root}/{TaskContext.get().partitionId()}"
    filesystem.create_dir(log_dir)
    logged_receipts = {}
    for file in filesystem.get_file_info(fs.FileSelector(log_dir)):
        if not file.base_name.startswith("_"):
            with filesystem.open_input_stream(file.path) as stream:
                file_receipts = map(json.loads, stream.read().splitlines())
            logged_receipts |= {
                receipt["request_key"]: receipt for receipt in file_receipts
            }
    yield from logged_receipts.values()

    receipts = _send_requests(
        delivery, token, (row for row in rows if row["key"] not in logged_receipts)
    )
    for chunk in batched(receipts, delivery.chunk_size):
        json_lines = "".join(
            f"{json.dumps(receipt)}\n"
            for receipt in chunk
            if receipt["status"] != FAILED
        )
        file_name = f"{uuid.uuid4().hex}.json"
        with filesystem.open_output_stream(f"{log_dir}/_{file_name}") as temp_file:
            temp_file.write(json_lines.encode())
        filesystem.move(f"{log_dir}/_{file_name}", f"{log_dir}/{file_name}")
        yield from chunk


class Outbox:
    """Stores a feed's outgoing requests and their receipts, partitioned by dispatch name.

    Requests need ``request_key``, ``route`` and ``payload`` columns; any others are stored for
    auditing. Delivery is at least once: requests that a failed task sent but had not yet logged
    are resent with the same keys.
    """

    def __init__(self, warehouse: Warehouse, feed: str):
        self.requests = warehouse.table("outbox", feed, partition_by=["dispatch"])
        self.receipts = warehouse.table(
            "receipts", feed, partition_by=list(_RECEIPT_PARTITIONS)
        )
        self._spark = warehouse.spark
        self._log_path = partial(warehouse.path, "receipt_logs", feed)

    def holds(self, dispatch: str) -> bool:
        return self.requests.has_partition(dispatch=dispatch)

    def store(self, dispatch: str, build_requests: Callable[[], DataFrame]) -> None:
        """Store the result of ``build_requests``, unless the dispatch is already stored."""
        self.receipts.create(struct(**_RECEIPT_FIELDS, **_RECEIPT_PARTITIONS))
        if not self.holds(dispatch):
            self.requests.write_partition(build_requests(), dispatch=dispatch)

    def pending(self, dispatch: str) -> DataFrame:
        """Return the requests that the service has neither confirmed nor rejected."""
        completed_df = self.receipts.read_partition(dispatch=dispatch).filter(
            F.col("status") != FAILED
        )
        requests = self.requests.read_partition(dispatch=dispatch)
        return requests.join(completed_df, "request_key", "left_anti")

    def confirmed(self, dispatch: str) -> DataFrame:
        """Return the confirmed requests, each with the ``delivery_run`` of its receipt."""
        receipts = self.receipts.read_partition(dispatch=dispatch)
        return self.requests.read_partition(dispatch=dispatch).join(
            receipts.filter(F.col("status") == CONFIRMED).select(
                "request_key", "delivery_run"
            ),
            "request_key",
        )

    def deliver(
        self,
        dispatch: str,
        delivery: Delivery,
        add_credential: Callable[[DataFrame], DataFrame] | None = None,
    ) -> bool:
        """Send the dispatch's pending requests. Return False if ``max_waves`` left some unsent.

        Nothing is sent if authentication fails. ``add_credential`` adds a ``credential`` column at
        send time, so credentials are never persisted.
        """
        self._recover(dispatch)
        token = delivery.transport.authenticate()
        run_number = 1 + max(
            map(int, self.receipts.partition_values(dispatch=dispatch)), default=0
        )
        for wave_number, wave_df in enumerate(
            self._waves(self.pending(dispatch), delivery.wave_size)
        ):
            if wave_number == delivery.max_waves:
                return False
            requests = repartition_for_parallelism(
                wave_df, "request_key", tasks=delivery.connections
            )
            columns = [F.col("request_key").alias("key"), "route", "payload"]
            if add_credential:
                requests = add_credential(requests)
                columns = [*columns, "credential"]
            log_dir = HadoopDirectory(
                self._spark, self._log_path(dispatch, f"{run_number}-{wave_number}")
            )
            send_fn = partial(_send_and_log, delivery, token, log_dir.uri)
            receipts = map_records(
                requests.select(*columns), send_fn, struct(**_RECEIPT_FIELDS)
            )
            partition = {
                "dispatch": dispatch,
                "delivery_run": run_number,
                "wave": wave_number,
            }
            self.receipts.write_partition(receipts, **partition)
            failures = self.receipts.read_partition(**partition).filter(
                F.col("status") == FAILED
            )
            if error := failures.agg(F.min("error")).first()[0]:
                raise DeliveryInterrupted(
                    f"dispatch {dispatch} stopped on repeated {error}"
                )
        return True

    def _recover(self, dispatch: str) -> None:
        """Commit the logged receipts of any wave that was killed before committing them."""
        log_root = HadoopDirectory(self._spark, self._log_path(dispatch))
        for name in log_root.entries():
            run_number, wave_number = map(int, name.split("-"))
            partition = {
                "dispatch": dispatch,
                "delivery_run": run_number,
                "wave": wave_number,
            }
            if not self.receipts.has_partition(**partition):
                reader = self._spark.read.option("recursiveFileLookup", "true")
                logged_receipts = reader.json(
                    f"{log_root.path}/{name}", struct(**_RECEIPT_FIELDS)
                )
                self.receipts.write_partition(
                    logged_receipts.dropDuplicates(["request_key"]), **partition
                )

    @staticmethod
    def _waves(pending_df: DataFrame, wave_size: int) -> Iterator[DataFrame]:
        """Split the requests into even waves, staged as separate partitions to avoid rescans."""
        num_waves = math.ceil(pending_df.count() / wave_size)
        if num_waves == 1:
            yield pending_df
        elif num_waves > 1:
            spark = pending_df.sparkSession
            staging_table = Table(
                spark, new_scratch_path(spark, "waves"), partition_by=["wave"]
            )
            num_tasks = num_waves * math.ceil(
                spark.sparkContext.defaultParallelism / num_waves
            )
            partitioned_df = pending_df.repartitionByRange(num_tasks, "request_key")
            staging_table.replace(
                partitioned_df.withColumn("wave", F.spark_partition_id() % num_waves)
            )
            for wave_number in sorted(map(int, staging_table.partition_values())):
                yield staging_table.read_partition(wave=wave_number)
