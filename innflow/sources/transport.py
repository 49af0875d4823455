"""The transport interface for outbound services, with file and fault-injecting implementations."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from itertools import count
from typing import Protocol

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from innflow.folders import HadoopDirectory
from innflow.schemas import STRING, struct
from innflow.sources.files import resolve_filesystem


class AuthenticationError(RuntimeError):
    """The service rejected the transport's credentials."""


class RequestRejectedError(RuntimeError):
    """The service permanently rejected a request, so it should not be retried."""


@dataclass(frozen=True)
class Request:
    """An outbound request. ``key`` is an idempotency key that stays the same across retries."""

    key: str
    route: str
    payload: str
    credential: str | None = field(default=None, repr=False)


# Returns once the service has received the request. Any exception other than
# ``RequestRejectedError`` is treated as retryable.
Send = Callable[[Request], None]


class Transport(Protocol):
    """A client for an outbound service. It is pickled and sent to the executors."""

    def authenticate(self) -> str | None:
        """Return an auth token, or raise. Called once per delivery, before anything is sent."""

    def connect(self, token: str | None) -> AbstractContextManager[Send]:
        """Open a connection for a single task."""


class FileTransport:
    """Writes requests as JSON Lines to a shared directory. Feeds treat them as delivered."""

    def __init__(self, spark: SparkSession, folder: str):
        output_dir = HadoopDirectory(spark, folder)
        output_dir.create()
        self.uri = output_dir.uri

    def authenticate(self) -> str | None:
        return None

    @contextmanager
    def connect(self, token: str | None) -> Iterator[Send]:
        filesystem, folder = resolve_filesystem(self.uri)
        with filesystem.open_output_stream(
            f"{folder}/{uuid.uuid4().hex}.jsonl"
        ) as file:

            def send(request: Request) -> None:
                record = {"request_key": request.key, "route": request.route}
                file.write(
                    json.dumps(record | {"payload": request.payload}).encode() + b"\n"
                )

            yield send

    def received(self, spark: SparkSession) -> DataFrame:
        """Read all requests written so far, including duplicates. Credentials are never written."""
        schema = struct(request_key=STRING, route=STRING, payload=STRING)
        return spark.read.json(self.uri, schema, mode="DROPMALFORMED")


class Killed(BaseException):
    """Simulates a killed task: no request is retried, and nothing more is recorded."""


@dataclass(frozen=True)
class FaultInjectingTransport:
    """Kills the job once a connection has sent ``limit`` requests, to test restart recovery."""

    transport: Transport
    limit: int

    def authenticate(self) -> str | None:
        return self.transport.authenticate()

    @contextmanager
    def connect(self, token: str | None) -> Iterator[Send]:
        request_counter = count(self.limit if TaskContext.get().attemptNumber() else 0)
        with self.transport.connect(token) as send:

            def send_or_fail(request: Request) -> None:
                if next(request_counter) == self.limit:
                    raise Killed
                send(request)

            yield send_or_fail
