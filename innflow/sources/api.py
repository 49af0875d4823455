"""Hotel system API source. Requests run on executors through a caller-supplied transport."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import partial
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from innflow.operators.branches import BRANCH_COLUMN, CREDENTIAL_COLUMNS, BranchRegistry
from innflow.operators.responses import HTTP_OK
from innflow.schemas import API_RESPONSES, INT
from innflow.sources.retry import RetryPolicy
from innflow.tasks import Record, map_records, repartition_for_parallelism

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Credentials:
    """A branch's API credentials for the hotel system. All fields are excluded from ``repr``."""

    client_token: str | None = field(repr=False)
    client_name: str | None = field(repr=False)
    access_token: str | None = field(repr=False)

    def redact(self, text: str | None) -> str | None:
        """Redact the tokens in ``text``, since error pages may echo the request."""
        for token in (self.client_token, self.access_token):
            if text and token:
                text = text.replace(token, "[redacted]")
        return text


@dataclass(frozen=True)
class SourceRequest:
    """One planned extraction request. Filters that do not apply to the entity are None."""

    branch_code: str
    entity: str
    basis: str | None
    start_utc: str | None
    end_utc: str | None
    service_ids: list[str] | None
    states: list[str] | None
    cursor: str | None = None

    def filters(self) -> dict[str, Any]:
        """Return the filters as the JSON body fields that the hotel system expects."""
        filters = {
            "ServiceIds": self.service_ids,
            "States": self.states,
            "Cursor": self.cursor,
        }
        if self.basis:
            window = {"StartUtc": self.start_utc, "EndUtc": self.end_utc}
            basis = self.basis.capitalize()
            filters |= (
                {"TimeFilter": basis, **window}
                if self.states
                else {f"{basis}Utc": window}
            )
        return {name: value for name, value in filters.items() if value is not None}


class SourceResponse(NamedTuple):
    """An API response. If ``cursor`` is set, the body is one page and the cursor gets the next."""

    status: int | None
    body: str | None
    cursor: str | None = None


# Makes one API call and returns the ``SourceResponse`` fields. Exceptions are treated as timeouts.
SourceTransport = Callable[[SourceRequest, Credentials], tuple]


def _request_with_retries(
    transport: SourceTransport,
    retry: RetryPolicy,
    request: SourceRequest,
    credentials: Credentials,
) -> Iterator[tuple[int, SourceResponse]]:
    for attempt in retry:
        try:
            response = SourceResponse(*transport(request, credentials))
        except Exception as error:
            # The message may contain credentials, so log only the exception type.
            log.warning(
                "attempt %d of %s raised %s", attempt, request, type(error).__name__
            )
            response = SourceResponse(None, None)
        if response.status == HTTP_OK:
            yield attempt, response
            return
        yield attempt, SourceResponse(
            response.status, credentials.redact(response.body)
        )


def _fetch_responses(
    transport: SourceTransport, retry: RetryPolicy, rows: Iterator[Record]
) -> Iterator[Record]:
    for row in rows:
        request = SourceRequest(**row["request"])
        credentials = Credentials(**row["credentials"])
        for page in count(1):
            for attempt, response in _request_with_retries(
                transport, retry, request, credentials
            ):
                yield {
                    "request_id": row["request_id"],
                    "branch_code": request.branch_code,
                    "entity": request.entity,
                    "page": page,
                    "attempt": attempt,
                    "http_status": response.status,
                    "body": response.body,
                    "landed_at": datetime.now(UTC),
                }
            if response.cursor is None:
                break
            request = replace(request, cursor=response.cursor)


def scan_entities(
    requests: DataFrame,
    registry: BranchRegistry,
    transport: SourceTransport,
    retry: RetryPolicy = RetryPolicy(),
    connections: int | None = None,
) -> DataFrame:
    """Run the requests in ``connections`` parallel tasks and return one raw response per attempt.

    Requests are partitioned by ``request_id`` so that a large branch does not cause task skew, and
    large windows are paginated. Each ``page`` gets its own ``request_id``; ``planned_id`` is the
    original id in ``requests``. Every action on the result calls the API again, so write it once
    and read it back from storage.
    """
    request_struct = F.struct(
        F.col(BRANCH_COLUMN).alias("branch_code"),
        *("entity", "basis", "start_utc", "end_utc", "service_ids", "states"),
    )
    calls_df = (
        repartition_for_parallelism(requests, "request_id", tasks=connections)
        .join(registry.lookup(*CREDENTIAL_COLUMNS), BRANCH_COLUMN)
        .sortWithinPartitions(BRANCH_COLUMN, "entity", "start_utc")
        .select(
            "request_id",
            request_struct.alias("request"),
            F.struct(*CREDENTIAL_COLUMNS).alias("credentials"),
        )
    )
    schema = StructType([*API_RESPONSES, StructField("page", INT)])
    page_request_id = F.when(
        F.col("page") > 1, F.xxhash64("request_id", F.lit("page"), "page")
    )
    return (
        map_records(calls_df, partial(_fetch_responses, transport, retry), schema)
        .withColumn("planned_id", F.col("request_id"))
        .withColumn("request_id", F.coalesce(page_request_id, "request_id"))
        .withColumn("response_id", F.xxhash64("request_id", "attempt"))
    )
