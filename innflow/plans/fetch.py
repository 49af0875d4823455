"""Sync from the source API: fetch, land and load each branch's services and records."""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from innflow.operators import responses
from innflow.operators.branches import BRANCH_COLUMN, BranchRegistry
from innflow.operators.entities import ENTITIES, SERVICES, SyncRun, get_entity
from innflow.operators.extraction import build_extraction_requests
from innflow.operators.preparation import Transforms
from innflow.plans.sync import EntitySync, LandedEntities
from innflow.sources.api import SourceTransport, scan_entities
from innflow.sources.retry import RetryPolicy
from innflow.sources.tables import Warehouse
from innflow.workspace import materialize_as_parquet


class FetchFailed(RuntimeError):
    """Raised when a request has no usable response, which would otherwise load as empty."""


class FetchResult(NamedTuple):
    """All raw entity responses from a sync, and the requests whose response was unreadable."""

    responses: DataFrame
    unanswered: DataFrame


@dataclass(frozen=True)
class SourceClient:
    """Client for the hotel system that lands its raw responses in the warehouse."""

    transport: SourceTransport
    warehouse: Warehouse
    retry: RetryPolicy = RetryPolicy()
    connections: int | None = None

    def fetch(self, requests: DataFrame, registry: BranchRegistry) -> DataFrame:
        """Send the extraction requests, write all responses to a new table and return them.

        Raises ``FetchFailed`` if any request exhausts its retries.
        """
        landing_table = self.warehouse.table(
            "fetched", uuid.uuid4().hex, large_rows=True
        )
        max_attempts = self.retry.attempts
        landing_table.replace(
            scan_entities(
                requests, registry, self.transport, self.retry, self.connections
            )
        )
        retries_exhausted = ~responses.is_successful() & (
            F.col("attempt") == max_attempts
        )
        if failed_count := landing_table.read().filter(retries_exhausted).count():
            raise FetchFailed(
                f"{failed_count} requests failed {max_attempts} times; see {landing_table.path}"
            )
        return landing_table.read()

    def registry(self, branches: DataFrame, run: SyncRun) -> BranchRegistry:
        """Build a branch registry with each branch's current services from the source."""
        null_services = F.lit(None).cast(ArrayType(SERVICES.schema))
        base_registry = BranchRegistry(branches.withColumn("services", null_services))
        raw_responses = self.fetch(
            build_extraction_requests(base_registry, [SERVICES], run), base_registry
        )
        if (
            unreadable_count := responses.parse_responses(raw_responses)
            .filter("outcome = 'unreadable'")
            .count()
        ):
            raise FetchFailed(f"{unreadable_count} lists of services cannot be read")
        services_by_branch = responses.parse_entity_records(
            raw_responses, SERVICES
        ).groupBy("branch_code")
        services = services_by_branch.agg(
            F.collect_set(F.struct(*SERVICES.schema.names))
        )
        services = materialize_as_parquet(
            services.toDF(BRANCH_COLUMN, "services"), "services"
        )
        return BranchRegistry(
            branches.drop("services").join(services, BRANCH_COLUMN, "left")
        )

    def sync(
        self,
        branches: DataFrame,
        run: SyncRun,
        transforms: Transforms,
        entity_names: Iterable[str] = ENTITIES,
        deduplicate: bool = False,
    ) -> FetchResult:
        """Run a sync end to end. If it raises, all entity tables are left unchanged."""
        entities = [get_entity(name) for name in entity_names]
        registry = self.registry(branches, run)
        raw_responses = self.fetch(
            build_extraction_requests(registry, entities, run), registry
        )
        job = EntitySync(self.warehouse, registry, transforms, deduplicate)
        return FetchResult(
            raw_responses,
            job.run(
                LandedEntities(raw_responses), run, [entity.name for entity in entities]
            ),
        )
