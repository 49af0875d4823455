"""The registry of hotel branches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.operators.sizing import (
    broadcast_if_small,
    collect_config,
    estimate_row_bytes,
)

# The column that identifies a row's branch in every warehouse table.
BRANCH_COLUMN = "internal_property_code"

CREDENTIAL_COLUMNS = ("client_token", "client_name", "access_token")

BOOKABLE_SERVICE_TYPE = "Bookable"


def bookable_service_ids(services: Column) -> Column:
    """Return the sorted, distinct ids of a branch's active, bookable services."""
    bookable = F.filter(
        services,
        lambda service: service["is_active"]
        & (service["data"]["discriminator"] == BOOKABLE_SERVICE_TYPE),
    )
    ids = F.sort_array(F.array_distinct(F.array_compact(bookable["id"])))
    return F.coalesce(ids, F.array())


class BranchRegistry:
    """Provides branch lookup tables for joins. One small query estimates the size of them all."""

    def __init__(self, branches: DataFrame):
        self.branches = branches.withColumn(
            "service_ids", bookable_service_ids(F.col("services"))
        )
        sorted_branches = self.branches.orderBy(
            F.asc_nulls_last("subscription"), BRANCH_COLUMN
        )
        # A lookup has at most one row per branch and service, each no larger than the branch row.
        max_bytes = estimate_row_bytes("*") * (F.size("service_ids") + 1)
        bytes_by_branch = dict(
            collect_config(sorted_branches.select(BRANCH_COLUMN, max_bytes), "branches")
        )
        self.codes: list[str] = list(bytes_by_branch)
        self._bytes = sum(bytes_by_branch.values())

    @property
    def primary_branch(self) -> str | None:
        """The code of the branch with the lowest ``subscription``, which owns shared entities."""
        return self.codes[0] if self.codes else None

    def lookup(self, *columns: str) -> DataFrame:
        """Return each branch's code and the given columns, broadcast if small enough."""
        return broadcast_if_small(
            self.branches.select(BRANCH_COLUMN, *columns), self._bytes
        )

    def services(self) -> DataFrame:
        """Return one row per branch and bookable service, broadcast if small enough."""
        branch_services = self.branches.select(
            BRANCH_COLUMN, F.explode("service_ids").alias("service_id")
        )
        return broadcast_if_small(branch_services, self._bytes)
