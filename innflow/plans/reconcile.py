"""Reconciliation job: report which ingest sources have loaded their files and which need a reload."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innflow.operators import routing
from innflow.operators.reconciliation import Tolerance, reconcile, reload_actions
from innflow.operators.routing import LandingLayout
from innflow.sources.files import Landing
from innflow.sources.tables import Warehouse
from innflow.workspace import materialize


class ReconciliationJob:
    """Compares the files in a landing area with the warehouse's row counts.

    Reads each file once and does not modify loaded tables. To reload, call ``IngestJob.reload``
    explicitly. ``only_tables`` limits the comparison to the sources of those tables.
    """

    def __init__(
        self,
        sources: DataFrame,
        table_stats: DataFrame,
        landing: Landing,
        layout: LandingLayout,
        tolerance: Tolerance = Tolerance(),
        only_tables: Collection[str] | None = None,
    ):
        if only_tables is not None:
            sources = sources.filter(F.col("table_name").isin(list(only_tables)))
        routed_files = materialize(routing.route_files(landing.inventory(), layout))
        production_files = routing.filter_production_files(routed_files)
        self.skipped_files = routing.skipped_files(routed_files)
        self.sources = reconcile(
            sources, table_stats, production_files, layout, tolerance
        )

    def store_report(self, warehouse: Warehouse) -> DataFrame:
        """Overwrite the ``load_reconciliation`` and ``skipped_files`` tables, and return the former."""
        warehouse.table("skipped_files").replace(self.skipped_files)
        report = warehouse.table("load_reconciliation")
        report.replace(self.sources)
        return report.read()

    def store_actions(self, warehouse: Warehouse) -> DataFrame:
        """Overwrite the ``reload_actions`` table and return it."""
        actions = warehouse.table("reload_actions")
        actions.replace(reload_actions(self.sources))
        return actions.read()
