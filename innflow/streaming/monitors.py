"""Running totals for monitoring whether the feeds and ingestion are keeping up."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from innflow.functions.times import to_utc_date
from innflow.operators.forms import window_totals, assign_signup_windows
from innflow.operators.reconciliation import join_table_stats, compute_line_totals
from innflow.operators.routing import LandingLayout, resolve_production_files
from innflow.plans.email_feed import POLL_INTERVAL
from innflow.sources.files import LandedTable
from innflow.sources.tables import Warehouse
from innflow.streaming.first_arrivals import FirstArrivalTable
from innflow.streaming.runtime import start_foreach_batch


class IntakeStream:
    """Counts sign-ups per submission-time window in ``windows``, deduplicated by ``fill_id``."""

    def __init__(
        self, warehouse: Warehouse, window_duration: timedelta = POLL_INTERVAL
    ):
        self._warehouse = warehouse
        self._span = window_duration
        day = to_utc_date(F.col("window_start"))
        self._fills = FirstArrivalTable(warehouse, "intake_fills", ["fill_id"], day)
        self.windows = warehouse.keyed_table(
            "streamed", "intake_windows", keys=["window_start"], combine=window_totals
        )

    def start(
        self, signups_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        windowed_df = assign_signup_windows(signups_df, self._span)
        return start_foreach_batch(
            windowed_df, self.load, self._warehouse, "intake_windows", every
        )

    def load(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.merge(self._fills.admit(batch_df.distinct(), batch_id), batch_id)


class FileTotalStream:
    """Maintains file and line totals for each warehouse table, with one state row per table."""

    def __init__(self, warehouse: Warehouse, layout: LandingLayout):
        self._warehouse = warehouse
        self._layout = layout
        self._totals = warehouse.keyed_table(
            "streamed", "file_totals", keys=["table_name"]
        )

    def start(
        self, files_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        totals_df = compute_line_totals(
            resolve_production_files(LandedTable(files_df).inventory(), self._layout)
        )
        return start_foreach_batch(
            totals_df, self.load, self._warehouse, "file_totals", every, "update"
        )

    def load(self, updated_totals_df: DataFrame, batch_id: int) -> None:
        """Upsert the updated totals. Replayed batches must also run, to rebuild the state store."""
        self._totals.merge(updated_totals_df)

    def report(self, table_stats_df: DataFrame) -> DataFrame:
        """Return the totals with each table's ``row_count`` and its ``fraction`` of data lines."""
        joined_df = join_table_stats(self._totals.read(), table_stats_df)
        return joined_df.withColumn("fraction", F.try_divide("row_count", "data_lines"))
