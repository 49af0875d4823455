"""Streaming data quality checks."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from innflow.functions.times import epoch_day
from innflow.operators import quality
from innflow.operators.rules import Suite
from innflow.sources.tables import Warehouse
from innflow.streaming.first_arrivals import FirstArrivalTable
from innflow.streaming.runtime import get_batch_table, start_foreach_batch, write_batch
from innflow.workspace import materialize


class QuarantineStream:
    """Routes each row to the ``clean`` or the ``quarantine`` table.

    Uniqueness checks are left to the daily job, since a later row can change their result.
    """

    def __init__(self, warehouse: Warehouse, suite: Suite):
        self._warehouse = warehouse
        self._suite = suite
        self.clean = get_batch_table(
            warehouse, "clean", suite.db_name, suite.table_name
        )
        self.quarantine = get_batch_table(
            warehouse, "quarantine", suite.db_name, suite.table_name
        )

    def start(self, df: DataFrame, every: timedelta | None = None) -> StreamingQuery:
        self._suite.require_columns(df)
        tagged_df = quality.tag_violations(df, self._suite.row_checks())
        checkpoint_name = f"split-{self._suite.db_name}-{self._suite.table_name}"
        return start_foreach_batch(
            tagged_df, self.load, self._warehouse, checkpoint_name, every
        )

    def load(self, batch_df: DataFrame, batch_id: int) -> None:
        tagged_df = materialize(batch_df)
        outputs = {
            self.clean: quality.clean_rows(tagged_df),
            self.quarantine: quality.filter_quarantined_rows(tagged_df),
        }
        write_batch(batch_df.sparkSession, batch_id, outputs)


class DailyCountStream:
    """Maintains a form's rule counts per submission day. Late rows update their original day."""

    _DAY = "fill_day"

    def __init__(self, warehouse: Warehouse, suite: Suite):
        self._warehouse = warehouse
        self._suite = suite
        self._name = f"counts-{suite.db_name}-{suite.table_name}"
        keys = [self._DAY, "column_name", "rule_name"]
        sum_daily_counts = partial(quality.sum_counts, period=self._DAY)
        self._counts = warehouse.keyed_table(
            "streamed", self._name, keys=keys, combine=sum_daily_counts
        )
        self._values = FirstArrivalTable(
            warehouse,
            f"{self._name}-values",
            [*keys, "checked_value"],
            F.col(self._DAY),
        )

    def start(
        self, forms_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        self._suite.require_columns(forms_df)
        return start_foreach_batch(
            forms_df, self.load, self._warehouse, self._name, every
        )

    def load(self, batch_df: DataFrame, batch_id: int) -> None:
        df = batch_df.withColumn(self._DAY, epoch_day(F.col("epoch_time")))
        new_values_df = None
        if uniqueness_checks := self._suite.uniqueness_checks():
            values_df = quality.explode_checked_values(
                df, uniqueness_checks, keep=[self._DAY]
            ).distinct()
            new_values_df = self._values.admit(values_df, batch_id)
        increments_df = quality.compute_additive_counts(
            df, self._suite, self._DAY, new_values_df
        )
        self._counts.merge(increments_df, batch_id)

    def report(self) -> DataFrame:
        return quality.with_diff(self._counts.read())
