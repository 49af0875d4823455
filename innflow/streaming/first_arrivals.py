"""Exact stream deduplication, no matter how late duplicates arrive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.operators.sizing import prefilter_by_keys, estimate_row_bytes
from innflow.sources.layers import LayeredTable, clustered_by
from innflow.sources.tables import Warehouse
from innflow.workspace import materialize

# A batch with more distinct days than this is treated as a backfill and checked against all days.
MAX_LISTED_DAYS = 400


class FirstArrivalTable:
    """Deduplicates a stream by storing the first row received for each key.

    A watermark would expire old keys, and without one the state store would grow unbounded on the
    executors. Instead, keys are stored in a few compacted Parquet layers, clustered by ``day``,
    which must be the same for all duplicates of a key. Each batch reads only the key columns for
    the days it contains.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, keys: Sequence[str], day: Column
    ):
        self._keys = list(keys)
        self._day = day
        path = warehouse.path("streamed", name)
        self.table = LayeredTable(warehouse.spark, path, clustered_by("day_no", *keys))

    def admit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the rows with previously unseen keys. ``df`` must be unique by key."""
        if batch_id > self.table.state().get("batch_id", -1):
            metadata_columns = {
                "day_no": F.unix_date(self._day),
                "batch_id": F.lit(batch_id).cast("bigint"),
            }
            df = df.withColumns(metadata_columns)
            self.table.add(
                self._unseen(df) if self.table.layers() else df, batch_id=batch_id
            )
        latest_layer = list(self.table.layers())[-1:]
        return self.table.read(latest_layer).filter(F.col("batch_id") == batch_id)

    def _unseen(self, df: DataFrame) -> DataFrame:
        df = materialize(df)
        existing_df = self.table.read()
        key_bytes = None
        day_sizes_df = df.groupBy("day_no").agg(F.sum(estimate_row_bytes(*self._keys)))
        bytes_by_day = dict(day_sizes_df.limit(MAX_LISTED_DAYS + 1).collect())
        if len(bytes_by_day) <= MAX_LISTED_DAYS:
            day_filter = F.col("day_no").isin(
                [day for day in bytes_by_day if day is not None]
            )
            existing_df = existing_df.filter(day_filter | F.isnull("day_no"))
            key_bytes = sum(bytes_by_day.values())
        seen_keys_df = prefilter_by_keys(
            existing_df.select(*self._keys), df, self._keys, key_bytes
        )
        return df.join(seen_keys_df, self._keys, "left_anti")
