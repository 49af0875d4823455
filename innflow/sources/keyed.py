"""Merge-on-read upserts for Parquet, which does not support in-place updates."""

from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innflow.operators.sizing import is_broadcastable
from innflow.operators.versions import latest_per_key
from innflow.sources.layers import LayeredTable, Rewrite

_MERGE_COLUMN = "_merge"


class KeyedTable:
    """A table with one row per non-null key, updated by upserting batches.

    ``combine`` must reduce any set of rows, including its own output, to one row per key. If it
    is omitted, each batch must have unique keys, and its rows replace the stored ones.

    A merge writes only its batch, as a new layer, so a failed merge leaves the table unchanged.
    Rows with the same key are combined during compaction and on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        combine: Rewrite | None = None,
    ):
        self.keys = list(keys)
        self._replaces = combine is None
        self._combine = combine or partial(
            latest_per_key, keys=self.keys, order=[_MERGE_COLUMN]
        )
        self.storage = LayeredTable(spark, path, self._combine)

    def version(self) -> int:
        """Return the number of committed merges."""
        return self.storage.state()["version"]

    def merge(
        self, batch_df: DataFrame, batch_id: int | None = None, **metadata: Any
    ) -> None:
        """Upsert the batch and record ``metadata`` in the same commit.

        A ``batch_id`` at or below the last merged one is treated as a replay and skipped.
        """
        if batch_id is not None:
            if batch_id <= self.storage.state().get("batch_id", -1):
                return
            metadata["batch_id"] = batch_id
        if self._replaces:
            layer_df = batch_df.withColumn(_MERGE_COLUMN, F.lit(self.version()))
        else:
            layer_df = self._combine(batch_df)
        self.storage.add(layer_df, **metadata)

    def read(self) -> DataFrame:
        """Read the merged table. If the delta layers are small, only changed keys are shuffled."""
        layers = self.storage.layers()
        if len(layers) <= 1:
            return self.storage.read(layers).drop(_MERGE_COLUMN)
        base_layer, *delta_layers = layers
        base_df = self.storage.read([base_layer])
        delta_df = self.storage.read(delta_layers)
        delta_keys = delta_df.select(*self.keys)
        if 4 * sum(map(layers.get, delta_layers)) > layers[
            base_layer
        ] or not is_broadcastable(delta_keys):
            return self._combine(self.storage.read(layers)).drop(_MERGE_COLUMN)
        matched_df, unmatched_df = (
            base_df.join(F.broadcast(delta_keys), self.keys, how)
            for how in ("semi", "anti")
        )
        return (
            self._combine(delta_df.unionByName(matched_df))
            .unionByName(unmatched_df)
            .drop(_MERGE_COLUMN)
        )
