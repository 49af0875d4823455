"""Log-structured tables: write cost scales with batch size, and compaction keeps reads fast."""

import uuid
from collections.abc import Callable, Collection, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from innflow.folders import HadoopDirectory, CheckpointLog
from innflow.sources.evolution import make_nullable, merge_schemas

# Minimum number of layers merged by a single compaction.
MAX_CONCURRENT_COMPACTIONS = 4

Rewrite = Callable[[DataFrame], DataFrame]


def clustered_by(*columns: str) -> Rewrite:
    """Return a rewrite that range-partitions and sorts for data skipping on the first column."""
    return lambda df: df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def select_layers_to_compact(layer_sizes: Mapping[str, int]) -> list[str]:
    """Return the layers starting from the oldest that is no larger than all newer ones combined."""
    names = list(layer_sizes)
    for start in range(len(names) - MAX_CONCURRENT_COMPACTIONS + 1):
        if layer_sizes[names[start]] <= sum(
            layer_sizes[name] for name in names[start + 1 :]
        ):
            return names[start:]
    return []


class LayeredTable:
    """A table that writes each batch as a new Parquet layer, committed by a journal entry.

    ``compact`` merges the newest layers into one when their total size reaches that of an older
    layer, so both the layer count and write amplification grow only logarithmically.
    Files are never deleted here; a cleanup job may delete any layer not listed in ``layers()``.
    """

    def __init__(self, spark: SparkSession, path: str, compact: Rewrite):
        self.spark = spark
        self._compact = compact
        self._folder = HadoopDirectory(spark, path)
        self.path = self._folder.path
        self._journal = CheckpointLog(spark, f"{self.path}/_layers")

    def state(self) -> dict[str, Any]:
        """Return the latest journal entry, with ``version`` (batch count) and ``add`` metadata."""
        return self._journal.last() or {"version": 0, "layers": {}}

    def layers(self) -> dict[str, int]:
        """Return the size in bytes of each active layer, oldest first."""
        return self.state()["layers"]

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if len(self._journal) == 0:
            if self._folder.entries():
                raise FileExistsError(
                    f"{self.path} holds files but is not a layered table"
                )
            self._journal.append(
                self.state() | {"schema": make_nullable(schema).jsonValue()}
            )

    def read(self, layers: Collection[str] | None = None) -> DataFrame:
        state = self.state()
        if "schema" not in state:
            raise FileNotFoundError(f"no table at {self.path}")
        schema = StructType.fromJson(state["schema"])
        return self._scan(state["layers"] if layers is None else layers, schema)

    def add(self, df: DataFrame, **metadata: Any) -> None:
        """Append ``df`` and record ``metadata`` in one atomic commit."""
        self.create(df.schema)
        state = self.state()
        schema = merge_schemas(StructType.fromJson(state["schema"]), df.schema)
        layers = state["layers"] | self._write(df)
        if layers_to_compact := select_layers_to_compact(layers):
            layers = {
                name: size
                for name, size in layers.items()
                if name not in layers_to_compact
            }
            layers |= self._write(self._compact(self._scan(layers_to_compact, schema)))
        updates = {
            "version": state["version"] + 1,
            "schema": schema.jsonValue(),
            "layers": layers,
        }
        self._journal.append(state | metadata | updates)

    def _scan(self, layers: Collection[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in layers)
        )

    def _write(self, df: DataFrame) -> dict[str, int]:
        name = f"layer-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{name}")
        return {name: self._folder.size(name)}
