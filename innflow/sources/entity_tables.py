"""Entity tables written by a sync, with atomic multi-table commits."""

import uuid
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from innflow.operators.branches import BRANCH_COLUMN
from innflow.schemas import STRING
from innflow.sources.tables import Warehouse

_LOAD_COLUMN = "sync_load"
_JOURNAL_NAME = "entity_loads"


class StagedLoad(NamedTuple):
    """A load that has been written but not yet committed to its table."""

    table: "EntityTable"
    folder: str
    run_name: str
    replaced_branches: Collection[str]


class EntityTable:
    """A table for one entity, stored as one Parquet directory per load and partitioned by branch.

    The warehouse journal tracks the active partitions. Files are never deleted here; a cleanup
    job may delete any load that ``partitions()`` does not reference.
    """

    def __init__(self, warehouse: Warehouse, entity_name: str):
        self.name = entity_name.lower()
        self._warehouse = warehouse
        self._files = warehouse.table(
            self.name, partition_by=[_LOAD_COLUMN, BRANCH_COLUMN]
        )
        self.path = self._files.path

    def schema(self) -> StructType | None:
        return self._files.schema()

    def create(self, schema: StructType) -> None:
        self._files.create(StructType([*schema, StructField(_LOAD_COLUMN, STRING)]))

    def partitions(self) -> list[dict[str, str]]:
        """Return the active partitions: whole loads and the remaining branches of older loads."""
        runs = (self._warehouse.journal(_JOURNAL_NAME).last() or {}).get(self.name, {})
        return [partition for partitions in runs.values() for partition in partitions]

    def read(self) -> DataFrame:
        return self._files.read_partitions(self.partitions()).drop(_LOAD_COLUMN)

    def stage(
        self,
        df: DataFrame,
        run_name: str | None = None,
        replaced_branches: Collection[str] = (),
    ) -> StagedLoad:
        """Stage ``df`` for ``commit``, which replaces any earlier load with the same run name."""
        load_dir = f"load-{uuid.uuid4().hex}"
        self._files.write_partition(df, **{_LOAD_COLUMN: load_dir})
        return StagedLoad(self, load_dir, run_name or load_dir, replaced_branches)

    def append(self, df: DataFrame) -> None:
        commit(self._warehouse, [self.stage(df)])

    def replace_branches(self, df: DataFrame, branch_codes: Collection[str]) -> None:
        """Overwrite the given branches with ``df``. A branch with no rows in ``df`` is emptied."""
        commit(self._warehouse, [self.stage(df, replaced_branches=branch_codes)])

    def remainder(
        self, partition: dict[str, str], excluded_codes: Collection[str]
    ) -> list[dict[str, str]]:
        """Return the partition specs that cover ``partition`` minus the excluded branches."""
        if BRANCH_COLUMN in partition:
            return [] if partition[BRANCH_COLUMN] in excluded_codes else [partition]
        stored_codes = self._files.partition_values(**partition)
        remaining = [
            partition | {BRANCH_COLUMN: code}
            for code in stored_codes
            if code not in excluded_codes
        ]
        return [partition] if 0 < len(remaining) == len(stored_codes) else remaining


def commit(warehouse: Warehouse, loads: Iterable[StagedLoad]) -> None:
    """Atomically commit the staged loads to their tables with a single journal entry."""
    journal = warehouse.journal(_JOURNAL_NAME)
    manifest = journal.last() or {}
    for table, load_dir, run_name, replaced_branches in loads:
        runs = manifest.get(table.name, {})
        if excluded_codes := set(replaced_branches):
            for name, partitions in runs.items():
                runs[name] = [
                    remaining
                    for spec in partitions
                    for remaining in table.remainder(spec, excluded_codes)
                ]
        runs[run_name] = table.remainder({_LOAD_COLUMN: load_dir}, ())
        manifest[table.name] = {
            name: partitions for name, partitions in runs.items() if partitions
        }
    journal.append(manifest)
