"""Catch up a new entity table with one backfill followed by daily incremental runs."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from innflow.functions.times import start_of_day_utc
from innflow.operators.entities import Entity, SyncMode, SyncRun
from innflow.operators.extraction import filter_eligible_records, filter_by_time_window
from innflow.operators.preparation import prepare_entity
from innflow.plans.sync import EntitySync


class CatchUpJob:
    """A series of daily runs that can be interrupted at any point and resumed.

    The backfill is the run dated the first day after the backfilled years. Each run writes its
    own partition and is checkpointed only after the write. A restart skips completed runs and
    overwrites the interrupted run's partition, so no rows are lost or duplicated.
    """

    def __init__(self, sync: EntitySync, entity: Entity, years: range = SyncRun.years):
        self._sync = sync
        self._entity = entity
        self._years = years
        self._backfill_day = date(years.stop, 1, 1)
        table_name = f"{entity.table_name}_by_run"
        self.table = sync.warehouse.table(table_name, partition_by=["run_day"])
        self._finished = sync.warehouse.journal(table_name)

    def next_day(self) -> date:
        """Return the date of the first run that has not completed."""
        checkpoint = self._finished.last()
        return (
            date.fromisoformat(checkpoint["run_day"]) + timedelta(1)
            if checkpoint
            else self._backfill_day
        )

    def run_through(self, records: DataFrame, last_day: date) -> None:
        """Execute all pending runs up to and including ``last_day``."""
        while (day := self.next_day()) <= last_day:
            self.write_pulls(records, day)
            self._finished.append({"run_day": day.isoformat()})

    def write_pulls(
        self, records: DataFrame, day: date, bases: Sequence[str] = ()
    ) -> None:
        """Write a run's extracts, optionally limited to ``bases``, without checkpointing it."""
        mode = SyncMode.FULL if day == self._backfill_day else SyncMode.INCREMENTAL
        run = SyncRun(start_of_day_utc(day), mode, self._years)
        entity = self._entity
        eligible = filter_eligible_records(records, entity, self._sync.registry)
        extracted = filter_by_time_window(
            eligible, entity, bases or run.bases(entity), run.time_range
        )
        prepared = prepare_entity(
            extracted, entity.name, self._sync.transforms, run.as_of
        )
        self.table.write_partition(prepared, run_day=day)
