"""Streaming ingestion of the hotel system's records."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from innflow.functions.times import utc_instant
from innflow.operators import responses
from innflow.operators.branches import BRANCH_COLUMN
from innflow.operators.entities import Entity
from innflow.operators.extraction import assign_branch
from innflow.operators.preparation import (
    Transforms,
    normalize_utc_columns,
    prepare_entity,
)
from innflow.operators.versions import current_versions, latest_per_key
from innflow.plans.sync import EntitySync
from innflow.sources.tables import Warehouse
from innflow.streaming.first_arrivals import FirstArrivalTable
from innflow.streaming.runtime import get_batch_table, start_foreach_batch, write_batch
from innflow.workspace import materialize


class EntityStream:
    """Applies the batch sync's transforms to one entity's records and appends them to ``table``.

    If ``dedup_window`` is set, duplicate versions arriving within that window are dropped. Spark
    keeps each version in its state store for that long. The watermark uses processing time, so no
    row is ever dropped as late.
    """

    def __init__(
        self, sync: EntitySync, entity: Entity, dedup_window: timedelta | None = None
    ):
        self._sync = sync
        self._entity = entity
        self._repeats_within = dedup_window
        self.table = get_batch_table(sync.warehouse, entity.table_name)

    def start(
        self, records_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        entity, sync = self._entity, self._sync
        df = assign_branch(records_df, entity, sync.registry)
        if self._repeats_within:
            dedup_keys = [
                BRANCH_COLUMN,
                entity.column("Id"),
                *map(entity.time_column, entity.bases),
            ]
            delay = f"{int(self._repeats_within.total_seconds())} seconds"
            watermarked_df = df.withColumn(
                "_seen", F.current_timestamp()
            ).withWatermark("_seen", delay)
            df = watermarked_df.dropDuplicatesWithinWatermark(dedup_keys).drop("_seen")
        prepared_df = prepare_entity(
            df, entity.name, sync.transforms, F.current_timestamp()
        )
        return start_foreach_batch(
            prepared_df, self.load, sync.warehouse, entity.table_name, every
        )

    def load(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write_partition(batch_df, batch_id=batch_id)


class ResponseStream:
    """Parses raw responses into per-entity ``tables``, tagging records with the response's branch.

    Failed or unparseable responses, and those for other entities, are quarantined in ``set_aside``.
    """

    def __init__(
        self, warehouse: Warehouse, entities: Iterable[Entity], transforms: Transforms
    ):
        self._warehouse = warehouse
        self._transforms = transforms
        self._entities = {entity.name: entity for entity in entities}
        self.tables = {
            name: get_batch_table(warehouse, "responses", entity.table_name)
            for name, entity in self._entities.items()
        }
        self.set_aside = get_batch_table(warehouse, "responses", "set_aside")

    def start(
        self, responses_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(
            responses_df, self.load, self._warehouse, "responses", every
        )

    def load(self, batch_df: DataFrame, batch_id: int) -> None:
        is_invalid = responses.is_failed_outcome() | ~F.col("entity").isin(
            list(self._entities)
        )
        parsed_df = responses.parse_responses(batch_df)
        parsed_df = materialize(
            parsed_df.withColumn("body", F.when(is_invalid, F.col("body")))
        )
        outputs = {self.set_aside: parsed_df.filter(is_invalid).drop("records")}
        now = datetime.now(UTC)
        for name, entity in self._entities.items():
            records_df = responses.explode_parsed_records(parsed_df, entity)
            with_branch_df = records_df.withColumn(BRANCH_COLUMN, F.col("branch_code"))
            outputs[self.tables[name]] = prepare_entity(
                with_branch_df, name, self._transforms, now
            )
        write_batch(batch_df.sparkSession, batch_id, outputs)


class VersionStream:
    """Appends deduplicated reservation versions. Rows without an update time go to ``undated``."""

    _KEYS = (BRANCH_COLUMN, "id", "updated_utc")

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        update_day = F.left("updated_utc", F.lit(10)).cast("date")
        self._seen = FirstArrivalTable(
            warehouse, "reservation_versions", self._KEYS, update_day
        )
        self.versions = self._seen.table
        self.undated = get_batch_table(warehouse, "undated_reservations")

    def start(
        self, reservations_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(
            reservations_df, self.load, self._warehouse, "reservation_versions", every
        )

    def load(self, batch_df: DataFrame, batch_id: int) -> None:
        df = batch_df.withColumn(BRANCH_COLUMN, F.col("branch_code"))
        has_update_time = utc_instant(F.col("updated_utc")).isNotNull()
        self.undated.write_partition(df.filter(~has_update_time), batch_id=batch_id)
        earliest_df = latest_per_key(
            df.filter(has_update_time), self._KEYS, [-F.unix_micros("landed_at")]
        )
        self._seen.admit(normalize_utc_columns(earliest_df), batch_id)


class CurrentGuestStream:
    """Upserts each guest's latest version into ``profiles``, regardless of arrival order."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        select_latest = partial(
            current_versions, keys=["id"], first_landed_at=F.min("first_landed_at")
        )
        self.profiles = warehouse.keyed_table(
            "streamed", "current_guests", keys=["id"], combine=select_latest
        )

    def start(
        self, guests_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(
            guests_df, self.load, self._warehouse, "current_guests", every
        )

    def load(self, batch_df: DataFrame, batch_id: int) -> None:
        self.profiles.merge(
            batch_df.withColumn("first_landed_at", F.col("landed_at")), batch_id
        )
