"""Entity sync: load the hotel system's landed records into one table per entity."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import partial
from operator import call
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from innflow.functions.times import format_utc_timestamp
from innflow.operators import responses
from innflow.operators.branches import BRANCH_COLUMN, BranchRegistry
from innflow.operators.entities import ENTITIES, Entity, SyncRun, get_entity
from innflow.operators.extraction import (
    assign_branch,
    deduplicate_records,
    extract_records,
    may_match_run,
)
from innflow.operators.inference import (
    LINEAGE_COLUMN,
    infer_record_schemas,
    parse_typed_records,
    with_undeclared_fields,
)
from innflow.operators.preparation import (
    Transforms,
    normalize_utc_columns,
    with_insert_timestamp,
    transform_entity,
)
from innflow.operators.skew import repartition_for_write
from innflow.operators.versions import filter_unseen_ids
from innflow.session import run_concurrently
from innflow.sources.entity_tables import EntityTable, StagedLoad, commit
from innflow.sources.tables import InputTables, Table, Warehouse
from innflow.workspace import materialize, new_scratch_path

# Entities that land as separate input tables rather than inside raw responses.
ENTITY_TABLES = {"Customers": "guests", "Reservations": "reservations"}


@dataclass(frozen=True)
class LandedEntities:
    """Sync inputs: raw API responses, plus tables for the entities that land already parsed."""

    responses: DataFrame
    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(cls, inputs: InputTables) -> Self:
        tables = {entity: inputs[table] for entity, table in ENTITY_TABLES.items()}
        return cls(inputs["api_responses"], tables)

    def records(self, entity: Entity) -> DataFrame:
        if entity.name in self.tables:
            return self.tables[entity.name]
        return responses.parse_entity_records(self.responses, entity)


def stage_responses(
    raw_responses: DataFrame, entities: Sequence[Entity], run: SyncRun
) -> DataFrame:
    """Parse raw responses once into a staging table, with a row per ``record`` that may match the run.

    Every response keeps one row with its outcome, flagged ``is_first``, even if no records match.
    """
    candidate_records = F.filter(
        "records", lambda record: may_match_run(record, F.col("entity"), entities, run)
    )
    rows = (
        responses.parse_responses(raw_responses)
        .select("*", F.posexplode_outer(candidate_records).alias("index", "record"))
        .withColumn("is_first", F.coalesce("index", F.lit(0)) == 0)
        .drop("body", "records", "index")
    )
    staging_table = Table(
        raw_responses.sparkSession,
        new_scratch_path(raw_responses.sparkSession, "records"),
        ["entity"],
    )
    staging_table.replace(rows)
    return staging_table.read()


@dataclass(frozen=True)
class EntitySync:
    """Loads landed records into a warehouse's entity tables.

    A rebuild truncates any branch that receives no rows. An incremental load appends rather than
    upserts: a record returned by both extracts is stored twice unless ``drop_repeats`` is set.
    Repeating a run replaces that run's rows with the data that has landed by then.
    """

    warehouse: Warehouse
    registry: BranchRegistry
    transforms: Transforms = field(default_factory=dict)
    drop_repeats: bool = False

    def run(
        self,
        source: LandedEntities,
        run: SyncRun,
        entity_names: Iterable[str] = ENTITIES,
    ) -> DataFrame:
        """Load the entities, including undeclared fields. Writes and returns the failed requests.

        All entity tables are committed atomically at the end.
        """
        entities = [get_entity(name) for name in entity_names]
        table_entities = [entity for entity in entities if entity.name in source.tables]
        response_entities = [
            entity for entity in entities if entity.name not in source.tables
        ]
        failures_table = self.warehouse.table("unanswered_requests")
        steps = [
            partial(
                self._stage_responses,
                source.responses,
                response_entities,
                run,
                failures_table,
            ),
            *(
                partial(self._stage, source.tables[entity.name], entity, run)
                for entity in table_entities
            ),
        ]
        response_loads, *table_loads = run_concurrently(
            self.warehouse.spark, call, steps
        )
        commit(self.warehouse, response_loads + table_loads)
        return failures_table.read()

    def load(self, records: DataFrame, entity: Entity, run: SyncRun) -> EntityTable:
        """Load one entity's typed records, filtered to the scope of ``run``."""
        staged_load = self._stage(records, entity, run)
        commit(self.warehouse, [staged_load])
        return staged_load.table

    def append_all(
        self, records: DataFrame, entity_name: str, as_of: datetime
    ) -> EntityTable:
        """Prepare and append records without filtering by time, e.g. for a one-off import."""
        entity = get_entity(entity_name)
        table = EntityTable(self.warehouse, entity_name)
        table.append(
            self._prepared(assign_branch(records, entity, self.registry), entity, as_of)
        )
        return table

    def _stage_responses(
        self,
        raw_responses: DataFrame,
        entities: Sequence[Entity],
        run: SyncRun,
        failures_table: Table,
    ) -> list[StagedLoad]:
        """Stage one load per entity and write the failed requests, reading the responses once."""
        staged = stage_responses(raw_responses, entities, run)

        def stage_entity(entity: Entity) -> StagedLoad:
            records = staged.filter(
                F.col("record").isNotNull() & (F.col("entity") == entity.name)
            )
            inferred_schema = infer_record_schemas(records).get(
                entity.name, StructType()
            )
            return self._stage(
                responses.parse_declared_fields(records, entity, "record"),
                entity,
                run,
                inferred_schema,
            )

        outcomes = responses.resolve_request_outcomes(staged.filter("is_first"))
        write_failures = partial(
            failures_table.replace, outcomes.filter(responses.is_failed_outcome())
        )
        steps = [
            *(partial(stage_entity, entity) for entity in entities),
            write_failures,
        ]
        *loads, _ = run_concurrently(self.warehouse.spark, call, steps)
        return loads

    def _stage(
        self,
        records: DataFrame,
        entity: Entity,
        run: SyncRun,
        inferred_schema: StructType | None = None,
    ) -> StagedLoad:
        extracted = extract_records(records, entity, self.registry, run)
        if self.drop_repeats:
            extracted = deduplicate_records(extracted, entity)
        return EntityTable(self.warehouse, entity.name).stage(
            self._prepared(extracted, entity, run.as_of, inferred_schema),
            f"{run.mode} {format_utc_timestamp(run.time_range.start)} {format_utc_timestamp(run.time_range.end)}",
            self.registry.codes if run.rebuilds(entity) else (),
        )

    def _prepared(
        self,
        records: DataFrame,
        entity: Entity,
        as_of: datetime,
        inferred_schema: StructType | None = None,
    ) -> DataFrame:
        """Prepare records for writing. Shared entities go to a single branch and need no shuffle."""
        rows = with_insert_timestamp(
            transform_entity(records, entity.name, self.transforms), as_of
        )
        if inferred_schema is not None:
            table_schema = EntityTable(self.warehouse, entity.name).schema()
            rows = with_undeclared_fields(
                rows, entity, inferred_schema, table_schema
            ).drop("record")
        rows = normalize_utc_columns(rows)
        return rows if entity.shared else repartition_for_write(rows, BRANCH_COLUMN)


def overwrite_branch(table: EntityTable, rows: DataFrame, branch_code: str) -> None:
    """Overwrite one branch with ``rows``. An empty DataFrame truncates the branch."""
    table.replace_branches(
        rows.withColumn(BRANCH_COLUMN, F.lit(branch_code)), [branch_code]
    )


def append_unseen(
    table: EntityTable,
    batch: DataFrame,
    entity: Entity,
    as_of: datetime,
    lookback: timedelta = timedelta(days=1),
) -> DataFrame:
    """Append and return the rows whose ID was not loaded for their branch within ``lookback``."""
    table.create(batch.schema)
    keys = [BRANCH_COLUMN, entity.column("Id")]
    new_rows = materialize(
        filter_unseen_ids(
            batch, table.read(), keys, "insert_timestamp", as_of - lookback
        )
    )
    table.append(repartition_for_write(new_rows, BRANCH_COLUMN))
    return new_rows


def append_with_inferred_schema(
    raw_responses: DataFrame, warehouse: Warehouse, as_of: datetime
) -> dict[str, Table]:
    """Append each entity's records to a table whose schema is inferred from the JSON.

    Table names are lowercase, and schemas evolve as later batches add fields. Lineage is stored
    in the ``_source`` struct, whose name never collides with a record field.
    """
    table_name = F.lower("entity")
    schemas = infer_record_schemas(
        responses.raw_records(raw_responses).withColumn("entity", table_name)
    )
    tables = {name: warehouse.table("inferred", name) for name in sorted(schemas)}

    def load_table(name: str) -> None:
        records = responses.raw_records(raw_responses.filter(table_name == name))
        typed = with_insert_timestamp(
            parse_typed_records(records, schemas[name], tables[name].schema()), as_of
        )
        branch = F.col("branch_code").alias(BRANCH_COLUMN)
        lineage = F.struct(
            "entity", branch, "response_id", "position", "insert_timestamp"
        )
        rows = typed.select("record", lineage.alias(LINEAGE_COLUMN)).select(
            "record.*", LINEAGE_COLUMN
        )
        tables[name].append(normalize_utc_columns(rows))

    run_concurrently(warehouse.spark, load_table, tables)
    return tables
