"""Entity sync queries: extraction plans, loads, table maintenance, raw responses and audits."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innflow import schemas
from innflow.functions.columns import named, record
from innflow.functions.times import start_of_day_utc
from innflow.operators import audits, responses
from innflow.operators.branches import BRANCH_COLUMN, BranchRegistry
from innflow.operators.entities import (
    ACCOUNTING_ITEMS,
    BILLS,
    COMPANIES,
    ENTITIES,
    RATES,
    RESERVATIONS,
    Entity,
    SyncRun,
)
from innflow.operators.extraction import build_extraction_requests
from innflow.operators.inference import (
    LINEAGE_COLUMN,
    get_field_as_string,
    infer_record_schemas,
    parse_typed_records,
)
from innflow.operators.preparation import (
    build_default_transforms,
    with_insert_timestamp,
)
from innflow.operators.shaping import union_all
from innflow.operators.skew import repartition_for_write
from innflow.operators.versions import current_versions
from innflow.plans import sync
from innflow.plans.catch_up import CatchUpJob
from innflow.plans.sync import ENTITY_TABLES, EntitySync, LandedEntities
from innflow.queries.settings import (
    FULL_SYNC,
    INCREMENTAL_SYNC,
    NEW_YEAR,
    NOW,
    TODAY,
    create_warehouse,
)
from innflow.sources.entity_tables import EntityTable
from innflow.sources.snapshots import scan_json_snapshots, write_json_snapshots
from innflow.sources.tables import InputTables
from innflow.workspace import new_scratch_path


def _read_entity_records(inputs: InputTables, entity: Entity) -> DataFrame:
    if entity.name in ENTITY_TABLES:
        return inputs[ENTITY_TABLES[entity.name]]
    return responses.parse_entity_records(inputs["api_responses"], entity)


def _read_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir)["reservations"].withColumn(
        BRANCH_COLUMN, F.col("branch_code")
    )


def _alias_columns(**columns: str) -> list[Column]:
    return [F.col(source).alias(name) for name, source in columns.items()]


def _count_rows_and_ids(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("*").alias("row_count"), F.count_distinct("id").alias("id_count")
    )


def _load(
    spark: SparkSession, data_dir: str, entity: Entity, *runs: SyncRun
) -> DataFrame:
    """Load the entity for each sync run and return the resulting table."""
    inputs = InputTables(spark, data_dir)
    job = EntitySync(create_warehouse(spark), BranchRegistry(inputs["branches"]))
    for run in runs:
        job.load(_read_entity_records(inputs, entity), entity, run)
    return EntityTable(job.warehouse, entity.name).read()


def _sync_and_count(spark: SparkSession, data_dir: str, *runs: SyncRun) -> DataFrame:
    """Run the given syncs and return row and distinct ID counts per entity and branch."""
    inputs = InputTables(spark, data_dir)
    registry = BranchRegistry(inputs["branches"])
    job = EntitySync(
        create_warehouse(spark), registry, build_default_transforms(inputs["countries"])
    )
    for run in runs:
        job.run(LandedEntities.of(inputs), run)
    id_dfs = (
        EntityTable(job.warehouse, name)
        .read()
        .select(
            F.lit(name).alias("entity"),
            BRANCH_COLUMN,
            F.col(entity.column("Id")).alias("id"),
        )
        for name, entity in ENTITIES.items()
    )
    return _count_rows_and_ids(union_all(id_dfs), "entity", BRANCH_COLUMN)


def sync_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full sync of all six entities twice and return counts per entity and branch."""
    return _sync_and_count(spark, data_dir, FULL_SYNC, FULL_SYNC)


def sync_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the last 24 hours of all six entities and return counts per entity and branch."""
    return _sync_and_count(spark, data_dir, INCREMENTAL_SYNC)


def sync_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync reservations through today, resuming a run interrupted after 5 January's first pull."""
    inputs = InputTables(spark, data_dir)
    registry = BranchRegistry(inputs["branches"])
    reservations_df = inputs["reservations"]
    job = CatchUpJob(
        EntitySync(create_warehouse(spark), registry), RESERVATIONS, FULL_SYNC.years
    )
    job.run_through(reservations_df, date(2025, 1, 4))
    job.write_pulls(reservations_df, job.next_day(), bases=RESERVATIONS.bases[:1])
    job.run_through(reservations_df, TODAY)
    return _count_rows_and_ids(job.table.read(), "run_day", BRANCH_COLUMN)


def reservations_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reservations loaded by a full sync, each with its extraction window."""
    return _load(spark, data_dir, RESERVATIONS, FULL_SYNC).select(
        "id",
        BRANCH_COLUMN,
        "service_id",
        "booking_state",
        "start_utc",
        "end_utc",
        "created_utc",
        "updated_utc",
        "window_start",
        "insert_timestamp",
    )


def reservations_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reservations appended by an incremental sync, one row per matching pull."""
    return _load(spark, data_dir, RESERVATIONS, INCREMENTAL_SYNC).select(
        "pull",
        "id",
        BRANCH_COLUMN,
        "booking_state",
        "created_utc",
        "updated_utc",
        "insert_timestamp",
    )


def reservations_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reservations appended by an incremental sync with deduplication enabled."""
    inputs = InputTables(spark, data_dir)
    job = EntitySync(
        create_warehouse(spark), BranchRegistry(inputs["branches"]), drop_repeats=True
    )
    table = job.load(inputs["reservations"], RESERVATIONS, INCREMENTAL_SYNC)
    return table.read().select(
        "id", BRANCH_COLUMN, "booking_state", "updated_utc", "landed_at"
    )


def accounting_items_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounting items parsed and loaded by a full sync."""
    return _load(spark, data_dir, ACCOUNTING_ITEMS, FULL_SYNC).select(
        *_alias_columns(
            id="Id",
            internal_property_code=BRANCH_COLUMN,
            customer_id="CustomerId",
            item_type="Type",
            cost_center="CostCenter",
            currency="Amount.Currency",
            gross_value="Amount.GrossValue",
            consumed_utc="ConsumedUtc",
            closed_utc="ClosedUtc",
        )
    )


def bills_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bills appended by an incremental sync, one row per matching pull."""
    return _load(spark, data_dir, BILLS, INCREMENTAL_SYNC).select(
        *_alias_columns(
            pull="pull",
            id="Id",
            internal_property_code=BRANCH_COLUMN,
            customer_id="CustomerId",
            bill_number="Number",
            bill_state="State",
            created_utc="CreatedUtc",
            closed_utc="ClosedUtc",
            due_utc="DueUtc",
        )
    )


def companies_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies loaded by a full sync, all assigned to the primary branch."""
    return _load(spark, data_dir, COMPANIES, FULL_SYNC).select(
        *_alias_columns(
            id="Id",
            internal_property_code=BRANCH_COLUMN,
            company_name="Name",
            city="Address.City",
            country_code="Address.CountryCode",
            created_utc="CreatedUtc",
            updated_utc="UpdatedUtc",
        )
    )


def rates_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates of bookable services after a full and an incremental sync each rebuild them."""
    return _load(spark, data_dir, RATES, FULL_SYNC, INCREMENTAL_SYNC).select(
        *_alias_columns(
            id="Id",
            internal_property_code=BRANCH_COLUMN,
            service_id="ServiceId",
            rate_name="Name",
            is_active="IsActive",
        )
    )


def replace_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all reservations, overwrite one branch, clear another, and count rows per branch and load."""
    df = _read_reservations(spark, data_dir)
    backfill_df = df.filter(FULL_SYNC.time_range.holds_utc_text(F.col("created_utc")))
    table = EntityTable(create_warehouse(spark), RESERVATIONS.name)
    table.append(
        repartition_for_write(df, BRANCH_COLUMN).withColumn("load_no", F.lit(1))
    )
    reloads = {
        "H007": backfill_df.filter(F.col(BRANCH_COLUMN) == "H007"),
        "H001": df.filter(F.lit(False)),
    }
    for load_no, (branch_code, batch_df) in enumerate(reloads.items(), start=2):
        sync.overwrite_branch(
            table, batch_df.withColumn("load_no", F.lit(load_no)), branch_code
        )
    return _count_rows_and_ids(table.read(), BRANCH_COLUMN, "load_no")


def append_with_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append old and new bills to one table with schema evolution, inferring each batch's schema."""
    raw_df = InputTables(spark, data_dir)["api_responses"].filter(
        F.col("entity") == BILLS.name
    )
    is_old = F.col("landed_at") < F.lit(start_of_day_utc(date(2023, 1, 1)))
    table = create_warehouse(spark).table(BILLS.table_name)
    for batch_no, batch_filter in ((1, is_old), (2, F.lit(False)), (2, ~is_old)):
        records_df = responses.raw_records(raw_df.filter(batch_filter))
        inferred_schema = infer_record_schemas(records_df).get(
            BILLS.name, schemas.struct()
        )
        typed_df = parse_typed_records(records_df, inferred_schema, table.schema())
        lineage = record(batch_no=batch_no, branch=F.col("branch_code")).alias(
            LINEAGE_COLUMN
        )
        table.append(
            typed_df.select("record", lineage).select("record.*", LINEAGE_COLUMN)
        )

    bills_df = table.read()
    return bills_df.select(
        f"{LINEAGE_COLUMN}.batch_no",
        get_field_as_string(bills_df, "Id").alias("id"),
        F.col(f"{LINEAGE_COLUMN}.branch").alias(BRANCH_COLUMN),
        get_field_as_string(bills_df, "Number").alias("bill_number"),
        get_field_as_string(bills_df, "LegacyRef").alias("legacy_ref"),
        get_field_as_string(bills_df, "DueUtc").alias("due_utc"),
    )


def append_unseen_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reservations that yesterday's load appends to a table seeded with all earlier rows."""
    yesterday = NOW - timedelta(days=1)
    df = with_insert_timestamp(_read_reservations(spark, data_dir), F.col("landed_at"))
    is_already_loaded = F.col("landed_at") < F.lit(yesterday)
    table = EntityTable(create_warehouse(spark), RESERVATIONS.name)
    table.append(repartition_for_write(df.filter(is_already_loaded), BRANCH_COLUMN))
    appended_df = sync.append_unseen(
        table, df.filter(~is_already_loaded), RESERVATIONS, yesterday
    )
    return appended_df.select(
        "id", BRANCH_COLUMN, "booking_state", "updated_utc", "landed_at"
    )


def reservations_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reservation's latest version after upserting three batches.

    The batches are the rows that landed before this year, this year's rows, and a replay of the first.
    """
    df = _read_reservations(spark, data_dir)
    is_prior_year = F.col("landed_at") < F.lit(NEW_YEAR)
    keys = [BRANCH_COLUMN, "id"]
    keep_latest = partial(current_versions, keys=keys)
    table = create_warehouse(spark).keyed_table(
        "current_reservations", keys=keys, combine=keep_latest
    )
    for batch_filter in (is_prior_year, ~is_prior_year, is_prior_year):
        table.merge(df.filter(batch_filter))
    return table.read().select(
        *table.keys,
        "customer_id",
        "booking_state",
        "amount.gross_value",
        "updated_utc",
        "landed_at",
    )


def load_with_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every entity's records with schemas inferred from the JSON and return their union.

    Each row has its lineage in ``_source`` and its fields in a struct named after its table.
    """
    raw_df = InputTables(spark, data_dir)["api_responses"]
    tables = sync.append_with_inferred_schema(raw_df, create_warehouse(spark), NOW)

    def read_as_struct(name: str) -> DataFrame:
        df = tables[name].read()
        fields = [named(column) for column in df.columns if column != LINEAGE_COLUMN]
        return df.select(
            LINEAGE_COLUMN, *([F.struct(*fields).alias(name)] if fields else [])
        )

    return (
        union_all(map(read_as_struct, tables))
        if tables
        else raw_df.select("entity").limit(0)
    )


def extraction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all source API requests for a full and an incremental sync."""
    registry = BranchRegistry(InputTables(spark, data_dir)["branches"])
    return union_all(
        build_extraction_requests(registry, ENTITIES.values(), run).select(
            F.lit(run.mode.value).alias("sync_mode"),
            BRANCH_COLUMN,
            "entity",
            "basis",
            "start_utc",
            "end_utc",
            F.array_join("service_ids", ",").alias("service_ids"),
        )
        for run in (FULL_SYNC, INCREMENTAL_SYNC)
    )


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each source API request by whether it returned records, was empty, or failed."""
    parsed_df = responses.parse_responses(InputTables(spark, data_dir)["api_responses"])
    return responses.resolve_request_outcomes(parsed_df)


def entity_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in each entity's raw records, to help declare schemas and detect drift."""
    return responses.profile_json_fields(InputTables(spark, data_dir)["api_responses"])


def json_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all reservations as per-branch JSON snapshots and read them back."""
    root = new_scratch_path(spark, "snapshots")
    write_json_snapshots(InputTables(spark, data_dir)["reservations"], root, NOW)
    return scan_json_snapshots(spark, root, schemas.RESERVATIONS).select(
        BRANCH_COLUMN,
        "ts",
        "data.id",
        "data.amount.gross_value",
        "data.notes",
        "data.updated_utc",
    )


def sync_lookback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reservation changes that a daily 24-hour lookback window misses or loads twice."""
    return audits.audit_lookback_window(InputTables(spark, data_dir)["reservations"])


def sync_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reservations, bills and accounting items whose customer a full sync does not load."""
    inputs = InputTables(spark, data_dir)
    dfs = {
        entity.name: _read_entity_records(inputs, entity)
        for entity in (RESERVATIONS, BILLS, ACCOUNTING_ITEMS)
    }
    return audits.audit_orphan_records(dfs, inputs["guests"], FULL_SYNC.time_range)
