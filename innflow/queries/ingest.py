"""File ingest queries: routing landed files, reconciling them with tables, and loading them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innflow.operators import ingestion, reconciliation, routing
from innflow.operators.shaping import union_all
from innflow.plans.ingest import IngestJob, ParsedLineTables
from innflow.plans.reconcile import ReconciliationJob
from innflow.queries.settings import LAYOUT, create_warehouse
from innflow.sources.files import LandedTable
from innflow.sources.tables import InputTables
from innflow.workspace import materialize


def _landing(spark: SparkSession, data_dir: str) -> LandedTable:
    return LandedTable(InputTables(spark, data_dir)["landed_files"])


def _create_reconciliation_job(spark: SparkSession, data_dir: str) -> ReconciliationJob:
    inputs = InputTables(spark, data_dir)
    landing = LandedTable(inputs["landed_files"])
    return ReconciliationJob(
        inputs["ingest_sources"], inputs["table_stats"], landing, LAYOUT
    )


def _parse_landed_files(spark: SparkSession, data_dir: str) -> ParsedLineTables:
    parsed_tables = ParsedLineTables(create_warehouse(spark))
    parsed_tables.replace(_landing(spark, data_dir), LAYOUT)
    return parsed_tables


def classify_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse system, environment, table, period, batch and extension from conventional file paths."""
    return routing.classify_files(_landing(spark, data_dir).listing(), LAYOUT)


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target table or skip reason for each landed file."""
    routed_df = routing.route_files(_landing(spark, data_dir).listing(), LAYOUT)
    return routed_df.select("object_key", "source_system", "table_name", "skip_reason")


def table_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate production file totals and source systems per target table."""
    inventory_df = _landing(spark, data_dir).inventory()
    return reconciliation.summarize_files_by_table(
        routing.resolve_production_files(inventory_df, LAYOUT)
    )


def reconcile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ingest source's load completeness and whether it needs a reload."""
    report_df = _create_reconciliation_job(spark, data_dir).store_report(
        create_warehouse(spark)
    )
    return report_df.select(
        "source_name",
        "table_name",
        "source_systems",
        "file_count",
        "linecount",
        "row_count",
        "last_file_linecount",
        "initial_load",
        "fraction",
        "needs_reload",
    )


def reload_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per flagged source and reload reason."""
    return _create_reconciliation_job(spark, data_dir).sources.select(
        "source_name",
        F.explode("reload_reasons").alias("reason"),
        "row_count",
        "expected_rows",
    )


def reload_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each flagged source's reload action: settings, reset cursor and run count."""
    return _create_reconciliation_job(spark, data_dir).store_actions(
        create_warehouse(spark)
    )


def reload_run_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count and resulting table row count for each source and reload run."""
    inputs = InputTables(spark, data_dir)
    files_df = routing.resolve_production_files(
        LandedTable(inputs["landed_files"]).inventory(), LAYOUT
    )
    return ingestion.build_reload_schedule(
        inputs["ingest_sources"], materialize(files_df)
    )


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each incremental source once and report its ingested file count and new cursor."""
    inputs = InputTables(spark, data_dir)
    job = IngestJob(
        create_warehouse(spark), LandedTable(inputs["landed_files"]), LAYOUT
    )
    job.register(inputs["ingest_sources"])
    return job.load_new_files()


def ingest_until_idle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the existing and added sources until no new files remain and return per-table totals."""
    inputs = InputTables(spark, data_dir)
    sources_df = union_all(
        inputs[table].withColumn("source_name", F.concat_ws(":", F.lit(table), key_col))
        for table, key_col in (
            ("ingest_sources", "source_name"),
            ("added_sources", "source_id"),
        )
    )
    job = IngestJob(
        create_warehouse(spark), LandedTable(inputs["landed_files"]), LAYOUT
    )
    job.register(sources_df)
    load_stats = job.load_until_idle().groupBy("table_name")
    load_stats = load_stats.agg(
        F.max("runs").alias("rounds"), F.sum("files_taken").alias("files_taken")
    )
    tables_df = sources_df.filter("incremental").select("table_name").distinct()
    totals_df = ingestion.compute_table_totals(job.lines.read())
    return (
        tables_df.join(load_stats, "table_name", "left")
        .join(totals_df, "table_name", "left")
        .fillna(0)
    )


def parse_landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all production files into typed rows and count valid and malformed lines per file."""
    return ParsedLineTables(create_warehouse(spark)).replace(
        _landing(spark, data_dir), LAYOUT
    )


def landed_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all production files and return the typed rows with source file and line number."""
    return _parse_landed_files(spark, data_dir).rows()


def landed_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all production files and return quarantined lines with source file and line number."""
    return _parse_landed_files(spark, data_dir).quarantine()


def ingest_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that are missing files, an ingest source or a catalog entry."""
    inputs = InputTables(spark, data_dir)
    routed_df = routing.route_files(
        LandedTable(inputs["landed_files"]).listing(), LAYOUT
    )
    return reconciliation.find_coverage_gaps(
        inputs["ingest_sources"],
        inputs["table_stats"],
        routing.filter_production_files(routed_df),
    )
