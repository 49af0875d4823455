"""Ingest landed files into raw tables (incremental load or full reload) or parse them into typed rows."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innflow.functions.columns import zero_if_null
from innflow.operators import ingestion, routing
from innflow.operators.routing import LandingLayout
from innflow.operators.sizing import broadcast_if_small, prefilter_by_keys
from innflow.sources.files import Landing, estimate_task_count
from innflow.sources.raw_lines import RAW_LINE_FIELDS, RawLineTable
from innflow.sources.tables import Warehouse
from innflow.tasks import repartition_for_parallelism
from innflow.workspace import materialize

_LOAD_KEYS = ["table_name", "source_name", "object_key"]
_LINE_COLUMNS = ["table_name", "object_key", "line_order", "line"]
_SETTINGS_COLUMNS = ["load_mode", "incremental", "files_to_process", "last_path"]


class IngestJob:
    """Loads files from a landing area into a warehouse's raw tables.

    ``lines`` holds all raw tables, and ``sources`` holds each source's settings and cursor. Each
    load commits its lines together with a report of the source updates, which are applied only
    after the commit. A restarted job applies any pending report, so no file is loaded twice.
    """

    def __init__(self, warehouse: Warehouse, landing: Landing, layout: LandingLayout):
        self._warehouse = warehouse
        self._landing = landing
        self._layout = layout
        self.lines = RawLineTable(warehouse)
        self.sources = warehouse.keyed_table("ingest_sources", keys=["source_name"])

    def register(self, sources: DataFrame) -> None:
        """Insert new sources. Existing sources keep their settings and cursors."""
        if self.sources.version():
            sources = sources.join(self.sources.read(), "source_name", "left_anti")
        self.sources.merge(sources)

    def row_counts(self) -> DataFrame:
        """Return the ``row_count`` of each source's table, for reconciling this warehouse."""
        counts = (
            self.lines.read().groupBy("table_name").agg(F.count("*").alias("row_count"))
        )
        tables = self.sources.read().select("table_name").distinct()
        return tables.join(counts, "table_name", "left").withColumns(
            zero_if_null("row_count")
        )

    def load_new_files(self) -> DataFrame:
        """Run each incremental source once and return the load report.

        Append-mode sources append their files' lines. Other sources overwrite the table with their
        last file, before any appends; if two overwrite the same table, the later file is used.
        If the previous run was interrupted, this call only completes that run.
        """
        if (recovered_report := self._finish_load()) is not None:
            return recovered_report
        sources = self.sources.read().filter("incremental")
        next_files = materialize(ingestion.select_next_files(sources, self._files()))
        contents = materialize(self._texts(ingestion.with_replace_flag(next_files)))
        return self._load(
            contents.filter(ingestion.is_append_mode() | F.col("replaces")),
            next_files.filter(~ingestion.is_append_mode()),
            ingestion.summarize_run(sources, contents, self._layout),
        )

    def load_until_idle(self) -> DataFrame:
        """Process the backlog in one load, equivalent to repeating ``load_new_files`` until idle.

        Returns the ``runs`` and ``files_taken`` of each source that had pending files.
        """
        self._finish_load()
        sources = self.sources.read().filter("incremental")
        pending_sources, files_to_load = ingestion.plan_runs_until_idle(
            sources, self._files()
        )
        return self._load(
            self._texts(files_to_load.select(*_LOAD_KEYS, "size_bytes")),
            pending_sources.filter(~ingestion.is_append_mode()),
            pending_sources.select(
                "source_name", "table_name", "runs", "files_taken", "new_last_path"
            ),
        )

    def reload(self, actions: DataFrame) -> DataFrame:
        """Truncate and reload the tables in ``reload_actions``, and save the new source settings.

        Append mode loads all of a table's files; other modes load only the last. Returns one row
        per table, including its row count after the reload.
        """
        self._finish_load()
        files = self._files()
        file_stats = files.groupBy("table_name").agg(
            F.count("*").alias("file_count"), F.max("object_key").alias("last_path")
        )
        truncate_actions = actions.filter("clears_table").select(
            "table_name", "source_name", "load_mode"
        )
        tables = materialize(truncate_actions.join(file_stats, "table_name", "left"))
        files_to_load = files.join(broadcast_if_small(tables), "table_name").filter(
            ingestion.is_append_mode() | (F.col("object_key") == F.col("last_path"))
        )
        cursors = tables.select(
            "table_name", F.coalesce("last_path", F.lit("")).alias("last_path")
        )
        settings = actions.drop("last_path").join(cursors, "table_name")
        report = settings.select(
            "source_name", *(F.col(c).alias(f"new_{c}") for c in _SETTINGS_COLUMNS)
        )
        self._load(
            self._texts(files_to_load.select(*_LOAD_KEYS, "size_bytes")), tables, report
        )

        file_count = F.coalesce("file_count", F.lit(0))
        row_counts = (
            prefilter_by_keys(self.lines.read(), tables, ["table_name"])
            .groupBy("table_name")
            .count()
        )
        return tables.join(row_counts, "table_name", "left").select(
            "table_name",
            "load_mode",
            F.when(ingestion.is_append_mode(), file_count)
            .otherwise(F.least(file_count, F.lit(1)))
            .alias("files_loaded"),
            F.coalesce("count", F.lit(0)).alias("rows_loaded"),
            "last_path",
        )

    def _files(self) -> DataFrame:
        files = routing.filter_production_files(
            routing.route_files(self._landing.listing(), self._layout)
        )
        return materialize(files.select("table_name", "object_key", "size_bytes"))

    def _texts(self, files: DataFrame) -> DataFrame:
        """Read the files and repartition for writing while each chunk is still one compact row."""
        files_with_writers = materialize(ingestion.with_writer_count(files))
        salt = F.pmod(F.xxhash64(*_LOAD_KEYS, "piece_offset"), F.col("writers"))
        contents = self._landing.texts(files_with_writers.drop("size_bytes"))
        repartitioned = repartition_for_parallelism(
            contents, "table_name", salt, tasks=estimate_task_count(files_with_writers)
        )
        return repartitioned.sortWithinPartitions("table_name")

    def _load(
        self, contents: DataFrame, tables_to_truncate: DataFrame, report: DataFrame
    ) -> DataFrame:
        """Commit a load. ``report`` has one row per source and a ``new_<name>`` column per updated setting."""
        report_name = uuid.uuid4().hex
        self._warehouse.table("ingest_reports", report_name).replace(report)
        lines = ingestion.data_lines(contents, self._layout).select(*RAW_LINE_FIELDS)
        self.lines.load(
            lines,
            tables_to_truncate.select("table_name").distinct(),
            report=report_name,
        )
        return self._finish_load()

    def _finish_load(self) -> DataFrame | None:
        """Apply the last load's report to the sources and return it, or None if already applied."""
        report_name = self.lines.storage.state().get("report")
        if report_name == self.sources.storage.state().get("report"):
            return None
        report = self._warehouse.table("ingest_reports", report_name).read()
        updated_columns = [c for c in _SETTINGS_COLUMNS if f"new_{c}" in report.columns]
        updates = report.select(
            "source_name", *(F.col(f"new_{c}").alias(c) for c in updated_columns)
        )
        existing = self.sources.read().drop(*updated_columns)
        self.sources.merge(existing.join(updates, "source_name"), report=report_name)
        return report


class ParsedLineTables:
    """Typed rows from all production files, and a quarantine table of lines that fail to parse.

    Both are partitions of one table, written in a single pass over the files.
    """

    def __init__(self, warehouse: Warehouse):
        self._both = warehouse.table("parsed_lines", partition_by=["is_good"])

    def replace(self, landing: Landing, layout: LandingLayout) -> DataFrame:
        """Reparse all production files and overwrite both tables. Returns per-file counts and totals."""

        def route_production_files(files: DataFrame) -> DataFrame:
            return routing.filter_production_files(routing.route_files(files, layout))

        lines = ingestion.data_lines(route_production_files(landing.texts()), layout)
        parsed = ingestion.parse_lines(lines.select(*_LINE_COLUMNS))
        raw_text = F.when(~F.col("is_good"), F.col("line"))
        self._both.replace(parsed.withColumn("line", raw_text))
        return ingestion.summarize_parsed_files(
            route_production_files(landing.listing()), self._both.read()
        )

    def rows(self) -> DataFrame:
        return self._both.read_partition(is_good="true").drop("is_good", "line")

    def quarantine(self) -> DataFrame:
        return self._both.read_partition(is_good="false").select(*_LINE_COLUMNS)
