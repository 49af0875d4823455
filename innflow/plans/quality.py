"""Data quality job: writes a daily count report, plus clean and quarantine tables for each source."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innflow.operators import quality
from innflow.operators.rules import (
    BUILT_IN_RULES,
    Rule,
    RuleConfigError,
    Suite,
    build_suites,
)
from innflow.operators.shaping import union_all
from innflow.session import run_concurrently
from innflow.sources.tables import Databases, InputTables, Warehouse

VERDICT_COLUMN = "quality_verdict"
CLEAN, QUARANTINE = "clean", "quarantine"

Tables = Databases | InputTables | Mapping[str, DataFrame]


class SplitTables:
    """The clean and quarantine tables for one suite, with all source columns plus violation tags.

    Both are partitions of one Parquet table, written in a single pass, so the source is tagged
    only once and needs no caching.
    """

    def __init__(self, warehouse: Warehouse, suite: Suite):
        self.suite = suite
        self._both = warehouse.table(
            "validated", suite.db_name, suite.table_name, partition_by=[VERDICT_COLUMN]
        )

    def replace(self, source: DataFrame) -> None:
        """Validate ``source`` and overwrite both tables with its rows."""
        self.suite.require_columns(source)
        tagged = quality.tag_violations(source, self.suite.checks)
        verdict = F.when(quality.is_clean(), CLEAN).otherwise(QUARANTINE)
        self._both.replace(tagged.withColumn(VERDICT_COLUMN, verdict))
        for missing_partition in {CLEAN, QUARANTINE}.difference(
            self._both.partition_values()
        ):
            self._both.write_partition(
                tagged.limit(0), **{VERDICT_COLUMN: missing_partition}
            )

    def clean(self) -> DataFrame:
        return self._both.read_partition(**{VERDICT_COLUMN: CLEAN}).drop(VERDICT_COLUMN)

    def quarantine(self) -> DataFrame:
        return self._both.read_partition(**{VERDICT_COLUMN: QUARANTINE}).drop(
            VERDICT_COLUMN
        )

    def sizes(self) -> DataFrame:
        """Return one row with the suite's database and table names and both row counts."""
        return self._both.read().agg(
            *quality.suite_name_columns(self.suite),
            F.count_if(F.col(VERDICT_COLUMN) == QUARANTINE).alias("quarantined_rows"),
            F.count_if(F.col(VERDICT_COLUMN) == CLEAN).alias("clean_rows"),
        )


class QualityJob:
    """Runs the configured data quality rules against their tables.

    If ``tables`` is a ``Databases``, each rule's table is looked up in the rule's database.
    Otherwise, the database name is only a label.

    The constructor validates the whole configuration, so an unknown rule, table or column, or a
    missing parameter, raises ``RuleConfigError`` before anything is written.
    """

    def __init__(
        self,
        config: DataFrame,
        tables: Tables,
        warehouse: Warehouse,
        rules: Mapping[str, Rule] = BUILT_IN_RULES,
    ):
        self.warehouse = warehouse
        self.suites = build_suites(config, rules)
        if not self.suites:
            raise RuleConfigError("no rules are configured")
        self._bound = [(self._bind(suite, tables), suite) for suite in self.suites]
        self.results = warehouse.table(
            "validation_results", partition_by=["report_time"]
        )
        self.history = warehouse.table(
            "validation_history", partition_by=["report_day"]
        )

    @staticmethod
    def _bind(suite: Suite, tables: Tables) -> DataFrame:
        try:
            database = (
                tables[suite.db_name] if isinstance(tables, Databases) else tables
            )
            table = database[suite.table_name]
        except LookupError:
            raise RuleConfigError(
                f"unknown table {suite.db_name}.{suite.table_name}"
            ) from None
        suite.require_columns(table)
        return table

    def over_suites(
        self, operator: Callable[[DataFrame, Suite], DataFrame]
    ) -> DataFrame:
        """Apply ``operator`` to each configured table and its suite, and union the results."""
        return union_all(operator(table, suite) for table, suite in self._bound)

    def store_report(
        self, day: date, arrival_columns: Mapping[str, str] | None = None
    ) -> None:
        """Overwrite the count report partition for ``day``, leaving other days unchanged.

        If ``arrival_columns`` is given (keyed by table), only rows that arrived before ``day`` count.
        """

        def build_report(table: DataFrame, suite: Suite) -> DataFrame:
            if arrival_columns is not None:
                table = quality.filter_arrived_before(
                    table, arrival_columns[suite.table_name], day
                )
            return quality.build_quality_report(table, suite, day)

        self.results.replace_partitions(self.over_suites(build_report))

    def store_history(
        self, first_day: date, last_day: date, arrival_columns: Mapping[str, str]
    ) -> None:
        """Backfill daily rule counts, overwriting the partitions in the date range."""

        def build_history(table: DataFrame, suite: Suite) -> DataFrame:
            arrival_column = arrival_columns[suite.table_name]
            return quality.compute_rule_history(
                table, suite, arrival_column, first_day, last_day
            )

        self.history.replace_partitions(
            self.over_suites(build_history).repartition("report_day")
        )

    def run(self, day: date) -> DataFrame:
        """Write the daily report and split every table. Returns the report with the split row counts."""
        splits = {
            SplitTables(self.warehouse, suite): table for table, suite in self._bound
        }
        steps = [partial(split.replace, table) for split, table in splits.items()]
        run_concurrently(
            self.warehouse.spark, call, [partial(self.store_report, day), *steps]
        )

        report = self.results.read_partition(report_time=quality.report_time(day))
        row_counts = union_all(split.sizes() for split in splits)
        return report.join(row_counts, ["db_name", "table_name"])

    def tag_counts(self) -> DataFrame:
        """Count the stored quarantined rows that violate each check, using the report's check names."""
        return union_all(
            quality.tag_counts(SplitTables(self.warehouse, suite).quarantine(), suite)
            for suite in self.suites
        )
