"""Parse landing file paths to determine the source system and target warehouse table."""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.functions.columns import is_true, map_lookup, record, explode_structs
from innflow.functions.text import null_if_empty

BYTES_PER_MB = 1 << 20

# File naming convention: [SEU_]TABLE_[month_][year_][extraction day_][batch][.extension]
_TABLE_PATTERN = r"(?:SEU_)?([A-Z_]+)_"
_DETAILS_PATTERN = (
    r"(?:([0-9]{1,2})_)?(?:([0-9]{4})_)?(?:([0-9]{8})_)?([0-9]{3})?(\..{3,6})?"
)
_DETAIL_COLUMNS = (
    "file_month",
    "file_year",
    "extraction_day",
    "batch",
    "file_extension",
)

INITIAL_LOAD_SUFFIX = "_IL"


@dataclass(frozen=True)
class LandingLayout:
    """Landing zone layout: ``<root>/<folder_prefix>_<SYSTEM>_<environment>_<root>/``.

    Three fallback routing rules apply only to files that do not follow the naming convention.
    Systems in ``fixed_tables`` map to a single table, systems in ``named_by_file`` use the file
    name prefix as the table name, and systems in ``excluded`` are skipped. Aliases apply to all
    table names, before they are qualified with the database. ``headerless`` holds the fully
    qualified names of tables whose files have no header.
    """

    root: str
    folder_prefix: str
    database: str
    production: str = "prod"
    fixed_tables: Mapping[str, str] = field(default_factory=dict)
    named_by_file: Collection[str] = ()
    excluded: Collection[str] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)
    headerless: Collection[str] = ()

    @property
    def folder_pattern(self) -> str:
        """Regex capturing the system and environment.

        It sets ``(?d)``, so ``.`` in any appended pattern matches everything except a line feed.
        """
        root = re.escape(self.root)
        return rf"(?d){root}/{re.escape(self.folder_prefix)}_([A-Z]+)_([a-z]+)_{root}/"

    def qualified(self, name: Column) -> Column:
        return F.concat(F.lit(f"{self.database}."), name)

    def header_lines(self) -> Column:
        """Return the number of header lines per file for the row's ``table_name``."""
        return F.when(F.col("table_name").isin(list(self.headerless)), 0).otherwise(1)


def size_in_mb(size_bytes: Column) -> Column:
    """Convert bytes to megabytes (1 MB = 1,048,576 bytes)."""
    return size_bytes / BYTES_PER_MB


def _extract_regex_group(col_name: str, pattern: str, group_index: int) -> Column:
    return null_if_empty(F.regexp_extract(col_name, pattern, group_index))


def _normalize_table_name(raw_table: Column) -> Column:
    return F.lower(F.regexp_replace(raw_table, rf"{INITIAL_LOAD_SUFFIX}\z", ""))


def classify_files(files: DataFrame, layout: LandingLayout) -> DataFrame:
    """Extract path metadata in any environment, dropping files outside the naming convention."""
    pattern = layout.folder_pattern + _TABLE_PATTERN + _DETAILS_PATTERN
    system, environment, raw_table, *details = (
        _extract_regex_group("object_key", pattern, index)
        for index in range(1, 4 + len(_DETAIL_COLUMNS))
    )
    return files.filter(F.col("object_key").rlike(pattern)).select(
        "object_key",
        system.alias("source_system"),
        environment.alias("environment"),
        layout.qualified(_normalize_table_name(raw_table)).alias("table_name"),
        raw_table.endswith(INITIAL_LOAD_SUFFIX).alias("initial_load"),
        *(
            value.alias(name)
            for name, value in zip(_DETAIL_COLUMNS, details, strict=True)
        ),
        size_in_mb(F.col("size_bytes")).alias("size_in_mb"),
    )


def resolve_table_alias(name: Column, layout: LandingLayout) -> Column:
    """Return the fully qualified warehouse table name for ``name``, applying any alias."""
    return layout.qualified(F.coalesce(map_lookup(name, layout.aliases), name))


def route_files(files: DataFrame, layout: LandingLayout) -> DataFrame:
    """Add ``source_system``, ``initial_load``, and either ``table_name`` or ``skip_reason``."""
    pattern = layout.folder_pattern + f"(?=(.+))(?:{_TABLE_PATTERN})?"
    path_cols = ("source_system", "_environment", "_file_name", "_raw_table")
    # Expand with a generator so predicate pushdown does not duplicate the regex in later filters.
    parsed_path = record(
        **{
            name: _extract_regex_group("object_key", pattern, i)
            for i, name in enumerate(path_cols, 1)
        }
    )
    system, environment, file_name, raw_table = map(F.col, path_cols)

    before_last_underscore = F.regexp_extract(file_name, r"(?s)\A(.*)_", 1)
    name = F.coalesce(
        _normalize_table_name(raw_table),
        map_lookup(system, layout.fixed_tables),
        F.when(system.isin(list(layout.named_by_file)), before_last_underscore),
    )
    skip_reason = (
        F.when(system.isNull(), "unknown_directory")
        .when(environment != layout.production, "non_production")
        .when(
            F.col("_name").isNull() & system.isin(list(layout.excluded)),
            "excluded_source",
        )
        .when(F.col("_name").isNull(), "unknown_source")
        .when(F.col("_name") == "", "empty_name")
    )
    table_name = F.when(
        F.col("skip_reason").isNull(), resolve_table_alias(F.col("_name"), layout)
    )
    return (
        files.select("*", explode_structs([parsed_path]))
        .withColumn("_name", name)
        .withColumn("skip_reason", skip_reason)
        .withColumn("table_name", table_name)
        .withColumn("initial_load", is_true(raw_table.endswith(INITIAL_LOAD_SUFFIX)))
        .drop("_environment", "_file_name", "_raw_table", "_name")
    )


def filter_production_files(routed_files: DataFrame) -> DataFrame:
    """Return the routed files that have a target table."""
    return routed_files.filter(F.col("skip_reason").isNull()).drop("skip_reason")


def skipped_files(routed_files: DataFrame) -> DataFrame:
    """Return the routed files that have no target table, with their ``skip_reason``."""
    skipped = routed_files.filter(F.col("skip_reason").isNotNull())
    return skipped.select("object_key", "source_system", "skip_reason")


def with_data_line_count(files: DataFrame, layout: LandingLayout) -> DataFrame:
    """Add ``data_lines``: a production file's line count excluding the header, or 0 if empty."""
    data_lines = F.greatest(F.col("linecount") - layout.header_lines(), F.lit(0))
    return files.withColumn("data_lines", data_lines)


def resolve_production_files(inventory: DataFrame, layout: LandingLayout) -> DataFrame:
    """Return the inventory's production files with their target table and data line count."""
    return with_data_line_count(
        filter_production_files(route_files(inventory, layout)), layout
    )
