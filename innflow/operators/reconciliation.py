"""Reconcile landed files with warehouse tables and determine which sources to reload."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innflow.functions.columns import is_true
from innflow.functions.text import concat_sorted_distinct
from innflow.operators.ordering import with_global_row_number
from innflow.operators.routing import LandingLayout, size_in_mb
from innflow.operators.shaping import union_all
from innflow.operators.sizing import prepare_for_skew_join

APPEND = "append"
REPLACE_ON_NEW_DATA = "replace_on_new_data"

# Matches the names of inbound and outbound message tables, which must be loaded one file at a time.
FILE_BY_FILE_MARKER = "bound"


@dataclass(frozen=True)
class Tolerance:
    """Inclusive bounds on the accepted ratio of loaded rows to expected rows."""

    low: float = 0.98
    high: float = 1.0


def summarize_files_by_table(files: DataFrame) -> DataFrame:
    """Aggregate production file totals and source systems by target table."""
    return files.groupBy("table_name").agg(
        F.count("*").alias("file_count"),
        F.sum("linecount").alias("linecount"),
        F.count_if("initial_load").alias("initial_load_files"),
        size_in_mb(F.sum("size_bytes")).alias("size_in_mb"),
        F.max("last_modified").alias("last_modified"),
        concat_sorted_distinct(F.col("source_system")).alias("source_systems"),
    )


def compute_line_totals(files: DataFrame) -> DataFrame:
    """Return each table's file count, data line count and maximum object key. Supports streaming."""
    return files.groupBy("table_name").agg(
        F.count("*").alias("file_count"),
        F.sum("data_lines").alias("data_lines"),
        F.max("object_key").alias("last_path"),
    )


def join_table_stats(df: DataFrame, table_stats: DataFrame) -> DataFrame:
    """Add the ``row_count`` of each row's table."""
    return df.join(table_stats.select("table_name", "row_count"), "table_name", "left")


def join_file_summary(sources: DataFrame, files: DataFrame) -> DataFrame:
    """Add the file count, line count and source systems of each source's table."""
    totals = summarize_files_by_table(files).select(
        "table_name", "source_systems", "file_count", "linecount"
    )
    return sources.join(prepare_for_skew_join(totals), "table_name", "left")


def join_last_file(sources: DataFrame, files: DataFrame) -> DataFrame:
    """Add the line count and ``initial_load`` flag of the file at each source's cursor."""
    last_files = files.select(
        F.col("object_key").alias("_key"),
        F.col("linecount").alias("last_file_linecount"),
        "initial_load",
    )
    # Sources without a cursor would skew the join, so give each a distinct key that matches no file.
    join_key = F.when(F.col("last_path") != "", F.col("last_path")).otherwise(
        F.md5("source_name")
    )
    return sources.join(last_files, join_key == F.col("_key"), "left").drop("_key")


def load_fractions(sources: DataFrame, layout: LandingLayout) -> DataFrame:
    """Add ``expected_rows`` and ``fraction``, the ratio of loaded rows to expected rows.

    An append-mode source should have loaded all files, and any other source only its last file.
    """
    header_lines = layout.header_lines()
    expected_rows = F.when(
        F.col("load_mode") == APPEND,
        F.col("linecount") - header_lines * F.col("file_count"),
    ).otherwise(F.col("last_file_linecount") - header_lines)
    return sources.withColumn("expected_rows", expected_rows).withColumn(
        "fraction", F.try_divide("row_count", "expected_rows")
    )


def flag_reloads(sources: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Add the ``reload_reasons`` array and ``needs_reload``. A null count does not trigger a reload."""
    is_file_by_file = is_true(
        F.col("incremental_tobe") & (F.col("files_to_process") == 1)
    )
    conditions = {
        "loaded_short": F.col("fraction") < tolerance.low,
        "loaded_over": F.col("fraction") > tolerance.high,
        "rows_without_lines": (F.col("expected_rows") == 0) & (F.col("row_count") > 0),
        "mode_differs": ~F.col("load_mode").eqNullSafe(F.col("mode_tobe")),
        "incremental_differs": ~F.col("incremental").eqNullSafe(
            F.col("incremental_tobe")
        ),
        "not_file_by_file": (F.col("mode_tobe") == REPLACE_ON_NEW_DATA)
        & ~is_file_by_file,
    }
    reasons = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    return sources.withColumn("reload_reasons", reasons).withColumn(
        "needs_reload", F.size("reload_reasons") > 0
    )


def reconcile(
    sources: DataFrame,
    table_stats: DataFrame,
    files: DataFrame,
    layout: LandingLayout,
    tolerance: Tolerance,
) -> DataFrame:
    """Return one row per ingest source, with its table's load completeness and a reload flag."""
    return (
        sources.transform(join_last_file, files)
        .transform(join_table_stats, table_stats)
        .transform(join_file_summary, files)
        .transform(load_fractions, layout)
        .transform(flag_reloads, tolerance)
    )


def reload_actions(reconciled: DataFrame) -> DataFrame:
    """Return the target settings, a reset cursor and the required run count for each flagged source.

    A source that loads one file per run needs one run per file, plus a final run that finds none.
    ``clears_table`` is true only for a table's first source, so each table is cleared once.
    """
    is_incremental_replace = F.col("incremental_tobe") & (
        F.col("mode_tobe") == REPLACE_ON_NEW_DATA
    )
    is_file_by_file = is_incremental_replace | F.col("table_name").contains(
        FILE_BY_FILE_MARKER
    )
    file_limit = F.when(is_file_by_file, 1).otherwise(F.col("files_to_process"))
    actions = reconciled.filter("needs_reload").select(
        "source_name",
        "table_name",
        F.col("mode_tobe").alias("load_mode"),
        F.col("incremental_tobe").alias("incremental"),
        file_limit.alias("files_to_process"),
        F.lit("").alias("last_path"),
        F.when(file_limit == 1, F.coalesce("file_count", F.lit(0)) + 1)
        .otherwise(2)
        .alias("runs"),
    )
    numbered = with_global_row_number(actions, ["table_name", "source_name"])
    first_positions = (
        numbered.groupBy("table_name")
        .agg(F.min("position").alias("_first"))
        .select("_first")
    )
    return (
        numbered.join(first_positions, F.col("position") == F.col("_first"), "left")
        .withColumn("clears_table", F.col("_first").isNotNull())
        .drop("_first")
    )


def find_coverage_gaps(
    sources: DataFrame, table_stats: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the tables missing files, an ingest source or a catalog entry, listing which in ``gaps``."""
    table_references = union_all(
        [
            files.select("table_name", "object_key"),
            sources.select("table_name", "source_name"),
            table_stats.select(
                "table_name", "row_count", F.lit(True).alias("in_catalog")
            ),
        ]
    )
    gaps = F.concat_ws(
        ",",
        F.when(F.col("file_count") == 0, "no_files"),
        F.when(F.col("source_count") == 0, "no_source"),
        F.when(~F.col("has_stats"), "no_stats"),
    )
    return (
        table_references.groupBy("table_name")
        .agg(
            F.count("object_key").alias("file_count"),
            F.count("source_name").alias("source_count"),
            (F.count("in_catalog") > 0).alias("has_stats"),
            F.max("row_count").alias("row_count"),
        )
        .withColumn("gaps", gaps)
        .filter(F.col("gaps") != "")
    )
