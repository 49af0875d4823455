"""Select the files that each ingest source loads and parse their lines into rows.

Each table's files are numbered once in object key order. A source's files are then a range of
file numbers, which avoids joining a source to files that it does not load.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.functions.columns import is_true, zero_if_null
from innflow.functions.lines import line_count, split_lines
from innflow.functions.text import is_full_match
from innflow.functions.times import parse_date_text
from innflow.operators.ordering import explode_range, with_running_totals
from innflow.operators.reconciliation import APPEND
from innflow.operators.routing import LandingLayout
from innflow.operators.shaping import union_all
from innflow.operators.sizing import prepare_for_skew_join
from innflow.operators.versions import latest_per_key
from innflow.workspace import materialize

# The fields of a data line: ref, booked_on, quantity, amount, and a plain or quoted note.
LINE_FIELD_PATTERNS = (
    r"[^,]++",
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    r"-?[0-9]{1,9}",
    r"-?[0-9]{1,9}\.[0-9]{2}",
    r'(?:[^,"]*+|"(?:[^"]++|"")*+")',
)

BYTES_PER_WRITER = 64 << 20


def is_append_mode(mode_column: str = "load_mode") -> Column:
    """Return whether a source appends to its table. Any other mode, including null, overwrites it."""
    return F.col(mode_column).eqNullSafe(APPEND)


def cursor() -> Column:
    """Return the key after which files are pending. If ``last_path`` is null, all files are pending."""
    return F.coalesce("last_path", F.lit(""))


def _with_file_count(sources: DataFrame, files: DataFrame) -> DataFrame:
    file_counts = files.groupBy("table_name").agg(F.count("*").alias("file_count"))
    joined = sources.join(prepare_for_skew_join(file_counts), "table_name", "left")
    return joined.withColumns(zero_if_null("file_count"))


def _max_files_per_run() -> Column:
    """Return a source's file limit per run. A limit that is null or below 1 allows all files."""
    limit = F.col("files_to_process")
    return F.when(limit >= 1, limit).otherwise(F.greatest("file_count", F.lit(1)))


def build_reload_schedule(sources: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per source and run of a full reload, including the final run with no files."""
    numbered_files = with_running_totals(
        files.select("table_name", "object_key", "data_lines"),
        "table_name",
        ["object_key"],
        file_no=F.lit(1),
        lines_so_far=F.col("data_lines"),
    )
    last_run = F.ceil(F.col("file_count") / _max_files_per_run()) + 1
    runs = explode_range(_with_file_count(sources, files), "run_no", F.lit(1), last_run)

    def cumulative_file_count(run_no: Column) -> Column:
        return F.least(run_no * _max_files_per_run(), F.col("file_count"))

    row_count = F.when(is_append_mode("mode_tobe"), F.col("lines_so_far")).otherwise(
        F.col("data_lines")
    )
    return (
        runs.withColumn("file_no", cumulative_file_count(F.col("run_no")))
        .join(numbered_files, ["table_name", "file_no"], "left")
        .select(
            "source_name",
            "run_no",
            (F.col("file_no") - cumulative_file_count(F.col("run_no") - 1)).alias(
                "files_taken"
            ),
            F.coalesce("object_key", F.lit("")).alias("last_path"),
            F.coalesce(row_count, F.lit(0)).alias("rows_after"),
        )
    )


def _locate_cursors(
    sources: DataFrame, files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the sources with their cursor position in ``passed``, and the files with ``file_no``.

    Cursors are sorted together with their table's files. The running file count then gives each
    cursor's position, even if the file that it refers to no longer exists.
    """
    is_file = F.col("source_name").isNull()
    source_columns = [
        "source_name",
        "table_name",
        "load_mode",
        "file_count",
        "files_per_run",
    ]
    cursors = (
        _with_file_count(sources, files)
        .withColumn("files_per_run", _max_files_per_run())
        .select(*source_columns, cursor().alias("object_key"))
    )
    combined = union_all(
        [files.select("table_name", "object_key", "size_bytes"), cursors]
    )
    order = ["object_key", F.asc_nulls_first("source_name")]
    numbered = materialize(
        with_running_totals(combined, "table_name", order, file_no=is_file.cast("int"))
    )
    return (
        numbered.filter(~is_file).select(
            *source_columns, F.col("file_no").alias("passed")
        ),
        numbered.filter(is_file).select(
            "table_name", "file_no", "object_key", "size_bytes"
        ),
    )


def _select_file_range(
    sources: DataFrame, files: DataFrame, first: Column, last: Column
) -> DataFrame:
    file_numbers = explode_range(sources, "file_no", first, last)
    return file_numbers.join(files, ["table_name", "file_no"]).drop("file_no")


def select_next_files(sources: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per source and file in its next run, with the ``files_left`` after that run."""
    sources, files = _locate_cursors(sources, files)
    last_file_no = F.least(
        F.col("passed") + F.col("files_per_run"), F.col("file_count")
    )
    sources = sources.withColumn("files_left", F.col("file_count") - last_file_no)
    return _select_file_range(sources, files, F.col("passed") + 1, last_file_no)


def plan_runs_until_idle(
    sources: DataFrame, files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute the result of running all sources until no files are pending, without running them.

    Returns two DataFrames: the sources that have pending files, with their ``runs``,
    ``files_taken`` and ``new_last_path``, and one row per source and file whose lines remain in
    the table at the end. A table's final overwrite always loads its last file, and preserves the
    rows appended in that run or later.
    """
    sources, files = _locate_cursors(sources, files)
    pending_count = F.col("file_count") - F.col("passed")
    last_file_no = F.col("file_count")
    active_sources = sources.filter(pending_count > 0).withColumns(
        {
            "files_taken": pending_count,
            "runs": F.ceil(pending_count / F.col("files_per_run")),
        }
    )
    overwrites_by_table = active_sources.filter(~is_append_mode()).groupBy("table_name")
    final_overwrites = overwrites_by_table.agg(
        F.max(F.struct("runs", "source_name")).alias("final")
    )
    retained_sources = active_sources.join(
        prepare_for_skew_join(final_overwrites), "table_name", "left"
    ).filter(is_append_mode() | (F.col("source_name") == F.col("final.source_name")))
    overwritten_count = F.coalesce(F.col("final.runs") - 1, F.lit(0)) * F.col(
        "files_per_run"
    )
    first_file_no = F.when(
        is_append_mode(), F.col("passed") + overwritten_count + 1
    ).otherwise(last_file_no)
    cursor_lookup = files.drop("size_bytes").toDF(
        "table_name", "file_count", "new_last_path"
    )
    updated_sources = active_sources.join(cursor_lookup, ["table_name", "file_count"])
    return updated_sources, _select_file_range(
        retained_sources, files, first_file_no, last_file_no
    )


def compute_table_totals(lines: DataFrame) -> DataFrame:
    """Return each raw table's row count, distinct file count and text length in code points."""
    return lines.groupBy("table_name").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("object_key").alias("file_count"),
        F.sum(F.length("line")).alias("text_length"),
    )


def with_replace_flag(selected_files: DataFrame) -> DataFrame:
    """Add ``replaces``, true on at most one row per table: the last file of its overwriting sources."""
    keys = ["table_name", "object_key", "source_name"]
    latest_files = latest_per_key(
        selected_files.filter(~is_append_mode()).select(*keys), keys[:1], keys[1:]
    )
    return selected_files.join(
        latest_files.withColumn("replaces", F.lit(True)), keys, "left"
    )


def summarize_run(
    sources: DataFrame, file_texts: DataFrame, layout: LandingLayout
) -> DataFrame:
    """Return each source's file and row counts and new cursor after reading ``select_next_files``."""
    is_first_chunk = F.col("piece_offset") == 0
    header_lines = F.when(is_first_chunk, layout.header_lines()).otherwise(0)
    totals = file_texts.groupBy("source_name").agg(
        F.count_if(is_first_chunk).alias("files_taken"),
        F.max("files_left").alias("files_left"),
        F.sum(
            F.greatest(line_count(F.col("file_text")) - header_lines, F.lit(0))
        ).alias("rows_read"),
        F.max("object_key").alias("new_last_path"),
    )
    return (
        sources.select("source_name", "table_name", "last_path")
        .join(totals, "source_name", "left")
        .withColumns(zero_if_null("files_taken", "files_left", "rows_read"))
        .withColumn("new_last_path", F.coalesce("new_last_path", "last_path"))
        .drop("last_path")
    )


def with_writer_count(files: DataFrame) -> DataFrame:
    """Add ``writers``, the number of tasks to salt each table's files across, based on total size."""
    writer_count = F.floor(F.sum("size_bytes") / BYTES_PER_WRITER) + 1
    counts = files.groupBy("table_name").agg(
        F.greatest(writer_count, F.lit(1)).alias("writers")
    )
    return files.join(prepare_for_skew_join(counts), "table_name")


def data_lines(file_texts: DataFrame, layout: LandingLayout) -> DataFrame:
    """Explode production files into one row per data ``line``, with its line number in ``line_order``."""
    return (
        file_texts.select(
            "*", F.posexplode(split_lines(F.col("file_text"))).alias("_index", "line")
        )
        .withColumn("line_order", F.col("lines_before") + F.col("_index") + 1)
        .filter(F.col("line_order") > layout.header_lines())
        .drop("_index", "piece_offset", "lines_before", "file_text")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the ``is_good`` validity flag and the typed fields, which are null for invalid lines."""
    ref, booked_on, quantity, amount, note = (
        F.get("_fields", n) for n in range(len(LINE_FIELD_PATTERNS))
    )
    is_well_formed = is_full_match(F.col("line"), ",".join(LINE_FIELD_PATTERNS))
    unquoted_note = F.replace(
        F.substr(note, F.lit(2), F.length(note) - 2), F.lit('""'), F.lit('"')
    )
    fields = {
        "ref": ref,
        "booked_on": booked_on.try_cast("date"),
        "quantity": quantity.try_cast("int"),
        "amount": amount.try_cast("decimal(11,2)"),
        "note": F.when(note.startswith('"'), unquoted_note).otherwise(note),
    }
    return (
        lines.withColumn("_fields", F.split("line", ",", len(LINE_FIELD_PATTERNS)))
        .withColumn(
            "is_good", is_true(is_well_formed & parse_date_text(booked_on).isNotNull())
        )
        .withColumns(
            {name: F.when(F.col("is_good"), value) for name, value in fields.items()}
        )
        .drop("_fields")
    )


def summarize_parsed_files(files: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Count valid and invalid lines per file and sum the valid ones. Empty files are included."""
    keys = ["object_key", "table_name"]
    return (
        union_all(
            [
                parsed_lines.select(*keys, "is_good", "quantity", "amount"),
                files.select(*keys),
            ]
        )
        .groupBy(*keys)
        .agg(
            F.count_if("is_good").alias("good_rows"),
            F.count_if(~F.col("is_good")).alias("bad_rows"),
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity_sum"),
            F.coalesce(F.sum("amount"), F.lit(0))
            .cast("decimal(28,2)")
            .alias("amount_sum"),
        )
    )
