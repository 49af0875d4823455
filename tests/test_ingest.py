"""Tests for landing folder reads, load reconciliation and exactly-once file ingestion."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from innflow.operators.ingestion import data_lines
from innflow.operators.reconciliation import Tolerance, flag_reloads, load_fractions
from innflow.operators.routing import route_files
from innflow.plans.ingest import IngestJob, ParsedLineTables
from innflow.plans.reconcile import ReconciliationJob
from innflow.queries.settings import LAYOUT
from innflow.sources.files import LandingFolder
from innflow.sources.raw_lines import RawLineTable
from innflow.sources.tables import Warehouse
from tests.support import list_parquet_files, create_df, collect_rows, stopping_at

SOURCE_CONFIG_SCHEMA = """
    source_name string, table_name string, load_mode string, mode_tobe string, incremental boolean,
    incremental_tobe boolean, files_to_process int, last_path string
"""


def key(file_name, system="CRM", environment="prod"):
    return f"Landing/dx_{system}_{environment}_Landing/{file_name}"


def source(name, table, mode="append", limit=None, cursor=None):
    return (
        name,
        f"db_raw.{table}",
        mode,
        mode,
        True,
        True,
        limit,
        cursor and key(cursor),
    )


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that writes files by object key to one folder and returns a new LandingFolder."""

    def write_files(contents_by_key, **options):
        for object_key, text in contents_by_key.items():
            path = tmp_path / "bucket" / object_key
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(text.encode())
        return LandingFolder(spark, str(tmp_path / "bucket"), **options)

    return write_files


def read_table_contents(job):
    lines_by_table = {}
    for table, line in collect_rows(job.lines.read(), "table_name", "line"):
        lines_by_table.setdefault(table.removeprefix("db_raw."), []).append(line)
    return lines_by_table


@pytest.mark.parametrize("piece_bytes", [1, 4, 1_000])
def test_reads_all_files_and_lines_for_any_split_size(land, piece_bytes):
    files = {
        key("A_1.csv"): "head\r\nzoë\r\n\r\na line longer than a piece\nx\ry\nunended",
        "top 5%/_hidden.gz": "a\n",
        "deep/er/.empty": "",
        "a:b[1]*.csv": "\n\n",
    }
    landing = land(files, piece_bytes=piece_bytes)
    expected = zip(
        files,
        (len(text.encode()) for text in files.values()),
        [6, 1, 0, 2],
        strict=True,
    )
    inventory_df = landing.inventory().filter("last_modified IS NOT NULL")
    assert collect_rows(
        inventory_df, "object_key", "size_bytes", "linecount"
    ) == sorted(expected)

    routed_df = (
        route_files(landing.listing(), LAYOUT)
        .select("object_key", "table_name")
        .dropna()
    )
    lines = collect_rows(
        data_lines(landing.texts(routed_df), LAYOUT), "line_order", "line"
    )
    assert lines == list(
        enumerate(["zoë", "", "a line longer than a piece", "x\ry", "unended"], 2)
    )


def test_skewed_folder_is_read_evenly_across_tasks(spark, land):
    folders = ["hot" if n % 3 == 0 else f"cold/{n % 20}" for n in range(1_800)]
    files = {
        f"{folder}/{n}.csv": "line\n" * (n % 5) for n, folder in enumerate(folders)
    }
    landing = land(files)
    line_counts = sorted((name, text.count("\n")) for name, text in files.items())
    assert collect_rows(landing.inventory(), "object_key", "linecount") == line_counts

    rows = collect_rows(landing.texts(), "object_key", F.spark_partition_id())
    partition_ids = [
        partition_id for name, partition_id in rows if name.startswith("hot/")
    ]
    files_per_task = len(partition_ids) / spark.sparkContext.defaultParallelism
    assert (
        len(partition_ids) == 600
        and max(map(partition_ids.count, partition_ids)) < 1.5 * files_per_task + 10
    )


def test_route_files_assigns_table_or_skip_reason(spark):
    routes = {
        key("SEU_FACT_SALES_3_2024_20240401_001.csv"): (
            "db_raw.fact_sales",
            None,
            False,
        ),
        key("FACT_SALES_IL_001.csv"): ("db_raw.fact_sales", None, True),
        key("DIM_ILLNESS_001.csv"): ("db_raw.dim_illness", None, False),
        key("User_data_20240401.csv", "POLL"): ("db_raw.User_data", None, False),
        key("prices.csv", "PRICE"): ("db_raw.price_list_in", None, False),
        key("REPORT_001.csv", "BI"): ("db_raw.report", None, False),
        key("users.csv", "POLL"): (None, "empty_name", False),
        key("report.csv", "BI"): (None, "excluded_source", False),
        key("report.csv"): (None, "unknown_source", False),
        key("A_1.csv", environment="test"): (None, "non_production", False),
        "Landing/manual/A_1.csv": (None, "unknown_directory", False),
    }
    routed_df = route_files(
        create_df(spark, "object_key string", [(path,) for path in routes]), LAYOUT
    )
    actual = collect_rows(
        routed_df, "object_key", "table_name", "skip_reason", "initial_load"
    )
    assert {row[0]: row[1:] for row in actual} == routes


def test_tolerance_bounds_are_inclusive(spark):
    cases = [
        (102, 2, 97, ["loaded_short"]),
        (102, 2, 98, []),
        (102, 2, 100, []),
        (102, 2, 101, ["loaded_over"]),
        (2, 2, 5, ["rows_without_lines"]),
        (2, 2, 0, []),
        (None, None, 5, []),
    ]
    counts_schema = (
        "last_file_linecount int, linecount int, file_count int, row_count int"
    )
    rows = [(*source("s", "a"), None, *case) for case in cases]
    sources_df = create_df(
        spark, f"{SOURCE_CONFIG_SCHEMA}, {counts_schema}, wanted array<string>", rows
    )
    flagged_df = flag_reloads(load_fractions(sources_df, LAYOUT), Tolerance())
    for expected, reasons, needs_reload in collect_rows(
        flagged_df, "wanted", "reload_reasons", "needs_reload"
    ):
        assert (reasons, needs_reload) == (expected, bool(expected))


FILES = {
    key(f"{table}_{number}.csv"): f"head\n{table.lower()}{number}\n"
    for table in "ABC"
    for number in (1, 2, 3)
}


def test_incremental_load_is_exactly_once_across_restarts(spark, warehouse, land):
    sources = [
        source("two at a time", "a", limit=2),
        source("replacing", "b", "replace_on_new_data", limit=1),
        source("up to date", "c", "replace", cursor="C_9.csv"),
    ]

    def create_job(new_files):
        job = IngestJob(warehouse, land(new_files), LAYOUT)
        job.register(create_df(spark, SOURCE_CONFIG_SCHEMA, sources))
        return job

    job = create_job(FILES)
    job.lines.load(
        create_df(spark, "table_name string, line string", [("db_raw.c", "old")])
    )
    with stopping_at(job.sources, "merge"):
        job.load_new_files()
    assert collect_rows(job.sources.read(), "last_path") == [
        (key("C_9.csv"),),
        (None,),
        (None,),
    ]

    create_job(
        {key("A_0.csv"): "head\nlanded behind the stopped run\n"}
    ).load_new_files()
    assert read_table_contents(job) == {"a": ["a1", "a2"], "b": ["b1"], "c": ["old"]}

    summary_df = create_job({key("B_1a.csv"): "header only\n"}).load_new_files()
    assert read_table_contents(job) == {"a": ["a1", "a2", "a3"], "c": ["old"]}
    assert collect_rows(summary_df.drop("table_name")) == [
        ("replacing", 1, 2, 0, key("B_1a.csv")),
        ("two at a time", 1, 0, 1, key("A_3.csv")),
        ("up to date", 0, 0, 0, key("C_9.csv")),
    ]


def test_load_until_idle_matches_repeated_runs_after_interruption(
    spark, tmp_path, land
):
    sources = [
        source("slow appender", "a", limit=1),
        source("replacer", "a", "replace", limit=2),
        source("quick appender", "b"),
        source("late replacer", "b", None, limit=1, cursor="B_1.csv"),
        source("alone", "c", limit=2),
    ]
    landing = land(FILES)
    stepwise_job, bulk_job = (
        IngestJob(Warehouse(spark, tmp_path / name), landing, LAYOUT) for name in "xy"
    )
    for job in (stepwise_job, bulk_job):
        job.register(create_df(spark, SOURCE_CONFIG_SCHEMA, sources))
    for _ in range(3):
        stepwise_job.load_new_files()
    with stopping_at(bulk_job.sources, "merge"):
        bulk_job.load_until_idle()
    assert bulk_job.load_until_idle().count() == 0
    expected = {"a": ["a2", "a3", "a3"], "b": ["b3"], "c": ["c1", "c2", "c3"]}
    assert (
        read_table_contents(bulk_job) == read_table_contents(stepwise_job) == expected
    )
    assert collect_rows(bulk_job.sources.read()) == collect_rows(
        stepwise_job.sources.read()
    )


def test_truncation_job_count_is_independent_of_table_count(spark, warehouse):
    raw_lines = RawLineTable(warehouse)
    job_counts = []
    lines_df = spark.range(2000).selectExpr(
        "concat('table', id) AS table_name", "'old' AS line", "id"
    )
    raw_lines.load(lines_df.drop("id"))
    for num_tables in (5, 1500):
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"clear-{num_tables}")
        raw_lines.load(
            lines_df.drop("id").limit(0), lines_df.filter(f"id < {num_tables}")
        )
        job_counts.append(
            len(
                spark.sparkContext.statusTracker().getJobIdsForGroup(
                    f"clear-{num_tables}"
                )
            )
        )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (job_counts, raw_lines.read().count()) == ([1, 1], 500)


def test_reload_is_idempotent_and_affects_only_flagged_tables(spark, warehouse, land):
    misconfigured_source = (
        "no files",
        "db_raw.d",
        "replace",
        "append",
        False,
        True,
        7,
        "gone",
    )
    append_sources = [source("one", "a"), source("two", "a"), source("fine", "c")]
    replace_source = source("last", "b", "replace", cursor="B_1.csv")
    sources_df = create_df(
        spark,
        SOURCE_CONFIG_SCHEMA,
        [*append_sources, replace_source, misconfigured_source],
    )
    row_counts = [("db_raw.a", 1), ("db_raw.b", 9), ("db_raw.c", 3)]
    stats_df = create_df(spark, "table_name string, row_count bigint", row_counts)
    landing = land(FILES)
    job = IngestJob(warehouse, landing, LAYOUT)
    job.register(sources_df)
    existing_rows = [(f"db_raw.{table}", "old") for table in "abcd"]
    job.lines.load(create_df(spark, "table_name string, line string", existing_rows))

    files_before = list_parquet_files(job.lines.storage.path)
    actions = ReconciliationJob(sources_df, stats_df, landing, LAYOUT).store_actions(
        warehouse
    )
    assert list_parquet_files(job.lines.storage.path) == files_before
    for _ in range(2):
        job.reload(actions)
        assert read_table_contents(job) == {
            "a": ["a1", "a2", "a3"],
            "b": ["b3"],
            "c": ["old"],
        }
    assert collect_rows(
        job.sources.read(), "source_name", "load_mode", "incremental", "last_path"
    ) == [
        ("fine", "append", True, None),
        ("last", "replace", True, key("B_3.csv")),
        ("no files", "append", True, ""),
        ("one", "append", True, key("A_3.csv")),
        ("two", "append", True, key("A_3.csv")),
    ]

    # Using actual row counts, only the table with incorrect statistics is still missing rows.
    reconciliation = ReconciliationJob(
        job.sources.read(), job.row_counts(), landing, LAYOUT
    )
    assert collect_rows(
        reconciliation.sources.filter("needs_reload"), "table_name"
    ) == [("db_raw.c",)]


def test_report_applies_tolerance_and_table_filter_and_lists_skipped_files(
    spark, warehouse, land
):
    sources_df = create_df(
        spark, SOURCE_CONFIG_SCHEMA, [source("one", "a"), source("two", "b")]
    )
    stats_df = create_df(
        spark, "table_name string, row_count bigint", [("db_raw.a", 2)]
    )
    landing = land(FILES | {"stray.txt": ""})
    lenient_job = ReconciliationJob(
        sources_df, stats_df, landing, LAYOUT, Tolerance(low=0.5), ["db_raw.a"]
    )
    report_df = lenient_job.store_report(warehouse)
    assert collect_rows(report_df, "source_name", "needs_reload") == [("one", False)]
    skipped_df = warehouse.table("skipped_files").read()
    assert collect_rows(skipped_df) == [("stray.txt", None, "unknown_directory")]
    assert not (Path(warehouse.root) / "raw_lines").exists()


def test_parses_valid_lines_and_quarantines_malformed_lines(warehouse, land):
    # The last three lines are intentionally malformed.
    lines = ["head", 'R1,2024-02-29,-2,0.50,"a, ""b"""', "R2,2024-01-01,1,1.00,"]
    malformed = ["", "R3,2023-02-29,1,1.00,", "head"]
    parsed_tables = ParsedLineTables(warehouse)
    parsed_tables.replace(
        land({key("A_1.csv"): "\r\n".join(lines + malformed)}), LAYOUT
    )
    rows = collect_rows(
        parsed_tables.rows(), "ref", "booked_on", "quantity", "amount", "note"
    )
    assert [tuple(map(str, row)) for row in rows] == [
        ("R1", "2024-02-29", "-2", "0.50", 'a, "b"'),
        ("R2", "2024-01-01", "1", "1.00", ""),
    ]
    assert collect_rows(parsed_tables.quarantine(), "line_order", "line") == list(
        enumerate(malformed, 4)
    )
