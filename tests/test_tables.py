"""Tests for table appends, overwrites and merges, and the shared directory that can store them."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from innflow.operators import sizing
from innflow.operators.branches import BRANCH_COLUMN
from innflow.operators.versions import latest_per_key
from innflow.sources import layers
from innflow.sources.entity_tables import EntityTable
from innflow.sources.evolution import SchemaConflictError
from innflow.sources.snapshots import scan_json_snapshots, write_json_snapshots
from innflow.sources.tables import InputTables, MissingTable, Table
from innflow.workspace import CHECKPOINT_SETTING, materialize, get_shared_folder
from tests.support import (
    at,
    list_parquet_files,
    get_executed_plan,
    create_df,
    collect_rows,
)


@pytest.fixture
def by_branch(spark, warehouse):
    table = warehouse.table("stays", partition_by=["branch"])
    table.append(stays(spark, [("007", 1), ("a/b 5%", 2), ("", 3)]))
    return table


def stays(spark, rows):
    return create_df(spark, "branch string, n int", rows)


def make_failing_df(df):
    """Return a DataFrame with the same schema that fails at execution time."""
    return df.repartition(2).filter(F.assert_true(F.spark_partition_id() < 0).isNull())


def test_partition_values_round_trip(by_branch):
    assert collect_rows(by_branch.read()) == [("", 3), ("007", 1), ("a/b 5%", 2)]
    for branch, n in collect_rows(by_branch.read()):
        assert collect_rows(by_branch.read_partition(branch=branch)) == [(branch, n)]


def test_replace_partitions_preserves_other_partitions(spark, by_branch):
    untouched_files = list_parquet_files(f"{by_branch.path}/branch=007")
    by_branch.replace_partitions(stays(spark, [("new", 9), ("a/b 5%", 8), ("", 7)]))
    assert collect_rows(by_branch.read()) == [
        ("", 7),
        ("007", 1),
        ("a/b 5%", 8),
        ("new", 9),
    ]
    assert list_parquet_files(f"{by_branch.path}/branch=007") == untouched_files


def test_replace_branches_clears_listed_branches_without_rows_and_preserves_others(
    spark, warehouse
):
    table = EntityTable(warehouse, "Stays")
    table.append(
        stays(spark, [("007", 1), ("a/b 5%", 2), ("", 3)]).toDF(BRANCH_COLUMN, "n")
    )
    replacement_df = stays(spark, [("new", 9)]).toDF(BRANCH_COLUMN, "n")
    table.replace_branches(replacement_df, ["new", "a/b 5%", "", "absent"])
    assert collect_rows(table.read()) == [("007", 1), ("new", 9)]


def test_failed_replace_preserves_existing_rows(spark, by_branch):
    original_rows = collect_rows(by_branch.read())
    with pytest.raises(PySparkException):
        by_branch.replace_partitions(make_failing_df(stays(spark, [("007", 9)])))
    with pytest.raises(PySparkException):
        by_branch.replace(make_failing_df(stays(spark, [("007", 9)])))
    assert collect_rows(by_branch.read()) == original_rows


def test_replace_allows_schema_change(spark, by_branch):
    by_branch.replace(create_df(spark, "n string, branch string", [("one", "007")]))
    assert collect_rows(by_branch.read()) == [("one", "007")]


def test_append_evolves_nested_schema_and_preserves_existing_fields(spark, warehouse):
    table = warehouse.table("bills")
    table.append(
        create_df(
            spark, "id int, old string, sum struct<net:int>", [(1, "x", {"net": 5})]
        )
    )
    table.append(
        create_df(
            spark, "sum struct<tax:int>, new string, ID int", [({"tax": 2}, "y", 2)]
        )
    )
    assert table.read().columns == ["id", "old", "sum", "new"]
    assert collect_rows(table.read()) == [
        (1, "x", {"net": 5, "tax": None}, None),
        (2, None, {"net": None, "tax": 2}, "y"),
    ]
    with pytest.raises(SchemaConflictError, match="sum.net is stored as int"):
        table.append(create_df(spark, "sum struct<net:string>", [({"net": "5"},)]))


@pytest.mark.parametrize("partition_by", [[], ["branch"]])
def test_appending_empty_batch_is_noop(spark, warehouse, partition_by):
    table = warehouse.table("stays", partition_by=partition_by)
    table.append(stays(spark, []))
    table.append(stays(spark, []).withColumn("extra", F.lit(1)))
    assert (table.read().columns, list_parquet_files(table.path)) == (
        ["branch", "n"],
        [],
    )


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        Table(spark, tmp_path).replace(spark.range(1))
    assert (tmp_path / "thesis.txt").exists()


def test_warehouse_path_prevents_path_traversal(warehouse):
    path = Path(warehouse.path("..", "a/../../b"))
    assert path.resolve().parent.parent == Path(warehouse.root)


def test_checkpoint_log_returns_latest_entry(warehouse):
    assert warehouse.journal("runs").last() is None
    for index in range(10):
        warehouse.journal("runs").append({"n": index})
        checkpoint_log = warehouse.journal("runs")
        assert (len(checkpoint_log), checkpoint_log.last()) == (index + 1, {"n": index})


get_latest_records = partial(latest_per_key, keys=["id"], order=["version"])


def versions(spark, rows):
    return create_df(spark, "id int, version int", rows)


@pytest.mark.parametrize("broadcast_limit", [0, 10_000])
@pytest.mark.parametrize(
    ("combine", "kept_version"), [(get_latest_records, 5), (None, 4)]
)
def test_merge_upserts_rows(
    spark, warehouse, monkeypatch, broadcast_limit, combine, kept_version
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", broadcast_limit)
    table = warehouse.keyed_table("current", keys=["id"], combine=combine)
    for batch in ([], [(1, 5), (2, 5), (3, 5)], [(1, 6), (2, 4), (4, 1)], []):
        table.merge(versions(spark, batch))
    assert collect_rows(table.read()) == [(1, 6), (2, kept_version), (3, 5), (4, 1)]


@pytest.mark.parametrize("combine", [get_latest_records, None])
def test_small_merge_writes_small_delta_and_reads_with_broadcast_anti_join(
    spark, warehouse, combine
):
    def make_batch(step, version):
        ids_df = spark.range(0, 500_000, step)
        return ids_df.select(
            "id", F.lit(version).alias("version"), F.xxhash64("id").alias("value")
        )

    table = warehouse.keyed_table("current", keys=["id"], combine=combine)
    table.merge(make_batch(1, 1))
    table.merge(make_batch(5_000, 2))
    base_size, delta_size = table.storage.layers().values()
    assert delta_size < 0.05 * base_size
    counts_df = table.read().groupBy("version").count()
    assert collect_rows(counts_df) == [(1, 499_900), (2, 100)]
    assert "LeftAnti, BuildRight" in get_executed_plan(counts_df)


def test_compaction_bounds_layer_count_and_write_amplification():
    layer_sizes, total_rewritten = {}, 0
    for batch_id in range(10_000):
        layer_sizes[batch_id] = 1
        if layers_to_compact := layers.select_layers_to_compact(layer_sizes):
            layer_sizes[batch_id] = sum(
                layer_sizes.pop(name) for name in layers_to_compact
            )
            total_rewritten += layer_sizes[batch_id]
        assert len(layer_sizes) <= 16
    assert total_rewritten < 14 * 10_000


def test_failed_merge_leaves_table_unchanged(spark, warehouse):
    table = warehouse.keyed_table("current", keys=["id"], combine=get_latest_records)
    table.merge(versions(spark, [(1, 1)]), batch_id=0)
    with pytest.raises(PySparkException):
        table.merge(make_failing_df(versions(spark, [(1, 2)])), batch_id=1)
    assert collect_rows(table.read()) == [(1, 1)]

    table.merge(versions(spark, [(1, 2)]), batch_id=1)
    table.merge(versions(spark, [(1, 3)]), batch_id=1)
    assert collect_rows(table.read()) == [(1, 2)]


def test_snapshots_round_trip_and_skip_malformed_lines(spark, tmp_path):
    timestamp = at("2024-09-29 02:30:00.123456")
    rows = [("H1", 'a"\\\n', timestamp), ("H1", "", None), ("007", None, timestamp)]
    records_df = create_df(
        spark, "branch_code string, notes string, landed_at timestamp", rows
    )
    root = tmp_path / "snapshots"
    write_json_snapshots(records_df, str(root), at("2025-01-08"))
    # A synthetic JSON envelope, deliberately truncated.
    (root / "internal_property_code=H1" / "broken.json").write_text(
        '{"data": {"notes": "x'
    )

    snapshots_df = scan_json_snapshots(spark, str(root), records_df.schema)
    assert collect_rows(snapshots_df, "data.*") == collect_rows(records_df)
    assert collect_rows(snapshots_df, "internal_property_code") == [
        ("007",),
        ("H1",),
        ("H1",),
    ]


def test_empty_dataframe_writes_no_snapshot(spark, tmp_path):
    records_df = create_df(spark, "branch_code string", [])
    root = tmp_path / "snapshots"
    write_json_snapshots(records_df, str(root), at("2025-01-08"))
    assert not root.exists()
    assert scan_json_snapshots(spark, str(root), records_df.schema).count() == 0


def test_reads_input_tables_from_catalog(spark):
    spark.range(3).createOrReplaceGlobalTempView("stays")
    inputs = InputTables(spark, "catalog:global_temp")
    assert inputs["stays"].count() == 3
    with pytest.raises(MissingTable, match="absent"):
        inputs["absent"]


def test_checkpoints_are_written_to_shared_directory(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 5
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_directory(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
