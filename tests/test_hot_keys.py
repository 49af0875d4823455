"""Test that operators match brute-force results and spread hot keys across partitions."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from innflow.operators import ordering, sizing, skew
from innflow.operators.components import connected_components
from innflow.operators.quality import flag_duplicates
from innflow.operators.versions import latest_per_key, filter_unseen_ids
from tests.support import at, get_executed_plan, create_df, collect_rows

ROW_COUNT = 24_000


@pytest.fixture(autouse=True)
def as_on_a_cluster(configure):
    """Disable AQE partition coalescing and automatic broadcast joins, which would hide skew."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return rows split evenly between one hot key, null keys and high-cardinality keys."""
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 3 == 1, (F.col("id") % 5003).cast("string")
    )
    return spark.range(ROW_COUNT, numPartitions=32).withColumn("key", key)


def largest_partition_share(df):
    sizes = [
        row_count
        for _, row_count in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(("hot_rows", "max_hot_keys"), [(100, 10), (2, 3)])
def test_duplicate_counts_are_exact_regardless_of_broadcast_keys(
    skewed, monkeypatch, hot_rows, max_hot_keys
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_rows)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    flagged_rows = collect_rows(
        flag_duplicates(skewed, "key"), "key", "key_copies", F.spark_partition_id()
    )

    key_counts = Counter(key for key, _, _ in flagged_rows if key is not None)
    assert len(flagged_rows) == ROW_COUNT
    assert all(count == key_counts[key] for key, count, _ in flagged_rows)
    assert (
        max(Counter(partition_id for _, _, partition_id in flagged_rows).values())
        < ROW_COUNT / 5
    )


def test_global_row_number_is_contiguous_and_spreads_duplicate_keys(skewed):
    numbered_df = ordering.with_global_row_number(
        skewed.select("key"), [F.desc_nulls_last("key")]
    )
    positions, keys = zip(*collect_rows(numbered_df, "position", "key"), strict=True)
    assert positions == tuple(range(1, ROW_COUNT + 1))
    assert list(keys) == sorted(
        keys, key=lambda key: (key is not None, key), reverse=True
    )
    assert largest_partition_share(numbered_df) < 0.2


def test_global_row_number_handles_empty_input(skewed):
    assert (
        ordering.with_global_row_number(skewed.filter("id < 0"), ["key"]).count() == 0
    )


def test_running_totals_accumulate_across_range_partitions(skewed):
    df = skewed.fillna("none")
    totals_df = ordering.with_running_totals(
        df, "key", ["id"], rank=F.lit(1), total=F.col("id")
    )
    groups = defaultdict(list)
    for key, *values in collect_rows(totals_df, "key", "id", "rank", "total"):
        groups[key].append(values)
    for group in groups.values():
        ids, ranks, sums = zip(*group, strict=True)
        assert (ranks, sums) == (tuple(range(1, len(ids) + 1)), tuple(accumulate(ids)))
    partition_sizes = Counter(
        pid for _, pid in collect_rows(totals_df, "total", F.spark_partition_id())
    )
    assert (
        partition_sizes.total() == ROW_COUNT
        and max(partition_sizes.values()) < ROW_COUNT / 4
    )


def test_explode_range_spans_multiple_chunks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "NUMBERS_PER_CHUNK", 4)
    ranges_df = create_df(
        spark, "low int, high int", [(1, 9), (5, 5), (3, 2), (None, 1)]
    )
    exploded_df = ordering.explode_range(ranges_df, "n", F.col("low"), F.col("high"))
    assert collect_rows(exploded_df, "low", "n") == [
        *((1, n) for n in range(1, 10)),
        (5, 5),
    ]


def test_latest_per_key_uses_partial_aggregation(skewed):
    latest_df = latest_per_key(skewed, ["key"], ["id"], versions=F.count("*"))
    assert collect_rows(latest_df.filter("key = 'hot'")) == [
        (ROW_COUNT - 3, "hot", ROW_COUNT // 3)
    ]
    assert "partial_max_by" in get_executed_plan(latest_df)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_anti_join_spreads_hot_key_across_partitions(
    skewed, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    batch_df = skewed.fillna("hot and new")
    target_df = skewed.filter("id < 300").withColumn("loaded", F.lit(at("2025-01-07")))
    unseen_df = filter_unseen_ids(
        batch_df, target_df, ["key"], "loaded", since=at("2025-01-06")
    )

    seen_keys = {key for (key,) in collect_rows(target_df, "key")}
    assert collect_rows(unseen_df) == [
        row for row in collect_rows(batch_df) if row[1] not in seen_keys
    ]
    assert largest_partition_share(unseen_df) < 0.25


def test_aqe_skew_join_applies_when_lookup_is_too_large_to_broadcast(
    skewed, configure, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    lookup_df = sizing.broadcast_if_small(skewed.groupBy("key").count())
    assert "skew=true" in get_executed_plan(
        skewed.fillna("hot").join(lookup_df, "key", "left")
    )


def test_hot_partition_is_written_by_multiple_tasks(skewed):
    rows = collect_rows(
        skew.repartition_for_write(skewed, "key"), "key", F.spark_partition_id()
    )
    assert len({partition_id for key, partition_id in rows if key == "hot"}) > 1


def test_large_dataframe_is_not_broadcast_or_collected(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 700)
    monkeypatch.setattr(sizing, "MAX_CONFIG_ROWS", 10)
    df = spark.range(100)
    for row_count, is_small in ((10, True), (11, False)):
        joined_df = df.join(sizing.broadcast_if_small(spark.range(row_count)), "id")
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_small
        assert joined_df.count() == row_count
        assert sizing.prefilter_by_keys(df, spark.range(row_count), ["id"]).count() == (
            10 if is_small else 100
        )
    assert not sizing.is_broadcastable(
        spark.range(1).withColumn("notes", F.lit("x" * 700))
    )
    with pytest.raises(ValueError, match="more than 10 rules"):
        sizing.collect_config(df, "rules")


def brute_force_components(edges):
    components = {}
    for left, right in edges:
        if None not in (left, right) and left != right:
            merged = components.get(left, {left}) | components.get(right, {right})
            components.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in components.values()}


def generate_random_edges(num_edges, num_nodes):
    randrange = random.Random(num_edges).randrange
    return [(randrange(num_nodes), randrange(num_nodes)) for _ in range(num_edges)]


GRAPHS = {
    "ascending chain": list(pairwise(range(2_000))),
    "hub with legs": [edge for n in range(1, 700) for edge in ((0, n), (n, -n))],
    "sparse": generate_random_edges(1_200, 2_000),
    "dense": generate_random_edges(3_000, 400),
    "loops, repeats and nulls": [(1, 1), (2, 3), (3, 2), (2, 3), (4, None)],
    "empty": [],
}


@pytest.mark.parametrize("graph", GRAPHS)
def test_connected_components_match_brute_force(spark, graph):
    edges_df = create_df(spark, "left bigint, right bigint", GRAPHS[graph])
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        connected_components(edges_df, edges_per_task=200)
    ):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == brute_force_components(
        GRAPHS[graph]
    )
