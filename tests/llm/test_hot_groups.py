"""Data skew tests: duplicates making up a third of the corpus must not overload a task or bias results."""

import re
from collections import Counter

import pytest

from innflow.llm.mixing import CorpusMix
from innflow.llm.near_copies import drop_near_duplicates, find_near_duplicate_groups
from innflow.llm.quality import drop_low_quality
from innflow.llm.queries import weigh_in_turn
from innflow.workspace import materialize_as_parquet
from tests.llm.corpus import documents, prose
from tests.support import get_executed_plan, collect_rows

WORD_COUNT = 40
OTHER_DOC_COUNT = 2000
REPEAT_COUNT = 1000


@pytest.fixture(scope="module")
def docs(spark):
    unique_rows = [
        (n, prose(n, WORD_COUNT), "en", "abc"[n % 3]) for n in range(OTHER_DOC_COUNT)
    ]
    duplicate_rows = [
        (None, prose(OTHER_DOC_COUNT, WORD_COUNT), "en" if n % 2 else "de", "b")
        for n in range(REPEAT_COUNT)
    ]
    return materialize_as_parquet(
        documents(spark, unique_rows + duplicate_rows).repartition(8), "hot-group"
    )


@pytest.fixture(autouse=True)
def as_on_a_cluster(configure):
    """Simulate cluster scale: disable auto-broadcast and lower AQE thresholds so skewed partitions split."""
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def test_quality_filter_does_not_shuffle(docs):
    filtered_df = drop_low_quality(docs)
    assert "Exchange" not in get_executed_plan(filtered_df)
    assert filtered_df.count() == OTHER_DOC_COUNT + REPEAT_COUNT


def test_duplicates_are_dropped_before_text_is_shuffled(docs):
    deduplicated_df = drop_near_duplicates(docs)
    assert re.search(
        r"Exchange hashpartitioning\(row_id.*\n.*partial_first",
        get_executed_plan(deduplicated_df),
    )
    assert collect_rows(deduplicated_df, "doc_id") == [
        (n,) for n in [*range(OTHER_DOC_COUNT), None]
    ]
    assert find_near_duplicate_groups(docs).count() == OTHER_DOC_COUNT + REPEAT_COUNT


def test_mix_spreads_copies_across_duplicates_and_meets_source_targets(docs):
    mix = CorpusMix(docs, weigh_in_turn)
    plan = collect_rows(mix.plan(), "doc_id", "source", "target", "taken", "copies")
    for source, target in {row[1:3] for row in plan}:
        assert (
            abs(sum(row[3] for row in plan if row[1] == source) - target) < WORD_COUNT
        )
    assert {row[4] for row in plan if row[0] is None} == {0, 1}
    planned_counts = Counter(row[:2] for row in plan for _ in range(row[4]))
    assert Counter(collect_rows(mix.documents(), "doc_id", "source")) == planned_counts
