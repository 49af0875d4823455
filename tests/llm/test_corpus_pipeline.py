from collections import Counter

import corpus_pipeline
from innflow.workspace import materialize_as_parquet
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    split,
    with_conflicting_columns,
)
from tests.support import collect_rows

# Fake credential, used only for this test.
TOKEN = "3f9a61c07be24d58a1c6e09b7d42f83a5c10e6b9"


def test_each_stage_transforms_edge_case_rows(spark):
    long_text = prose(20, 3000)
    extra_rows = [
        (20, long_text, "en", "books"),
        (21, f"{long_text} more", "en", "web"),
        (22, "### ".join(split(prose(22, 90))), "en", "web"),
        (23, f'{prose(23, 60)} token = "{TOKEN}" {prose(24, 60)}', "en", "books"),
    ]
    docs = source_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + extra_rows)
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == source_df.dtypes
        docs = materialize_as_parquet(stage(spark, docs, ""), name)
        stage_outputs.append(collect_rows(docs))
    filtered, deduplicated, redacted, mixed, packed = stage_outputs

    assert [row[0] for row in filtered if row[0] in range(99)] == [
        6,
        7,
        7,
        8,
        8,
        20,
        21,
        23,
    ]
    assert [row[0] for row in deduplicated if row[0] in range(99)] == [6, 7, 8, 20, 23]
    [redacted_row] = set(redacted) - set(deduplicated)
    assert redacted_row[:2] == (23, extra_rows[3][1].replace(TOKEN, "[REDACTED]"))
    assert redacted_row[4] == len(redacted_row[1])
    assert set(mixed) <= set(redacted) and mixed.count(redacted_row) == 3
    assert Counter(row[0] for row in packed if row[1] == 0) == Counter(
        row[0] for row in mixed
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
