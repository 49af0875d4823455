"""Test that response bodies are parsed in bounded memory. All bodies are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from innflow.operators import responses
from tests.support import collect_rows

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def as_in_a_new_session(spark):
    spark.conf.unset(ARROW_BATCH_SETTING)
    yield
    spark.conf.unset(ARROW_BATCH_SETTING)


def bills(spark, num_rows, notes_length):
    body = F.format_string(
        '{"Bills":[{"Id":"%d","Notes":"%s"}]}', "id", F.repeat(F.lit("x"), notes_length)
    )
    columns = {"entity": F.lit("Bills"), "http_status": F.lit(200), "body": body}
    return spark.range(num_rows, numPartitions=1).withColumns(columns)


def test_arrow_batch_size_is_bounded(spark, monkeypatch):
    @F.arrow_udf("readable boolean, records array<bigint>")
    def measure_batch_bytes(bodies: pa.Array) -> pa.Array:
        return pa.array([{"readable": True, "records": [bodies.nbytes]}] * len(bodies))

    monkeypatch.setattr(
        responses, "split_document", lambda body, *_: measure_batch_bytes(body)
    )
    batch_sizes = collect_rows(
        responses.parse_responses(bills(spark, 200, 100_000)), F.col("records")[0]
    )
    assert len(batch_sizes) == 200 and max(batch_sizes)[0] < 5 << 20


def test_body_larger_than_batch_limit_is_not_truncated(spark):
    parsed_df = responses.parse_responses(bills(spark, 3, 6 << 20))
    notes = F.get_json_object(F.col("records")[0], "$.Notes")
    assert collect_rows(parsed_df, "outcome", F.length(notes)) == [("ok", 6 << 20)] * 3


def test_configured_batch_size_is_not_overridden(spark):
    spark.conf.set(ARROW_BATCH_SETTING, "32m")
    assert collect_rows(
        responses.parse_responses(bills(spark, 1, 5)), "record_count"
    ) == [(1,)]
    assert spark.conf.get(ARROW_BATCH_SETTING) == "32m"
