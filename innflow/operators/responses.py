"""Parse raw API responses from the hotel system.

Records are the objects in the array keyed by the entity name. A response yields records only if
its status is 200 and its entire body is a single JSON object, so a truncated body is never
partially loaded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.functions.columns import explode_structs
from innflow.functions.documents import JSON_OBJECT_TYPE, json_type, split_document
from innflow.functions.text import concat_sorted_distinct
from innflow.operators.entities import Entity
from innflow.operators.versions import latest_per_key
from innflow.session import limit_arrow_batches
from innflow.tasks import ship_package

HTTP_OK = 200

_ORIGIN = ("response_id", "branch_code", "landed_at")


def is_successful() -> Column:
    """Return whether the HTTP status is 200. Timeouts have a null status and count as failures."""
    return F.col("http_status").eqNullSafe(HTTP_OK)


def _with_records(
    responses: DataFrame, body: Column, verbatim: bool = False
) -> DataFrame:
    """Add ``readable`` and ``records``, using a generator so each body is split only once."""
    ship_package(responses.sparkSession)
    limit_arrow_batches(responses.sparkSession)
    return responses.select(
        "*", explode_structs([split_document(body, F.col("entity"), verbatim)])
    )


def raw_records(responses: DataFrame, verbatim: bool = False) -> DataFrame:
    """Explode responses of any entity into JSON ``record`` rows with a 1-based ``position``."""
    return (
        _with_records(responses.filter(is_successful()), F.col("body"), verbatim)
        .select("entity", *_ORIGIN, F.posexplode("records").alias("position", "record"))
        .withColumn("position", F.col("position") + 1)
    )


def parse_declared_fields(records: DataFrame, entity: Entity, *kept: str) -> DataFrame:
    """Parse each JSON ``record`` with the entity's schema, keeping the response metadata.

    Field names are case-sensitive. Fields that are missing or cannot be cast are null.
    """
    typed_record = (
        F.parse_json("record").try_cast(entity.json_schema).cast(entity.schema)
    )
    return records.select(explode_structs([typed_record]), *_ORIGIN, *kept)


def parse_entity_records(responses: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per record of the entity, parsed with ``parse_declared_fields``."""
    return parse_declared_fields(
        raw_records(responses.filter(F.col("entity") == entity.name)), entity
    )


def count_document_records(
    documents: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return ``record_count``, ``id_count`` and whether all bodies are ``readable``, per group."""
    record_id = F.try_variant_get(F.parse_json("record"), "$.Id", "string")
    return (
        _with_records(documents, F.col("body"))
        .select(*group_cols, "readable", F.explode_outer("records").alias("record"))
        .groupBy(*group_cols)
        .agg(
            F.every("readable").alias("readable"),
            F.count("record").alias("record_count"),
            F.count_distinct(record_id).alias("id_count"),
        )
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``outcome``, ``record_count`` and ``records`` (JSON strings) to each response."""
    record_count = F.array_size("records")
    outcome = (
        F.when(~is_successful(), "failed")
        .when(~F.col("readable"), "unreadable")
        .when(record_count.isNull(), "missing_key")
        .when(record_count == 0, "empty")
        .otherwise("ok")
    )
    return (
        _with_records(responses, F.when(is_successful(), F.col("body")))
        .withColumn("outcome", outcome)
        .withColumn("record_count", F.coalesce(record_count, F.lit(0)).cast("bigint"))
        .drop("readable")
    )


def explode_parsed_records(parsed_responses: DataFrame, entity: Entity) -> DataFrame:
    """Return the same rows as ``parse_entity_records``, from the output of ``parse_responses``."""
    entity_responses = parsed_responses.filter(F.col("entity") == entity.name)
    return parse_declared_fields(
        entity_responses.withColumn("record", F.explode("records")), entity
    )


def resolve_request_outcomes(parsed_responses: DataFrame) -> DataFrame:
    """Return each request's first successful attempt, or its last attempt if none succeeded.

    Expects the output of ``parse_responses``.
    """
    report_cols = ["branch_code", "entity", "http_status", "outcome", "record_count"]
    precedence = [
        is_successful(),
        F.when(is_successful(), -F.col("attempt")).otherwise(F.col("attempt")),
        -F.col("response_id"),
    ]
    attempts = parsed_responses.select(
        "request_id", "response_id", "attempt", *report_cols
    )
    outcomes = latest_per_key(
        attempts, ["request_id"], precedence, attempts=F.count("*")
    )
    return outcomes.select(
        "request_id",
        "branch_code",
        "entity",
        "attempts",
        "http_status",
        "outcome",
        "record_count",
    )


def is_failed_outcome() -> Column:
    """Return whether ``outcome`` is failed or unreadable, as opposed to a valid empty result."""
    return F.col("outcome").isin("failed", "unreadable")


def profile_json_fields(responses: DataFrame) -> DataFrame:
    """Profile each entity's top-level fields: counts, JSON types and first and last seen times."""
    fields = F.explode(F.parse_json("record").cast(JSON_OBJECT_TYPE))
    return (
        raw_records(responses)
        .select("entity", "landed_at", fields.alias("field_name", "value"))
        .withColumn("json_type", json_type(F.col("value")))
        .groupBy("entity", "field_name")
        .agg(
            F.count("*").alias("present_count"),
            F.count_if(F.col("json_type").isNull()).alias("null_count"),
            concat_sorted_distinct(F.col("json_type")).alias("json_types"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
    )
