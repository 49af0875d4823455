"""Data quality audits for records that the polling jobs miss, duplicate or orphan."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innflow.functions.times import (
    TimeRange,
    epoch_day,
    floor_seconds,
    to_utc_date,
    utc_instant,
)
from innflow.operators.entities import get_entity
from innflow.operators.forms import filter_contactable
from innflow.operators.shaping import union_all


def audit_lookback_window(reservations: DataFrame) -> DataFrame:
    """Count changes per branch and day, and how many a midnight run misses or loads twice.

    A change is missed if it first lands after its day has ended. It is loaded twice if the record
    was also created that day, because both the created and updated extracts return it.
    """
    created_same_day = to_utc_date(utc_instant(F.col("created_utc"))) == F.col(
        "change_day"
    )
    changes = (
        reservations.withColumn(
            "change_day", to_utc_date(utc_instant(F.col("updated_utc")))
        )
        .filter(F.col("change_day").isNotNull())
        .groupBy("branch_code", "change_day", "id", "updated_utc")
        .agg(
            F.min("landed_at").alias("first_landed"),
            F.min(F.when(created_same_day, F.col("landed_at"))).alias(
                "first_landed_as_new"
            ),
        )
    )
    is_missed = to_utc_date(F.col("first_landed")) > F.col("change_day")
    in_both_extracts = F.col("first_landed_as_new") == F.col("first_landed")
    return changes.groupBy("branch_code", "change_day").agg(
        F.count("*").alias("change_count"),
        F.count_if(is_missed).alias("missed_count"),
        F.count_if(~is_missed & in_both_extracts).alias("doubled_count"),
    )


def audit_orphan_records(
    records_by_entity: Mapping[str, DataFrame],
    guests: DataFrame,
    backfill_window: TimeRange,
) -> DataFrame:
    """Count records per entity and branch whose customer was not created in ``backfill_window``.

    Records are pre-aggregated by customer before the join, so a walk-in profile joins only once
    per branch.
    """
    customer_refs = union_all(
        df.select(
            F.lit(name).alias("entity"),
            "branch_code",
            F.col(get_entity(name).column("CustomerId")).alias("customer_id"),
        )
        for name, df in records_by_entity.items()
    )
    loaded_guest_ids = (
        guests.filter(backfill_window.holds_utc_text(F.col("created_utc")))
        .select("id")
        .distinct()
    )
    has_no_customer = F.col("customer_id").isNull()
    is_orphan = ~has_no_customer & F.col("id").isNull()
    return (
        customer_refs.groupBy("entity", "branch_code", "customer_id")
        .count()
        .join(loaded_guest_ids, F.col("customer_id") == F.col("id"), "left")
        .groupBy("entity", "branch_code")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(has_no_customer, F.col("count")).otherwise(0)).alias(
                "no_customer_count"
            ),
            F.sum(F.when(is_orphan, F.col("count")).otherwise(0)).alias("orphan_count"),
            F.count_if(is_orphan).alias("orphan_customers"),
        )
    )


def audit_polling_gaps(signups: DataFrame, poll_interval: timedelta) -> DataFrame:
    """Count valid sign-ups per day that arrive too late for the only poll covering their time."""
    poll_time = floor_seconds(F.col("epoch_time"), poll_interval) + int(
        poll_interval.total_seconds()
    )
    submissions = filter_contactable(signups).select(
        "fill_id",
        epoch_day(F.col("epoch_time")).alias("fill_day"),
        F.lower("email").alias("address"),
        (F.unix_seconds("received_at") >= poll_time).alias("missed"),
    )
    return (
        submissions.distinct()
        .groupBy("fill_day", "address")
        .agg(F.count("*").alias("fills"), F.count_if("missed").alias("misses"))
        .groupBy("fill_day")
        .agg(
            F.sum("fills").alias("fill_count"),
            F.sum("misses").alias("missed_count"),
            (F.sum("misses") / F.sum("fills")).alias("missed_share"),
            F.count_if(F.col("misses") == F.col("fills")).alias("unreached_addresses"),
        )
    )
