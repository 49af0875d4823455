"""Build the SMS audience and its bulk subscription requests.

A profile consists of a phone number (``x_value``), the email address submitted with it
(``other_x_value``) and the submission time. Profiles are selected by SMS opt-in only; email
consent is ignored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.functions.columns import record
from innflow.functions.consent import is_ticked
from innflow.operators.ordering import with_global_row_number, with_running_totals
from innflow.operators.sizing import prefilter_by_keys, estimate_row_bytes


@dataclass(frozen=True)
class SubscriptionList:
    """The target list, with the labels and batch size its service requires for bulk requests."""

    list_id: str
    job_type: str
    source_label: str
    batch_size: int = 50


def build_sms_audience(contacts: DataFrame) -> DataFrame:
    """Return a profile per ``normalize_quiz_contacts`` row with a phone number and SMS opt-in."""
    return contacts.filter(
        (F.col("phone") != "") & is_ticked(F.col("sms_consent_flag"))
    ).select(
        F.lit("phone").alias("x_key"),
        F.col("phone").alias("x_value"),
        F.col("email").alias("other_x_value"),
        "epoch_time",
    )


def get_latest_per_phone(audience: DataFrame) -> DataFrame:
    """Return the latest profile per phone number, breaking ties by the email that sorts first."""
    newest_first = F.struct(-F.col("epoch_time"), "other_x_value")
    return audience.groupBy("x_key", "x_value").agg(
        F.min(newest_first)["other_x_value"].alias("other_x_value"),
        F.max("epoch_time").alias("epoch_time"),
    )


def filter_newer_than_ledger(profiles: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keep the profiles (one per phone) that are strictly newer than the phone's ledger entries.

    Entries older than the oldest profile cannot affect the result, so a recent batch skips most
    of the ledger.
    """
    min_epoch_time, key_bytes = profiles.agg(
        F.min("epoch_time"), F.sum(estimate_row_bytes("x_value"))
    ).first()
    recent_entries = ledger.filter(F.col("record_time") >= F.lit(min_epoch_time))
    watermarks = (
        prefilter_by_keys(recent_entries, profiles, ["x_value"], key_bytes or 0)
        .groupBy(F.col("x_value").alias("_phone"))
        .agg(F.max("record_time").alias("_time"))
    )
    already_recorded = (F.col("x_value") == F.col("_phone")) & (
        F.col("epoch_time") <= F.col("_time")
    )
    return profiles.join(watermarks, already_recorded, "left_anti")


def _latest_first_order() -> list[Column]:
    return [F.desc("epoch_time"), F.asc("x_value"), F.asc("other_x_value")]


def assign_batches(profiles: DataFrame, batch_size: int, shards: int = 1) -> DataFrame:
    """Add ``shard``, plus ``position`` and ``batch_no`` within each shard, newest first.

    A phone number always hashes to the same shard, so shards can be sent independently. Only the
    last batch in each shard can be smaller than ``batch_size``.
    """
    sharded = profiles.withColumn(
        "shard", F.pmod(F.xxhash64("x_value"), F.lit(shards)).cast("int")
    )
    if shards == 1:
        numbered = with_global_row_number(sharded, _latest_first_order())
    else:
        numbered = with_running_totals(
            sharded, "shard", _latest_first_order(), position=F.lit(1)
        )
    return numbered.withColumn(
        "batch_no", F.floor((F.col("position") - 1) / batch_size)
    )


def mark_ledger_entries(batched_profiles: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``recorded``, true for each phone's first profile if newer than its ledger entries."""
    first_profiles = batched_profiles.groupBy("shard", "x_value").agg(
        F.min("position").alias("position"), F.max("epoch_time").alias("epoch_time")
    )
    new_entries = filter_newer_than_ledger(first_profiles, ledger).select(
        "shard", "position", F.lit(True).alias("recorded")
    )
    return batched_profiles.join(new_entries, ["shard", "position"], "left").fillna(
        {"recorded": False}
    )


def build_subscription_payloads(
    batched_profiles: DataFrame, target: SubscriptionList
) -> DataFrame:
    """Return one row per batch with sorted ``profiles``, ``profile_count`` and JSON ``payload``."""

    def build_subscription(profile: Column) -> Column:
        attributes = record(
            email=profile["other_x_value"],
            phone_number=profile["x_value"],
            subscriptions=record(sms=record(marketing=record(consent="SUBSCRIBED"))),
        )
        return record(type="profile", id="", attributes=attributes)

    job = record(
        type=target.job_type,
        attributes=record(
            custom_source=target.source_label,
            profiles=record(data=F.transform("profiles", build_subscription)),
        ),
        relationships=record(list=record(data=record(type="list", id=target.list_id))),
    )
    profile_cols = [
        name
        for name in batched_profiles.columns
        if name not in ("shard", "batch_no", "position")
    ]
    return (
        batched_profiles.groupBy("shard", "batch_no")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", *profile_cols))).alias(
                "profiles"
            )
        )
        .withColumn("profile_count", F.size("profiles"))
        .withColumn("payload", F.to_json(record(data=job)))
    )
