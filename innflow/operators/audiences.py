"""Customer identity resolution across sources and e-mail marketing eligibility."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.functions import emails
from innflow.functions.columns import record, zero_if_null
from innflow.functions.consent import is_blacklisted, has_marketing_consent
from innflow.functions.text import scrub, strip_lower
from innflow.operators.branches import BRANCH_COLUMN
from innflow.operators.shaping import union_all
from innflow.operators.versions import current_versions


def get_current_contacts(guests: DataFrame) -> DataFrame:
    """Return one row per guest id with the e-mail and consent fields of its current profile."""
    email = F.col("email")
    profiles = guests.select(
        "id",
        "updated_utc",
        "landed_at",
        F.when(emails.is_usable_email(email), strip_lower(email)).alias("email_clean"),
        emails.is_relay(email).alias("is_relay"),
        has_marketing_consent(F.col("guest_options")).alias("opted_in"),
        is_blacklisted(F.col("classifications")).alias("blacklisted"),
    )
    return current_versions(profiles, ["id"]).drop("updated_utc", "landed_at")


def get_marketable_emails(guests: DataFrame) -> DataFrame:
    """Return usable e-mail addresses with at least one opted-in guest and no blacklisted guest."""
    return (
        get_current_contacts(guests)
        .filter(F.col("email_clean").isNotNull())
        .groupBy("email_clean")
        .agg(
            F.min(F.when(F.col("opted_in"), F.col("id"))).alias("guest_id"),
            F.count_if("opted_in").alias("guest_count"),
            F.bool_or("blacklisted").alias("barred"),
        )
        .filter((F.col("guest_count") > 0) & ~F.col("barred"))
        .drop("barred")
    )


def summarize_branch_contact_quality(
    branches: DataFrame, reservations: DataFrame, guests: DataFrame
) -> DataFrame:
    """Count guests per branch: in total, and with a relay address, usable address or consent.

    Reservations are deduplicated to (branch, guest) pairs before the join, so a walk-in profile
    joins only once per branch.
    """
    branch_guests = reservations.select(
        F.col("branch_code").alias(BRANCH_COLUMN), F.col("customer_id").alias("id")
    ).distinct()
    counts = (
        branch_guests.join(get_current_contacts(guests), "id")
        .groupBy(BRANCH_COLUMN)
        .agg(
            F.count("*").alias("guest_count"),
            F.count_if("is_relay").alias("relay_count"),
            F.count("email_clean").alias("usable_count"),
            F.count_if("opted_in").alias("opted_in_count"),
        )
    )
    return (
        branches.select(BRANCH_COLUMN)
        .join(counts, BRANCH_COLUMN, "left")
        .withColumns(
            zero_if_null("guest_count", "relay_count", "usable_count", "opted_in_count")
        )
        .withColumn("usable_share", F.try_divide("usable_count", "guest_count"))
    )


def combine_customers(
    guests: DataFrame, signups: DataFrame, quizzes: DataFrame
) -> DataFrame:
    """Return one row per e-mail with counts by source, first and last seen, and latest name."""

    def normalize_source(
        df: DataFrame, source: str, id_col: str, arrival_col: str, name: Column
    ) -> DataFrame:
        return df.filter(emails.is_identifying(F.col("email"))).select(
            strip_lower(F.col("email")).alias("email_clean"),
            F.lit(source).alias("source"),
            F.col(id_col).cast("string").alias("record_id"),
            F.col(arrival_col).alias("arrived_at"),
            name.alias("name"),
        )

    first_name = scrub(F.col("first_name"))
    combined_df = union_all(
        [
            normalize_source(guests, "guest", "id", "landed_at", first_name),
            normalize_source(signups, "signup", "fill_id", "received_at", first_name),
            normalize_source(
                quizzes, "quiz", "fill_id", "received_at", F.lit(None).cast("string")
            ),
        ]
    )
    # The minimum struct holds the most recently arrived name, with ties broken by name ascending.
    recency_key = record(age=-F.unix_micros("arrived_at"), name=F.col("name"))
    records = combined_df.groupBy("email_clean", "source", "record_id").agg(
        F.min(F.when(F.col("name").isNotNull(), recency_key)).alias("latest"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )
    return records.groupBy("email_clean").agg(
        F.min("latest")["name"].alias("firstname_clean"),
        *(
            F.count_if(F.col("source") == source).alias(f"{source}_count")
            for source in ("guest", "signup", "quiz")
        ),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
