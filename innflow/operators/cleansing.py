"""Cleansing of customer records. Every step adds columns and keeps all rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innflow.functions import emails
from innflow.functions.columns import named
from innflow.functions.consent import is_blacklisted, has_marketing_consent
from innflow.functions.text import null_if_empty, scrub
from innflow.operators.phones import (
    DialPlan,
    clean_phones,
    enrich_phones,
    standardize_phones,
)


def nullify_placeholders(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_clean``: stripped and lower-cased, or null for a placeholder."""
    return df.withColumns({f"{name}_clean": scrub(named(name)) for name in columns})


def add_full_name(df: DataFrame) -> DataFrame:
    """Add ``full_name_clean`` by concatenating the non-null cleaned first and last names."""
    full_name = F.concat_ws(" ", "first_name_clean", "last_name_clean")
    return df.withColumn("full_name_clean", null_if_empty(full_name))


def clean_names(df: DataFrame) -> DataFrame:
    """Add the cleaned first, last and full name."""
    return add_full_name(nullify_placeholders(df, ["first_name", "last_name"]))


def mask_guest_email(df: DataFrame) -> DataFrame:
    """Add ``email_clean``, which is null for relay and placeholder addresses."""
    return df.withColumn("email_clean", emails.masked(F.col("email")))


def add_email_parts(df: DataFrame) -> DataFrame:
    """Add the raw email's domain, the trimmed email's suffix and the TLD of ``email_clean``."""
    domain = F.split_part(F.lower("email"), F.lit("@"), F.lit(2))
    return df.withColumns(
        {
            "email_domain": F.coalesce(domain, F.lit("")),
            "mail_domain_country": F.right(emails.tidied(F.col("email")), F.lit(3)),
            "email_tld": F.substring_index("email_clean", ".", -1),
        }
    )


def validate_emails(df: DataFrame) -> DataFrame:
    """Add ``email_valid``: whether ``email_clean`` starts with a well-formed address."""
    return df.withColumn(
        "email_valid", emails.starts_with_address(F.col("email_clean"))
    )


def tidy_email(df: DataFrame) -> DataFrame:
    """Strip extraneous leading and trailing characters from ``email``."""
    return df.withColumn("email", emails.tidied(F.col("email")))


def clean_emails(df: DataFrame) -> DataFrame:
    """Add all email columns. ``email`` is overwritten last, as other steps need the raw value."""
    return tidy_email(validate_emails(add_email_parts(mask_guest_email(df))))


def membership_flags(df: DataFrame) -> DataFrame:
    """Add ``blacklist`` and ``send_marketing_emails``, each 0 or 1."""
    return df.withColumns(
        {
            "blacklist": is_blacklisted(F.col("classifications")).cast("int"),
            "send_marketing_emails": has_marketing_consent(F.col("guest_options")).cast(
                "int"
            ),
        }
    )


def cleanse_customers(df: DataFrame, dial_plan: DialPlan) -> DataFrame:
    """Add all cleansed columns without a shuffle. Supports batch and streaming DataFrames.

    The joins run first because fusing them with the string transformations generates a method too
    large for the JIT compiler.
    """
    return (
        df.transform(standardize_phones, dial_plan)
        .transform(enrich_phones, dial_plan)
        .transform(clean_phones)
        .transform(clean_names)
        .transform(clean_emails)
        .transform(membership_flags)
        .drop("phone_digits", "phone_standard", "matched_prefix")
    )
