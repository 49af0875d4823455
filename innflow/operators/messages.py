"""Build the transactional email sent in response to a sign-up.

It is not a marketing email, so it is sent to every contactable address. The marketing opt-in is
included as a payload attribute.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innflow.functions.columns import record
from innflow.functions.consent import is_ticked
from innflow.functions.emails import email_uuid
from innflow.functions.text import trim_lower
from innflow.functions.times import format_local_time
from innflow.operators.forms import filter_contactable


@dataclass(frozen=True)
class Campaign:
    """Campaign settings: the email template, its constant attributes and the display time zone."""

    template_key: str
    brand_name: str
    account_id: str
    consent_language: str
    name: str
    time_zone: str = "America/New_York"


def build_signup_messages(signups: DataFrame, campaign: Campaign) -> DataFrame:
    """Return one row of message fields per contactable sign-up, without deduplicating."""
    email = trim_lower(F.col("email"))
    return filter_contactable(signups).select(
        "fill_id",
        "epoch_time",
        email.alias("email"),
        trim_lower(F.col("first_name")).alias("first_name"),
        trim_lower(F.col("last_name")).alias("last_name"),
        F.when(is_ticked(F.col("marketing_optin_2")), "True")
        .otherwise("False")
        .alias("opt_in"),
        format_local_time(F.col("epoch_time"), campaign.time_zone).alias(
            "submission_date"
        ),
        email.alias("message_key"),
        email_uuid(email).alias("message_uuid"),
    )


def with_message_payload(messages: DataFrame, campaign: Campaign) -> DataFrame:
    """Add ``payload``, the JSON body of each message. A missing name is serialized as null."""
    email = F.col("email")
    attributes = record(
        FirstName=F.col("first_name"),
        LastName=F.col("last_name"),
        SubscriberKey=email,
        EmailAddress=email,
        OptIN=F.col("opt_in"),
        SubmissionDate=F.col("submission_date"),
        BrandName=campaign.brand_name,
        MID=campaign.account_id,
        ConsentLanguage=campaign.consent_language,
        CampaignName=campaign.name,
    )
    body = record(
        definitionKey=campaign.template_key,
        recipient=record(contactKey=email, to=email, attributes=attributes),
    )
    return messages.withColumn(
        "payload", F.to_json(body, {"ignoreNullFields": "false"})
    )
