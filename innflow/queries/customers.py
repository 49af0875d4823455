"""Customer queries: cleansing, enrichment, audiences, identity resolution and gender inference."""

from pyspark.sql import DataFrame, SparkSession

from innflow.operators import audiences, cleansing, phones
from innflow.operators.branches import BRANCH_COLUMN, BranchRegistry
from innflow.operators.countries import resolve_country
from innflow.operators.identity import build_identity_clusters
from innflow.operators.preparation import build_default_transforms
from innflow.operators.shaping import flatten_one_level
from innflow.plans import customers
from innflow.plans.sync import EntitySync
from innflow.queries.settings import NOW, create_warehouse
from innflow.sources.tables import InputTables

ROW = ("id", "landed_at")
NAME_COLUMNS = ("first_name_clean", "last_name_clean", "full_name_clean")
EMAIL_COLUMNS = (
    "email",
    "email_clean",
    "email_domain",
    "mail_domain_country",
    "email_tld",
)
PHONE_PLACE_COLUMNS = ("phone_inferred_country_alpha2", "phone_is_mobile")
FLAG_COLUMNS = ("blacklist", "send_marketing_emails")


def _read_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir)["guests"]


def customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse, enrich and timestamp every guest row, and return the loaded customers table."""
    inputs = InputTables(spark, data_dir)
    registry = BranchRegistry(inputs["branches"])
    sync = EntitySync(
        create_warehouse(spark), registry, build_default_transforms(inputs["countries"])
    )
    table = sync.append_all(inputs["guests"], "Customers", NOW)
    return table.read().select(
        *ROW,
        *NAME_COLUMNS,
        *EMAIL_COLUMNS,
        "email_valid",
        "phone_raw",
        "phone_clean",
        "phone_valid",
        *PHONE_PLACE_COLUMNS,
        *FLAG_COLUMNS,
        BRANCH_COLUMN,
        "insert_timestamp",
        "created_utc",
        "updated_utc",
    )


def clean_guest_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize guest names and remove placeholder values."""
    return cleansing.clean_names(_read_guests(spark, data_dir)).select(
        *ROW, *NAME_COLUMNS
    )


def clean_guest_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and mask guest email addresses, and extract their domain parts."""
    return cleansing.clean_emails(_read_guests(spark, data_dir)).select(
        *ROW, *EMAIL_COLUMNS
    )


def validate_guest_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each guest row's masked email starts with a well-formed address."""
    validated = cleansing.validate_emails(
        cleansing.mask_guest_email(_read_guests(spark, data_dir))
    )
    return validated.select(*ROW, "email_clean", "email_valid")


def standardize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert guest phone numbers to international format, then clean and validate them."""
    inputs = InputTables(spark, data_dir)
    standardized = phones.standardize_phones(
        inputs["guests"], phones.DialPlan(inputs["countries"])
    )
    return phones.clean_phones(standardized).select(
        *ROW, "phone_raw", "phone_standard", "phone_clean", "phone_valid"
    )


def enrich_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each guest phone number's country and mobile flag by longest prefix match."""
    inputs = InputTables(spark, data_dir)
    dial_plan = phones.DialPlan(inputs["countries"])
    standardized = phones.standardize_phones(inputs["guests"], dial_plan)
    enriched = phones.enrich_phones(standardized, dial_plan)
    return enriched.select(*ROW, "matched_prefix", *PHONE_PLACE_COLUMNS)


def resolve_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the country name in each guest row's address to its alpha-2 code."""
    inputs = InputTables(spark, data_dir)
    country_names = inputs["guests"].select(*ROW, "address.country_name")
    return resolve_country(country_names, "country_name", inputs["countries"])


def guest_membership_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blacklist and marketing opt-in flags for each guest row."""
    return cleansing.membership_flags(_read_guests(spark, data_dir)).select(
        *ROW, *FLAG_COLUMNS
    )


def flatten_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each guest row's address struct into columns, one level deep."""
    return flatten_one_level(
        _read_guests(spark, data_dir).select(*ROW, "classifications", "address")
    )


def marketable_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email addresses eligible for marketing."""
    return audiences.get_marketable_emails(_read_guests(spark, data_dir))


def combine_customer_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the combined table of guests, signups and quiz submissions, with one row per email."""
    inputs = InputTables(spark, data_dir)
    return customers.rebuild_combined_customers(
        inputs["guests"],
        inputs["signup_forms"],
        inputs["quiz_forms"],
        create_warehouse(spark),
    )


def contact_quality_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the guests reachable by email for each branch."""
    inputs = InputTables(spark, data_dir)
    return audiences.summarize_branch_contact_quality(
        inputs["branches"], inputs["reservations"], inputs["guests"]
    )


def guest_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster guest IDs that are transitively linked by shared emails or phone numbers."""
    return build_identity_clusters(_read_guests(spark, data_dir))


def name_gender_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the lookup table of guest first names that have a gender in the name dictionary."""
    inputs = InputTables(spark, data_dir)
    return customers.rebuild_gender_lookup(
        inputs["guests"], inputs["given_names"], create_warehouse(spark)
    )


def customer_table_with_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customers table from all three sources, with gender looked up by first name."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse(spark)
    sources = inputs["guests"], inputs["signup_forms"], inputs["quiz_forms"]
    combined = customers.rebuild_combined_customers(*sources, warehouse)
    enriched = customers.rebuild_enriched_customers(
        combined, inputs["given_names"], warehouse
    )
    return enriched.select("email_clean", "firstname_clean", "gender", "form_only")


def name_gender_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict gender for the names in the dictionary and for guest names missing from it."""
    inputs = InputTables(spark, data_dir)
    return customers.rebuild_gender_predictions(
        inputs["guests"], inputs["given_names"], create_warehouse(spark)
    )
