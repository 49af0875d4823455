"""Fixed reference times, campaign constants and landing layout used by the built-in queries."""

from datetime import date

from pyspark.sql import SparkSession

from innflow.functions.times import start_of_day_utc
from innflow.operators.entities import SyncMode, SyncRun
from innflow.operators.messages import Campaign
from innflow.operators.routing import LandingLayout
from innflow.operators.subscriptions import SubscriptionList
from innflow.sources.tables import Warehouse
from innflow.sources.transport import FileTransport
from innflow.workspace import new_scratch_path

TODAY = date(2025, 1, 8)
NOW = start_of_day_utc(TODAY)
NEW_YEAR = start_of_day_utc(date(2025, 1, 1))

FULL_SYNC = SyncRun(NOW, SyncMode.FULL, years=range(2019, 2025))
INCREMENTAL_SYNC = SyncRun(NOW)

WELCOME_CAMPAIGN = Campaign(
    template_key="welcome_v1",
    brand_name="Velune",
    account_id="1",
    consent_language="Agreed",
    name="welcome",
)

QUIZ_LIST = SubscriptionList(
    list_id="list-1", job_type="bulk-subscribe", source_label="quiz"
)

LAYOUT = LandingLayout(
    root="Landing",
    folder_prefix="dx",
    database="db_raw",
    fixed_tables={"PRICE": "price_list", "CLAIMS": "voucher_claims", "KIOSK": "kiosk"},
    named_by_file=("POLL",),
    excluded=("BI",),
    aliases={
        "price_list": "price_list_in",
        "optins": "survey_optins",
        "optins_eu": "survey_optins",
    },
    headerless=("db_raw.price_list_in",),
)


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_transport(spark: SparkSession) -> FileTransport:
    """Create a transport that writes to a new path in the shared scratch directory."""
    return FileTransport(spark, new_scratch_path(spark, "sent"))
