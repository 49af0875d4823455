"""Raw feed: post untransformed entity records to an ingest endpoint, one request per record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innflow.operators.branches import BRANCH_COLUMN, BranchRegistry
from innflow.operators.responses import raw_records
from innflow.sources.outbox import Delivery, Outbox
from innflow.sources.tables import Warehouse


def send_raw_records(
    responses: DataFrame,
    registry: BranchRegistry,
    warehouse: Warehouse,
    dispatch_id: str,
    delivery: Delivery,
) -> DataFrame:
    """Send each record from a known branch to its entity's table, using the branch's access token.

    The payload is the record's original text. The token is joined at send time and never persisted.
    Returns the delivered requests.
    """

    def build_requests() -> DataFrame:
        records = raw_records(responses, verbatim=True).withColumnRenamed(
            "branch_code", BRANCH_COLUMN
        )
        return records.join(registry.lookup(), BRANCH_COLUMN, "left_semi").select(
            F.concat_ws("-", "response_id", "position").alias("request_key"),
            F.lower("entity").alias("route"),
            F.col("record").alias("payload"),
            "response_id",
            "position",
            BRANCH_COLUMN,
        )

    def add_credential(requests: DataFrame) -> DataFrame:
        credentials = registry.lookup("access_token").toDF(BRANCH_COLUMN, "credential")
        return requests.join(credentials, BRANCH_COLUMN, "left")

    outbox = Outbox(warehouse, "raw-records")
    outbox.store(dispatch_id, build_requests)
    outbox.deliver(dispatch_id, delivery, add_credential)
    return outbox.confirmed(dispatch_id)
