"""A single physical table for all raw tables, so that loads need no per-table operations."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innflow.operators.shaping import union_all
from innflow.operators.sizing import broadcast_if_small
from innflow.schemas import BIGINT, BOOLEAN, INT, STRING, struct
from innflow.sources.layers import LayeredTable, clustered_by
from innflow.sources.tables import Warehouse

RAW_LINE_FIELDS = {
    "table_name": STRING,
    "source_name": STRING,
    "object_key": STRING,
    "line_order": BIGINT,
    "line": STRING,
}


def _filter_since_last_truncate(rows: DataFrame) -> DataFrame:
    last_truncates = (
        rows.filter("clears")
        .groupBy("table_name")
        .agg(F.max("load_no").alias("cleared_in"))
    )
    joined_df = rows.join(broadcast_if_small(last_truncates), "table_name", "left")
    return joined_df.filter(
        F.col("load_no") >= F.coalesce("cleared_in", F.lit(0))
    ).drop("cleared_in")


def _compact(rows: DataFrame) -> DataFrame:
    return clustered_by("table_name", "object_key", "line_order")(
        _filter_since_last_truncate(rows)
    )


class RawLineTable:
    """Stores the lines of all raw tables, tagged with their load number.

    A load truncates a table by adding a tombstone row, which hides the lines of earlier loads.
    Tombstones and new lines are committed atomically, and compaction drops the hidden lines.
    """

    def __init__(self, warehouse: Warehouse):
        self.storage = LayeredTable(
            warehouse.spark, warehouse.path("raw_lines"), _compact
        )
        self.storage.create(struct(**RAW_LINE_FIELDS, load_no=INT, clears=BOOLEAN))

    def read(self) -> DataFrame:
        current_df = _filter_since_last_truncate(self.storage.read())
        return current_df.filter(F.col("clears").isNull()).select(*RAW_LINE_FIELDS)

    def load(
        self,
        lines: DataFrame,
        tables_to_truncate: DataFrame | None = None,
        **metadata: Any
    ) -> None:
        """Truncate each ``table_name`` in ``tables_to_truncate``, then append ``lines``."""
        batch_df = lines
        if tables_to_truncate is not None:
            batch_df = union_all(
                [
                    lines,
                    tables_to_truncate.select(
                        "table_name", F.lit(True).alias("clears")
                    ),
                ]
            )
        load_no = F.lit(self.storage.state()["version"])
        self.storage.add(batch_df.withColumn("load_no", load_no), **metadata)
