"""Deduplicate versioned records."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.functions.columns import named
from innflow.functions.times import utc_instant
from innflow.operators.skew import anti_join_skewed


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order`` for each key, with nulls ranking lowest.

    Uses an aggregation rather than a window, so each task shuffles one row per key regardless of
    skew. Columns named in ``aggregates`` are instead computed over all rows for the key.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest = F.max_by(F.struct(*map(named, value_cols)), F.struct(*order))
    return (
        df.groupBy(*keys)
        .agg(
            latest.alias("_latest"),
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        .select(*keys, "_latest.*", *aggregates)
        .select(*map(named, dict.fromkeys([*df.columns, *aggregates])))
    )


def current_versions(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the most recently updated version for each key.

    Null update times rank lowest, and ties are broken by the latest ``landed_at``.
    """
    return latest_per_key(
        df, keys, [utc_instant(F.col("updated_utc")), "landed_at"], **aggregates
    )


def filter_unseen_ids(
    batch: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    loaded_at_col: str,
    since: datetime,
) -> DataFrame:
    """Return ``batch`` rows whose keys were not loaded into ``target`` at or after ``since``."""
    return anti_join_skewed(
        batch, target.filter(F.col(loaded_at_col) >= F.lit(since)), keys
    )
