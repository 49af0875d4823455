"""Transform extracted records into warehouse rows. All steps support both batch and streaming."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.functions.columns import named
from innflow.functions.times import format_warehouse_timestamp
from innflow.operators.cleansing import cleanse_customers
from innflow.operators.entities import CUSTOMERS, get_entity
from innflow.operators.phones import DialPlan
from innflow.operators.shaping import get_string_columns

Transforms = Mapping[str, Callable[[DataFrame], DataFrame]]


def build_default_transforms(countries: DataFrame) -> Transforms:
    """Return the default transforms keyed by entity name. Callers may add their own."""
    return {CUSTOMERS.name: partial(cleanse_customers, dial_plan=DialPlan(countries))}


def transform_entity(
    df: DataFrame, entity_name: str, transforms: Transforms
) -> DataFrame:
    """Apply the entity's transform, if it has one. Raises an error for an unknown entity."""
    transform = transforms.get(get_entity(entity_name).name)
    return transform(df) if transform else df


def normalize_utc_columns(df: DataFrame) -> DataFrame:
    """Convert string columns named ``*Utc*`` or ``*_utc`` to the warehouse timestamp format."""
    utc_columns = [
        name
        for name in get_string_columns(df)
        if "Utc" in name or name.endswith("_utc")
    ]
    return df.withColumns(
        {name: format_warehouse_timestamp(named(name)) for name in utc_columns}
    )


def with_insert_timestamp(df: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Add ``insert_timestamp``, using the same value for the whole load."""
    return df.withColumn("insert_timestamp", F.lit(as_of))


def prepare_entity(
    df: DataFrame, entity_name: str, transforms: Transforms, as_of: datetime | Column
) -> DataFrame:
    """Apply the entity's transform, normalize its UTC columns and add the insert timestamp."""
    transformed = transform_entity(df, entity_name, transforms)
    return with_insert_timestamp(normalize_utc_columns(transformed), as_of)
