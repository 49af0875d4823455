"""Schemas and sync settings for the hotel system's six entities."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from enum import StrEnum

from pyspark.sql.types import DataType, StructField, StructType

from innflow import schemas
from innflow.functions.times import TimeRange
from innflow.schemas import BOOLEAN, MONEY, STRING, struct

# The reservation states that a sync loads.
BOOKING_STATES = (
    "Started",
    "Confirmed",
    "Processed",
    "Canceled",
    "Optional",
    "Requested",
    "Enquired",
)

# Metadata columns added to each record in the landing layer.
_LANDING_COLUMNS = ("branch_code", "landed_at")

# Snake-case columns whose JSON field name is not simply the PascalCase equivalent.
_FIELD_NAME_OVERRIDES = {
    "guest_number": "Number",
    "guest_options": "Options",
    "booking_state": "State",
}


def _to_source_field_name(column: str) -> str:
    words = column.split("_")
    return _FIELD_NAME_OVERRIDES.get(column) or "".join(
        word[0].upper() + word[1:] for word in words
    )


def _to_source_type(data_type: DataType) -> DataType:
    if not isinstance(data_type, StructType):
        return data_type
    return StructType(
        [
            StructField(
                _to_source_field_name(field.name), _to_source_type(field.dataType)
            )
            for field in data_type
        ]
    )


def _drop_landing_fields(schema: StructType) -> StructType:
    return StructType([field for field in schema if field.name not in _LANDING_COLUMNS])


@dataclass(frozen=True)
class Entity:
    """An entity's schema and extraction filters.

    ``bases`` names the timestamps that an incremental sync filters on; a full sync uses only the
    first. A ``shared`` entity is the same for all branches and is loaded once.
    """

    name: str
    schema: StructType
    bases: tuple[str, ...] = ()
    shared: bool = False
    needs_service: bool = False
    states: tuple[str, ...] = ()

    @property
    def table_name(self) -> str:
        return self.name.lower()

    @property
    def json_schema(self) -> StructType:
        """``schema`` with the hotel system's JSON field names."""
        return _to_source_type(self.schema)

    def column(self, field: str) -> str:
        """Return the column name for a JSON field."""
        return self.schema.names[self.json_schema.names.index(field)]

    def time_column(self, basis: str) -> str:
        return self.column(f"{basis.capitalize()}Utc")


CUSTOMERS = Entity(
    "Customers",
    _drop_landing_fields(schemas.GUESTS),
    ("created", "updated"),
    shared=True,
)

COMPANIES = Entity(
    "Companies",
    struct(
        Id=STRING,
        Name=STRING,
        Address=struct(City=STRING, CountryCode=STRING),
        CreatedUtc=STRING,
        UpdatedUtc=STRING,
    ),
    ("created", "updated"),
    shared=True,
)

RATES = Entity(
    "Rates",
    struct(Id=STRING, ServiceId=STRING, Name=STRING, IsActive=BOOLEAN),
    needs_service=True,
)

RESERVATIONS = Entity(
    "Reservations",
    _drop_landing_fields(schemas.RESERVATIONS),
    ("created", "updated"),
    needs_service=True,
    states=BOOKING_STATES,
)

ACCOUNTING_ITEMS = Entity(
    "AccountingItems",
    struct(
        Id=STRING,
        CustomerId=STRING,
        Type=STRING,
        Amount=struct(Currency=STRING, GrossValue=MONEY),
        ConsumedUtc=STRING,
        ClosedUtc=STRING,
        CostCenter=STRING,
    ),
    ("consumed", "closed"),
)

BILLS = Entity(
    "Bills",
    struct(
        Id=STRING,
        CustomerId=STRING,
        Number=STRING,
        State=STRING,
        CreatedUtc=STRING,
        ClosedUtc=STRING,
        LegacyRef=STRING,
        DueUtc=STRING,
    ),
    ("created", "closed"),
)

# The services a branch offers. They parameterise sync requests and are not loaded into a table.
SERVICES = Entity(
    "Services", struct(id=STRING, is_active=BOOLEAN, data=struct(discriminator=STRING))
)

ENTITIES: Mapping[str, Entity] = {
    entity.name: entity
    for entity in (CUSTOMERS, COMPANIES, RATES, RESERVATIONS, ACCOUNTING_ITEMS, BILLS)
}


def get_entity(name: str) -> Entity:
    """Look up an entity by its case-sensitive name."""
    if name not in ENTITIES:
        raise ValueError(f"unknown entity {name!r}; known are {', '.join(ENTITIES)}")
    return ENTITIES[name]


class SyncMode(StrEnum):
    FULL = "full"
    INCREMENTAL = "incremental"


@dataclass(frozen=True)
class SyncRun:
    """The scope of a sync: whole ``years`` if full, otherwise the ``lookback`` before ``as_of``."""

    as_of: datetime
    mode: SyncMode = SyncMode.INCREMENTAL
    years: range = range(2019, 2025)
    lookback: timedelta = timedelta(hours=24)
    window_days: int = 5

    @property
    def is_full(self) -> bool:
        return SyncMode(self.mode) is SyncMode.FULL

    @property
    def time_range(self) -> TimeRange:
        if self.is_full:
            return TimeRange.of_years(self.years)
        return TimeRange.trailing(self.as_of, self.lookback)

    def bases(self, entity: Entity) -> tuple[str, ...]:
        """Return the time bases that this run filters the entity on."""
        return entity.bases[:1] if self.is_full else entity.bases

    def rebuilds(self, entity: Entity) -> bool:
        """Return whether the run overwrites the entity's rows. Always true without time bases."""
        return self.is_full or not entity.bases
