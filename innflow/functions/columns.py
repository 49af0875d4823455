"""Helpers for building column expressions from configuration or a schema."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a top-level column by its exact name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def record(**fields: object) -> Column:
    """Build a struct from columns and literals, preserving field order."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode each input row into one row per struct."""
    return F.inline(F.array(*structs))


def map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    map_col = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.try_element_at(map_col.cast("map<string,string>"), key)


def zero_if_null(*names: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that fills null counts with 0, e.g. after an outer join."""
    return {name: F.coalesce(named(name), F.lit(0)) for name in names}
