"""Schema inference and evolution for undeclared fields in raw records."""

import re
from collections.abc import Callable, Collection
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from innflow.functions.columns import named, quote_identifier
from innflow.operators.entities import Entity
from innflow.operators.sizing import collect_config

LINEAGE_COLUMN = "_source"

# Store fractional values exactly, using this type whenever they fit so batch schemas stay stable.
_DECIMAL_TYPE = DecimalType(38, 18)

_NUMBERED_SUFFIX_PATTERN = re.compile(r"__[0-9]+\Z")


def infer_record_schemas(records: DataFrame) -> dict[str, StructType]:
    """Infer each entity's schema, merged across all its raw records in one distributed pass."""
    merged_schemas = records.groupBy("entity").agg(
        F.schema_of_variant_agg(F.parse_json("record"))
    )

    def parse_schema(variant_schema: str) -> StructType:
        ddl = re.sub(
            r"(`(?:[^`]|``)*`)|OBJECT<",
            lambda match: match[1] or "STRUCT<",
            variant_schema,
        )
        return DataType.fromDDL(ddl)

    return {
        entity: parse_schema(schema)
        for entity, schema in collect_config(merged_schemas, "entities")
    }


class _ResolvedType(NamedTuple):
    """The same data type expressed with JSON field names and with table column names."""

    json: DataType
    table: DataType


def _can_widen_decimal(wide: DecimalType, narrow: DecimalType) -> bool:
    return 0 <= wide.scale - narrow.scale <= wide.precision - narrow.precision


def _resolve_scalar_type(inferred: DataType, existing: DataType | None) -> DataType:
    """Choose a type for scalar values that stays stable across batches."""
    match inferred, existing:
        case (_, StringType()) | (NullType(), DataType()):
            return existing
        case LongType(), DoubleType() | DecimalType(scale=0 | _DECIMAL_TYPE.scale):
            return existing
        case DecimalType(), DecimalType() if _can_widen_decimal(existing, inferred):
            return existing
        case NullType() | VariantType() | StructType(), _:
            return StringType()
        case DecimalType(scale=scale), _:
            return (
                _DECIMAL_TYPE
                if scale and _can_widen_decimal(_DECIMAL_TYPE, inferred)
                else DecimalType(38, scale)
            )
    return inferred


def _resolve_type(
    inferred: DataType, existing: DataType | None
) -> _ResolvedType | None:
    """Resolve the type for a new column or one of type ``existing``, or None if incompatible."""
    match inferred, existing:
        case (StructType(), StructType()) | (StructType(fields=[_, *_]), None):
            return _resolve_struct_fields(inferred, existing)
        case ArrayType(), ArrayType() | None:
            element_type = _resolve_type(
                inferred.elementType, getattr(existing, "elementType", None)
            )
            return element_type and _ResolvedType(*map(ArrayType, element_type))
    scalar_type = _resolve_scalar_type(inferred, existing)
    return (
        _ResolvedType(scalar_type, scalar_type)
        if existing in (None, scalar_type)
        else None
    )


def _get_source_field_name(column: str) -> str:
    """Return a column's source JSON field name by stripping any numbered suffix."""
    return _NUMBERED_SUFFIX_PATTERN.sub("", column)


def _resolve_struct_fields(
    inferred: StructType, existing: StructType | None, reserved: Collection[str] = ()
) -> _ResolvedType:
    """Map each field to the first unused or type-compatible column of ``name``, ``name__2``, ...

    A name that is empty or already has a numbered suffix starts at ``name__1``, so the source field
    can always be recovered from the column name.
    """
    columns = {column.name.lower(): column for column in existing or []}
    reserved_names = {name.lower() for name in reserved}
    resolved = _ResolvedType(StructType(), StructType())
    for field in inferred:
        is_unsuffixed = field.name and _get_source_field_name(field.name) == field.name
        for suffix in count(1):
            name = (
                field.name
                if is_unsuffixed and suffix == 1
                else f"{field.name}__{suffix}"
            )
            column = columns.get(name.lower())
            field_type = _resolve_type(
                field.dataType, column.dataType if column else None
            )
            if (
                field_type
                and (column is None or column.name == name)
                and name.lower() not in reserved_names
            ):
                break
        columns[name.lower()] = StructField(name, field_type.table)
        resolved.json.add(field.name, field_type.json)
        resolved.table.add(name, field_type.table)
    return resolved


def parse_typed_records(
    records: DataFrame, inferred: StructType, existing: StructType | None
) -> DataFrame:
    """Parse one entity's raw records into a ``record`` struct compatible with ``existing``.

    Fractional numbers become decimals, and mixed-type values remain JSON strings. Schema conflicts
    never lose data: a field whose type has changed, or whose name differs from another only by
    case, gets its own numbered column.
    """
    resolved = _resolve_struct_fields(inferred, existing, [LINEAGE_COLUMN])
    typed_record = F.parse_json("record").try_cast(resolved.json).cast(resolved.table)
    return records.withColumn("record", typed_record)


def get_field_as_string(df: DataFrame, field: str) -> Column:
    """Coalesce a JSON field's columns into one string. Null if ``df`` has no such column."""

    def to_string(column: StructField) -> Column:
        value = named(column.name)
        if isinstance(column.dataType, StructType | ArrayType):
            return F.to_json(value)
        if isinstance(column.dataType, DecimalType) and column.dataType.scale:
            return F.regexp_replace(value.cast("string"), r"\.?0+$", "")
        return value.cast("string")

    columns = [
        column for column in df.schema if _get_source_field_name(column.name) == field
    ]
    return F.coalesce(*map(to_string, columns), F.lit(None).cast("string"))


def _find_nested_struct(schema: StructType | None, name: str) -> StructType | None:
    types = (field.dataType for field in schema or [] if field.name == name)
    return next(
        (data_type for data_type in types if isinstance(data_type, StructType)), None
    )


def _build_undeclared_columns(
    parsed: Column,
    inferred: StructType,
    declared: _ResolvedType,
    existing: StructType | None,
    reserved: Collection[str],
    get_column: Callable[[str], Column],
) -> dict[str, Column]:
    """Return expressions by column name for undeclared fields and the structs they extend."""
    undeclared = StructType(
        [field for field in inferred if field.name not in declared.json.names]
    )
    resolved = _resolve_struct_fields(undeclared, existing, reserved)
    values = parsed.try_cast(resolved.json).cast(resolved.table)
    updates = {name: values[name] for name in resolved.table.names}
    for field, column in zip(*declared, strict=True):
        if isinstance(field.dataType, StructType) and (
            nested_schema := _find_nested_struct(inferred, field.name)
        ):
            struct_col = get_column(column.name)
            nested_updates = _build_undeclared_columns(
                F.variant_get(parsed, f"$.{field.name}", "variant"),
                nested_schema,
                _ResolvedType(field.dataType, column.dataType),
                _find_nested_struct(existing, column.name),
                column.dataType.names,
                struct_col.getField,
            )
            for name, value in nested_updates.items():
                updates[column.name] = struct_col = struct_col.withField(
                    quote_identifier(name), value
                )
    return updates


def with_undeclared_fields(
    df: DataFrame, entity: Entity, inferred: StructType, existing: StructType | None
) -> DataFrame:
    """Add the JSON ``record`` fields, at any depth, that the entity's schema does not declare."""
    declared = _ResolvedType(entity.json_schema, entity.schema)
    parsed = F.parse_json("record")
    return df.withColumns(
        _build_undeclared_columns(
            parsed, inferred, declared, existing, df.columns, named
        )
    )
