"""Schema evolution for batches that add new fields to a table."""

from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType


class SchemaConflictError(ValueError):
    """Raised when a field's type in a batch differs from its stored type."""


def merge_schemas(stored: DataType, batch: DataType, path: str = "") -> DataType:
    """Recursively merge two types into a nullable one: stored fields first, then new batch fields.

    Field names are matched case-insensitively, as in Spark.
    """
    match stored, batch:
        case StructType(), StructType():
            stored_fields = {field.name.lower(): field for field in stored}
            batch_fields = {field.name.lower(): field for field in batch}
            merged_fields = []
            for key in stored_fields | batch_fields:
                base_field = stored_fields.get(key) or batch_fields[key]
                batch_field = batch_fields.get(key, base_field)
                merged_type = merge_schemas(
                    base_field.dataType,
                    batch_field.dataType,
                    f"{path}.{base_field.name}".lstrip("."),
                )
                merged_fields.append(StructField(base_field.name, merged_type))
            return StructType(merged_fields)
        case ArrayType(), ArrayType():
            return ArrayType(merge_schemas(stored.elementType, batch.elementType, path))
        case MapType(), MapType():
            return MapType(
                merge_schemas(stored.keyType, batch.keyType, path),
                merge_schemas(stored.valueType, batch.valueType, path),
            )
    if stored != batch:
        raise SchemaConflictError(
            f"{path} is stored as {stored.simpleString()}, but the batch has {batch.simpleString()}"
        )
    return stored


def make_nullable(schema: StructType) -> StructType:
    """Return ``schema`` with every field nullable, as it is when read back from Parquet."""
    return merge_schemas(schema, schema)
