"""Convert the subset of Avro schemas that the platform registers to Spark types."""

from __future__ import annotations

from typing import Any

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# An Avro schema parsed from JSON.
AvroSchema = Any

_PRIMITIVES = {
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "string": StringType(),
}


def type_name(schema: AvroSchema) -> str | None:
    """Return the type name, such as 'int' or 'record', or None for a union or malformed schema."""
    name = schema.get("type") if isinstance(schema, dict) else schema
    return name if isinstance(name, str) else None


def null_branch_index(schema: AvroSchema) -> int | None:
    """Return the index of "null" in a union of null and one other type, or None otherwise."""
    names = list(map(type_name, schema)) if isinstance(schema, list) else []
    is_nullable = len(names) == 2 and names.count("null") == 1 and None not in names
    return names.index("null") if is_nullable else None


def unwrap_nullable(schema: AvroSchema) -> AvroSchema:
    """Return the non-null branch of a nullable union, or any other schema unchanged."""
    return (
        schema
        if (null_index := null_branch_index(schema)) is None
        else schema[1 - null_index]
    )


def record_fields(schema: AvroSchema) -> dict[str, dict] | None:
    """Return a record's field declarations by name, or None if the schema is not a valid record."""
    if not isinstance(schema, dict) or type_name(schema) != "record":
        return None
    fields = schema.get("fields")
    has_valid_fields = isinstance(fields, list) and all(
        isinstance(field, dict)
        and isinstance(field.get("name"), str)
        and "type" in field
        for field in fields
    )
    return {field["name"]: field for field in fields} if has_valid_fields else None


def to_spark_type(schema: AvroSchema) -> DataType | None:
    """Convert an Avro schema to a Spark type, or return None if it uses an unsupported type."""
    schema = unwrap_nullable(schema)
    if fields := record_fields(schema):
        types = {name: to_spark_type(field["type"]) for name, field in fields.items()}
        if None in types.values():
            return None
        return StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )
    if isinstance(schema, dict) and type_name(schema) == "array":
        element_type = to_spark_type(schema.get("items"))
        return None if element_type is None else ArrayType(element_type)
    return _PRIMITIVES.get(type_name(schema))
