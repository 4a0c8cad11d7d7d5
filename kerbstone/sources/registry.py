"""A snapshot of the schema registry."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from kerbstone.functions.columns import ColumnOrName, map_lookup
from kerbstone.model.avro_schemas import AvroSchema, record_fields, to_spark_type
from kerbstone.operators.rows import collect_bounded
from kerbstone.sources.tables import read_table

VALUE_SUFFIX = "-value"
MAX_SCHEMAS = 4096


@dataclass(frozen=True)
class RegisteredSchema:
    """One version of a subject; ``definition`` is None if the schema text is not valid JSON."""

    subject: str
    version: int
    schema_id: int
    definition: AvroSchema

    @property
    def is_record(self) -> bool:
        """Whether the schema is an Avro record that can be encoded and decoded."""
        return (
            bool(record_fields(self.definition))
            and to_spark_type(self.definition) is not None
        )

    @property
    def payload_fields(self) -> dict[str, dict] | None:
        """The fields of the nested payload record, or None if the schema has no such record."""
        payload = (record_fields(self.definition) or {}).get("payload")
        return record_fields(payload["type"]) if payload else None


class SchemaRegistry:
    """The registered schemas for message values.

    Schemas determine the query plans, and their count grows with releases rather than data volume,
    so they are collected to the driver once (up to ``MAX_SCHEMAS``) and inlined as literals.

    Attributes:
        by_topic: The latest schema version for each topic.
        by_id: The schema for each id. If an id is registered more than once, the first entry in
            (subject, version) order is used.
    """

    def __init__(self, table: DataFrame) -> None:
        value_schemas_df = table.where(col("subject").endswith(VALUE_SUFFIX))
        schemas = [
            RegisteredSchema(
                row.subject,
                row.schema_version,
                row.schema_id,
                _parse_json_or_none(row.schema_text),
            )
            for row in collect_bounded(
                value_schemas_df, MAX_SCHEMAS, "registered schemas"
            )
        ]
        schemas.sort(key=lambda schema: (schema.subject, schema.version))
        self.by_topic = {
            schema.subject.removesuffix(VALUE_SUFFIX): schema for schema in schemas
        }
        self.by_id = {schema.schema_id: schema for schema in reversed(schemas)}

    def latest_id(self, topic: ColumnOrName) -> Column:
        """Return the schema id used to publish to a topic, or null if the topic has no schema."""
        return _lookup_schema_attribute(topic, self.by_topic, "schema_id").cast(
            "bigint"
        )

    def subject(self, schema_id: ColumnOrName) -> Column:
        """Return the subject for a schema id, or '' if the id is not registered."""
        return coalesce(
            _lookup_schema_attribute(schema_id, self.by_id, "subject"), lit("")
        )

    def version(self, schema_id: ColumnOrName) -> Column:
        """Return the version for a schema id, or 0 if the id is not registered."""
        return coalesce(
            _lookup_schema_attribute(schema_id, self.by_id, "version"), lit(0)
        )


def read_registry(spark: SparkSession, data_dir: str) -> SchemaRegistry:
    return SchemaRegistry(read_table(spark, data_dir, "schema_registry"))


def _lookup_schema_attribute(
    key: ColumnOrName, schemas: Mapping, attribute: str
) -> Column:
    lookup = {
        schema_key: getattr(schema, attribute) for schema_key, schema in schemas.items()
    }
    return map_lookup(key, lookup) if lookup else lit(None)


def _parse_json_or_none(text: str) -> AvroSchema:
    try:
        return json.loads(text)
    except ValueError:
        return None
