"""Message body codecs for JSON and for Avro with a registered schema."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from kerbstone.functions.avro import decode_avro, encode_avro
from kerbstone.functions.columns import quoted, sql_string_literal
from kerbstone.functions.envelopes import (
    build_envelope_json,
    payload_to_json,
    payload_kind,
    to_finite_json,
)
from kerbstone.functions.text import try_decode_utf8
from kerbstone.model.avro_schemas import record_fields, to_spark_type, unwrap_nullable
from kerbstone.model.pages import PAGE_KINDS, PageKind
from kerbstone.model.schemas import ENVELOPE, ENVELOPE_DDL, PAYLOADS_DDL
from kerbstone.sources.registry import RegisteredSchema, SchemaRegistry
from kerbstone.sources.topics import collect_topic_names

BODY_FORMATS = ("json", "avro")

# Avro can promote a numeric type to any later type in this list.
_NUMERIC_PROMOTION_ORDER = [IntegerType(), LongType(), FloatType(), DoubleType()]


class JsonBodyCodec:
    """Serializes envelopes as UTF-8 JSON; the schema ID in the frame is not used for decoding."""

    def encode(self, events_df: DataFrame) -> DataFrame:
        """Add the serialized ``body``; encoding always succeeds, so ``event_json`` is null."""
        body = build_envelope_json(payload_to_json()).cast("binary")
        return events_df.withColumns(
            {"body": body, "event_json": lit(None).cast("string")}
        )

    def as_json(self, schema_id: Column, body: Column) -> Column:
        """Decode a body to a JSON string, or null if it cannot be decoded."""
        return try_decode_utf8(body)

    def carried_payload(self, topic: str, kind: PageKind) -> Column:
        """Return an event's payload as JSON, as it would be after a serialization round trip."""
        return to_finite_json(kind.column)


class AvroBodyCodec:
    """Serializes envelopes as binary Avro, which requires the writer schema to decode."""

    def __init__(self, registry: SchemaRegistry) -> None:
        self.by_topic = {
            topic: s for topic, s in registry.by_topic.items() if s.is_record
        }
        self.by_id = {
            schema_id: s for schema_id, s in registry.by_id.items() if s.is_record
        }

    def encode(self, events_df: DataFrame) -> DataFrame:
        """Add ``body``, serialized with the topic's latest schema and its field defaults.

        ``fingerprint`` is a hash of the encoded values. An event that is incompatible with the
        schema gets a null body and is preserved as JSON in ``event_json`` instead.
        """
        event_kind = payload_kind()
        bodies, fingerprints = [], []
        # Encode all topics in one pass, since ``events_df`` may be expensive to compute.
        for topic in sorted(self.by_topic.keys() & collect_topic_names(events_df)):
            schema = self.by_topic[topic].definition
            for kind in PAGE_KINDS:
                if sql := _build_record_sql(
                    record_fields(schema), _get_event_source_fields(kind)
                ):
                    is_match = (col("topic") == topic) & (event_kind == kind.column)
                    datum = F.expr(sql)
                    bodies.append(encode_avro(when(is_match, datum), schema))
                    fingerprints.append(when(is_match, xxhash64(datum)))
        event = struct(*ENVELOPE, *(kind.column for kind in PAGE_KINDS))
        fallback_json = when(isnull("body"), to_json(event))
        columns = {
            "body": coalesce(*bodies, lit(None).cast("binary")),
            "fingerprint": coalesce(*fingerprints, lit(None).cast("bigint")),
        }
        return events_df.withColumns(columns).withColumn("event_json", fallback_json)

    def encode_again(self, failed_df: DataFrame) -> DataFrame:
        """Retry ``encode`` on rows with a ``topic`` and the ``event_json`` of a failed attempt."""
        event = from_json("event_json", f"{ENVELOPE_DDL}, {PAYLOADS_DDL}")
        return self.encode(failed_df.select("*", inline(array(event))))

    def as_json(self, schema_id: Column, body: Column) -> Column:
        """Decode a body to a JSON string, or null if its schema is unknown or decoding fails."""
        json_cols = [
            to_finite_json(decode_avro_body(s, schema_id, body))
            for s in self.by_id.values()
        ]
        return coalesce(*json_cols, lit(None).cast("string"))

    def carried_payload(self, topic: str, kind: PageKind) -> Column:
        """Return an event's payload as JSON after a round trip, projected onto the topic schema."""
        fields = (
            record_fields(self.by_topic[topic].definition)
            if topic in self.by_topic
            else {}
        )
        sql = "payload" in fields and _build_field_sql(
            fields["payload"], _get_event_source_fields(kind)["payload"]
        )
        return to_finite_json(F.expr(sql)) if sql else lit(None).cast("string")


BodyCodec = JsonBodyCodec | AvroBodyCodec


def create_body_codec(body_format: str, registry: SchemaRegistry) -> BodyCodec:
    return AvroBodyCodec(registry) if body_format == "avro" else JsonBodyCodec()


def decode_avro_body(
    schema: RegisteredSchema, schema_id: Column, body: Column
) -> Column:
    """Decode bodies whose schema ID matches ``schema``; return null for all others."""
    return decode_avro(when(schema_id == schema.schema_id, body), schema.definition)


class _SourceField(NamedTuple):
    """The path and type of an event column or nested field."""

    path: str
    data_type: DataType


def _get_event_source_fields(kind: PageKind) -> dict[str, _SourceField]:
    spark_types = {"string": StringType(), "bigint": LongType()}
    envelope = {
        name: _SourceField(name, spark_types[data_type])
        for name, data_type in ENVELOPE.items()
    }
    return envelope | {"payload": _SourceField(kind.column, kind.payload_type)}


def _build_record_sql(
    fields: Mapping[str, dict], sources: Mapping[str, _SourceField]
) -> str | None:
    """Build the SQL for a struct of ``fields``, matched to ``sources`` by name.

    Returns None if a field has neither a compatible source nor a default. Longs are narrowed where
    the schema requires an int; on overflow, the struct evaluates to null.
    """
    field_exprs = {
        name: _build_field_sql(field, sources.get(name))
        for name, field in fields.items()
    }
    if None in field_exprs.values():
        return None
    record_sql = f"struct({', '.join(f'{expr} AS {quoted(name)}' for name, expr in field_exprs.items())})"
    overflow_checks = [
        f"{source.path} NOT BETWEEN {-(2**31)} AND {2**31 - 1}"
        for name, source in sources.items()
        if name in fields
        and _requires_narrowing(source.data_type, to_spark_type(fields[name]["type"]))
    ]
    return (
        f"if({' OR '.join(overflow_checks)}, NULL, {record_sql})"
        if overflow_checks
        else record_sql
    )


def _build_field_sql(field: dict, source: _SourceField | None) -> str | None:
    target_type = to_spark_type(field["type"])
    if (
        source
        and isinstance(source.data_type, StructType)
        and isinstance(target_type, StructType)
    ):
        nested_sources = {
            f.name: _SourceField(f"{source.path}.{f.name}", f.dataType)
            for f in source.data_type
        }
        return _build_record_sql(
            record_fields(unwrap_nullable(field["type"])), nested_sources
        )
    candidates = []
    if source and _is_promotable(source.data_type, target_type):
        candidates.append(f"CAST({source.path} AS {target_type.simpleString()})")
    elif source and _requires_narrowing(source.data_type, target_type):
        candidates.append(f"try_cast({source.path} AS int)")
    if "default" in field:
        default = sql_string_literal(json.dumps([field["default"]]))
        candidates.append(
            f"from_json({default}, {sql_string_literal(ArrayType(target_type).json())})[0]"
        )
    return f"coalesce({', '.join(candidates)})" if candidates else None


def _is_promotable(source_type: DataType, target_type: DataType) -> bool:
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return _is_promotable(source_type.elementType, target_type.elementType)
    if source_type in _NUMERIC_PROMOTION_ORDER:
        return (
            target_type
            in _NUMERIC_PROMOTION_ORDER[_NUMERIC_PROMOTION_ORDER.index(source_type) :]
        )
    return source_type == target_type


def _requires_narrowing(source_type: DataType, target_type: DataType) -> bool:
    return source_type == LongType() and target_type == IntegerType()
