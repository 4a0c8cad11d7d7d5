"""Payload schema inference, validation and upgrade to the latest version."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    forall,
    from_json,
    inline,
    isnull,
    length,
    lit,
    map_entries,
    map_keys,
    min_by,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    repeat,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from kerbstone.functions.columns import first_matching_rule, null_as_false, map_lookup
from kerbstone.functions.json_text import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    STRICT_JSON_OPTIONS,
    deduplicate_map_entries,
    parse_value_shapes,
)
from kerbstone.model.avro_schemas import AvroSchema, to_spark_type, type_name
from kerbstone.model.keys import MESSAGE_POSITION_KEY
from kerbstone.model.schemas import ENVELOPE
from kerbstone.operators.joins import broadcast_if_small
from kerbstone.operators.rows import first_per_key, repartition_if_few_splits
from kerbstone.plans.ingest.messages import (
    ARRIVAL_ORDER,
    decode_messages,
    deduplicate_readable,
    is_readable,
    payload_keys,
)
from kerbstone.session import checkpoint, resolve_output_dir
from kerbstone.sources.filesystem import encode_table_dir_name
from kerbstone.sources.registry import read_registry
from kerbstone.sources.sinks import SnapshotStore
from kerbstone.sources.tables import read_table
from kerbstone.sources.topics import collect_topic_names

Fields = dict[str, dict]

# Sentinel for a missing key; it cannot collide with the shape of any JSON value.
_ABSENT = "absent"

# Regex that the shape of a valid value must match, for each primitive Avro type.
_PRIMITIVE_PATTERNS = {
    "boolean": "true|false",
    "int": INTEGER_PATTERN,
    "long": INTEGER_PATTERN,
    "float": NUMBER_PATTERN,
    "double": NUMBER_PATTERN,
    "string": r'""|\A\z',
}
_INTEGER_TYPES = {"int": "int", "long": "bigint"}


def _inferred_type(value_shape: Column) -> Column:
    """Infer a value's type. Arrays use the type of their first element, or bigint if empty."""
    depth = length(regexp_extract(value_shape, r"^\[*", 0))
    first_element = substr(value_shape, depth + 1)
    element_type = first_matching_rule(
        {
            "string": first_element.rlike('^(?:$|"|null)'),
            "struct": first_element.startswith("{"),
            "boolean": first_element.rlike("^(?:true|false)"),
            "bigint": first_element.rlike(rf"^(?:\]|{INTEGER_PATTERN})"),
        },
        otherwise="double",
    )
    data_type = concat(
        repeat(lit("array<"), depth), element_type, repeat(lit(">"), depth)
    )
    return coalesce(data_type, lit("string"))


def payload_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each topic's payload schema: the union of all keys, each typed by its first value.

    Messages are first grouped by signature: which keys they have and which are null. There are few
    distinct signatures, and only the first message of each is re-read and exploded into fields, so
    no other payload is sorted or shuffled.
    """
    payload_map = from_json("payload", "map<string, string>")
    signature = map_entries(
        transform_values(payload_map, lambda _, value: value.isNull())
    )
    raw_messages = read_table(spark, data_dir, "topic_messages")
    messages = (
        decode_messages(repartition_if_few_splits(raw_messages))
        .where(is_readable())
        .select("topic", sha2(to_json(signature), 256).alias("shape"), *ARRIVAL_ORDER)
        .dropDuplicates(list(MESSAGE_POSITION_KEY))
    )
    position = struct(*MESSAGE_POSITION_KEY).alias("place")
    first_messages = first_per_key(
        messages, ["topic", "shape"], ARRIVAL_ORDER, alike=count("*")
    )
    samples = deduplicate_readable(
        raw_messages.select("*", position).join(
            broadcast_if_small(first_messages.select(position, "alike")), "place"
        )
    )
    return (
        samples.select(
            "*", inline(deduplicate_map_entries(parse_value_shapes("payload")))
        )
        .groupBy("topic", col("key").alias("field_name"))
        .agg(
            min_by(_inferred_type(col("value")), struct(*ARRIVAL_ORDER)).alias(
                "field_type"
            ),
            F.sum("alike").alias("messages"),
            F.sum(when(isnull("value"), col("alike")).otherwise(0)).alias(
                "null_values"
            ),
        )
    )


def _matches_avro_type(value_shape: Column, schema: AvroSchema) -> Column:
    """Check whether a value matches an Avro type. Null never matches."""
    depth = 0
    while isinstance(schema, dict) and type_name(schema) == "array":
        schema, depth = schema.get("items"), depth + 1
    pattern = _PRIMITIVE_PATTERNS.get(type_name(schema), "(?!)")
    for _ in range(depth):
        pattern = rf"\[(?:(?:{pattern}),?)*+\]"
    matches = value_shape.rlike(rf"\A(?:{pattern})\z")
    if integer_type := _INTEGER_TYPES.get(type_name(schema)):
        long_numbers = regexp_extract_all(value_shape, lit(r"-?\d{10,}"), 0)
        in_range = forall(
            long_numbers, lambda number: number.try_cast(integer_type).isNotNull()
        )
        matches &= (octet_length(value_shape) < 10) | in_range
    return null_as_false(matches)


def _required_fields(fields: Fields) -> list[str]:
    return [name for name, field in fields.items() if "default" not in field]


def _lookup_field_names(key_col: str, names_by_key: dict[object, list[str]]) -> Column:
    """Look up the field names for the value of ``key_col``, or null if there is no entry."""
    return (map_lookup(key_col, names_by_key) if names_by_key else lit(None)).cast(
        "array<string>"
    )


def payload_schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each payload against the schema referenced by its frame and count the violations."""
    schemas = {
        schema_id: schema.payload_fields
        for schema_id, schema in read_registry(spark, data_dir).by_id.items()
        if schema.payload_fields is not None
    }
    declarations = [
        {"schema_id": schema_id, "key": name, "declared": json.dumps(field["type"])}
        for schema_id, fields in schemas.items()
        for name, field in fields.items()
    ]
    arrow_schema = pa.schema(
        {"schema_id": pa.int64(), "key": pa.string(), "declared": pa.string()}
    )
    declared_types = spark.createDataFrame(
        pa.Table.from_pylist(declarations, arrow_schema)
    )
    type_checks = [
        when(
            col("declared") == type_json,
            _matches_avro_type(col("value"), json.loads(type_json)),
        )
        for type_json in sorted(
            {declaration["declared"] for declaration in declarations}
        )
    ]

    def make_absent_entry(key: Column) -> Column:
        return struct(key.alias("key"), lit(_ABSENT).alias("value"))

    is_known_schema = col("schema_id").isin(*schemas)
    required = _lookup_field_names(
        "schema_id", {i: _required_fields(fields) for i, fields in schemas.items()}
    )
    missing_entries = transform(
        array_except(required, map_keys("members")), make_absent_entry
    )
    entries = concat(deduplicate_map_entries(col("members")), missing_entries)
    violation = first_matching_rule(
        {
            "unknown_schema": ~is_known_schema,
            "unexpected": isnull("declared"),
            "missing": col("value") == _ABSENT,
            "wrong_type": ~coalesce(*type_checks, lit(False)),
        }
    )
    return (
        deduplicate_readable(read_table(spark, data_dir, "topic_messages"))
        .select("topic", "schema_id", parse_value_shapes("payload").alias("members"))
        .select(
            "*",
            inline(
                when(is_known_schema, entries).otherwise(
                    array(make_absent_entry(lit("")))
                )
            ),
        )
        .join(broadcast_if_small(declared_types), ["schema_id", "key"], "left")
        .select(
            "topic",
            "schema_id",
            col("key").alias("field_name"),
            violation.alias("problem"),
        )
        .dropna()
        .groupBy("topic", "schema_id", "field_name", "problem")
        .agg(count("*").alias("messages"))
    )


def compare_with_targets(
    messages: DataFrame, target_schemas: dict[str, Fields]
) -> DataFrame:
    """Compare each payload's keys with its topic's target schema.

    Adds ``status``, ``defaulted_fields`` and ``dropped_fields``.
    """
    keys = col("keys")
    expected = _lookup_field_names(
        "topic", {t: list(f) for t, f in target_schemas.items()}
    )
    required = _lookup_field_names(
        "topic",
        {topic: _required_fields(fields) for topic, fields in target_schemas.items()},
    )
    changes = {
        "defaulted_fields": array_except(expected, keys),
        "dropped_fields": array_except(keys, expected),
    }
    status = first_matching_rule(
        {
            "no_schema": expected.isNull(),
            "incompatible": arrays_overlap(required, "defaulted_fields"),
            "current": size(concat(*changes)) == 0,
        },
        otherwise="upgraded",
    )
    is_upgraded = col("status") == "upgraded"
    return (
        messages.withColumn("keys", payload_keys())
        .withColumns(changes)
        .withColumn("status", status)
        .withColumns(
            {n: when(is_upgraded, sort_array(n)).otherwise(array()) for n in changes}
        )
        .drop("keys")
    )


def upgraded_payload(fields: Fields) -> Column:
    """Parse ``payload`` into a struct of exactly ``fields``, using defaults for missing ones.

    The defaults are prepended to the JSON object, so the payload's own values override them.
    """
    defaults = {
        name: field["default"] for name, field in fields.items() if "default" in field
    }
    payload_json = col("payload")
    if defaults:
        separator = when(payload_json.rlike(r"\A\{\s*\}"), "").otherwise(",")
        payload_json = concat(
            lit(json.dumps(defaults)[:-1]), separator, substr(payload_json, lit(2))
        )
    types = {
        name: to_spark_type(field["type"]) or StringType()
        for name, field in fields.items()
    }
    return from_json(
        payload_json,
        StructType([StructField(*item) for item in types.items()]),
        STRICT_JSON_OPTIONS,
    )


def payload_schema_upgrade(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upgrade payloads of all versions to their topic's latest schema, where defaults allow.

    Writes one table per topic. Messages that cannot be upgraded are written to ``set_aside``.
    """
    target_schemas = {
        topic: schema.payload_fields
        for topic, schema in read_registry(spark, data_dir).by_topic.items()
        if schema.payload_fields is not None
    }
    metadata_cols = [*MESSAGE_POSITION_KEY, *ENVELOPE]
    messages = deduplicate_readable(read_table(spark, data_dir, "topic_messages"))
    compared = checkpoint(
        compare_with_targets(messages.select(*metadata_cols, "payload"), target_schemas)
    )

    is_compatible = col("status").isin("current", "upgraded")
    tables = {
        "set_aside": compared.where(~is_compatible).select(
            *metadata_cols, "payload", "status"
        )
    }
    for topic in collect_topic_names(compared.where(is_compatible)):
        payload = upgraded_payload(target_schemas[topic]).alias("payload")
        events = compared.where(is_compatible & (col("topic") == topic)).select(
            *metadata_cols, payload
        )
        tables[f"events_{encode_table_dir_name(topic)}"] = events
    SnapshotStore(spark, f"{resolve_output_dir(spark, target)}/upgraded").commit(
        **tables
    )
    return compared.select(
        *MESSAGE_POSITION_KEY, "status", "defaulted_fields", "dropped_fields"
    )
