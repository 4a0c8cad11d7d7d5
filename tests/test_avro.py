"""Test the Avro functions against a row-at-a-time reference encoder."""

import hashlib
import json
import math
import struct

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_type

from kerbstone.functions.avro import decode_avro, encode_avro
from kerbstone.model.avro_schemas import to_spark_type
from kerbstone.model.pages import PHYSICS
from kerbstone.plans.delivery.avro_wire import (
    find_round_trip_mismatches,
    avro_wire_round_trip,
    encode_events,
)
from kerbstone.sources.registry import read_registry
from kerbstone.sources.tables import read_table, table_path
from tests.awkward import generate_edge_case_rows
from tests.builders import event, registration, collect_rows, collect_values


def array_schema(items):
    return {"type": "array", "items": items}


def record_schema(**field_types):
    fields = [
        {"name": name, "type": avro_type} for name, avro_type in field_types.items()
    ]
    return {"type": "record", "name": "_".join(field_types), "fields": fields}


SCHEMA = record_schema(
    small="int",
    large="long",
    flag="boolean",
    grid=array_schema(array_schema("float")),
    parts=array_schema(record_schema(label="string", weight="double")),
)
RECORD_STRATEGY = st.fixed_dictionaries(
    {
        "small": st.integers(-(2**31), 2**31 - 1),
        "large": st.integers(-(2**63), 2**63 - 1)
        | st.sampled_from([-(2**63), 2**63 - 1]),
        "flag": st.booleans(),
        "grid": st.lists(st.lists(st.floats(width=32), max_size=4), max_size=70),
        "parts": st.lists(
            st.fixed_dictionaries({"label": st.text(), "weight": st.floats()})
        ),
    }
)


def encode_varint(number):
    zigzag, data = (number << 1) ^ (number >> 63), b""
    while zigzag > 127:
        zigzag, data = zigzag >> 7, data + bytes([zigzag & 127 | 128])
    return data + bytes([zigzag])


def encoded(value, schema):
    """Encode one value as Avro binary, raising ``LookupError`` if a required value is missing."""
    if value is None:
        raise LookupError(schema)
    match schema:
        case {"fields": fields}:
            values = [value.get(field["name"]) for field in fields]
            return b"".join(
                encoded(
                    field.get("default") if field_value is None else field_value,
                    field["type"],
                )
                for field_value, field in zip(values, fields)
            )
        case {"items": items}:
            block = encode_varint(len(value)) + b"".join(
                encoded(item, items) for item in value
            )
            return block + b"\0" if value else block
        case "string":
            return encode_varint(len(value.encode())) + value.encode()
        case "float" | "double":
            return struct.pack(
                f"<{schema[0]}", math.nan if math.isnan(value) else value
            )
        case "boolean":
            return bytes([value])
    return encode_varint(value)


def apply_codec_function(spark, codec_fn, values, arrow_type, schema):
    table = pa.table({"n": range(len(values)), "x": pa.array(values, arrow_type)})
    result_df = (
        spark.createDataFrame(table).coalesce(1).select("n", codec_fn("x", schema))
    )
    return [value for _, value in collect_rows(result_df)]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(RECORD_STRATEGY, min_size=1, max_size=20))
def test_arbitrary_records_match_reference_encoding_and_round_trip(spark, values):
    arrow_type = to_arrow_type(to_spark_type(SCHEMA))
    bodies = apply_codec_function(
        spark, encode_avro, [*values, None], arrow_type, SCHEMA
    )
    assert bodies == [*(encoded(value, SCHEMA) for value in values), None]
    decoded = apply_codec_function(spark, decode_avro, bodies, pa.binary(), SCHEMA)
    assert json.dumps(decoded, sort_keys=True) == json.dumps(
        [*values, None], sort_keys=True
    )


def test_java_avro_library_decodes_encoded_record(spark):
    value = {
        "small": -64,
        "large": 2**40,
        "flag": True,
        "grid": [[1.5], []],
        "parts": [{"label": "é", "weight": -0.25}],
    }
    (body,) = apply_codec_function(
        spark, encode_avro, [value], to_arrow_type(to_spark_type(SCHEMA)), SCHEMA
    )
    avro = spark._jvm.org.apache.avro
    reader = avro.generic.GenericDatumReader(
        avro.Schema.Parser().parse(json.dumps(SCHEMA))
    )
    record = reader.read(None, avro.io.DecoderFactory.get().binaryDecoder(body, None))
    assert json.loads(record.toString()) == value


def test_nullable_unions_are_compatible_with_java_avro_library(spark):
    nested_schema = record_schema(note=["string", "null"], gear=["null", "int"])
    nested_schema["fields"][0]["default"] = ""
    schema = record_schema(
        part=["null", nested_schema], laps=["null", array_schema(["null", "long"])]
    )
    for field in schema["fields"]:
        field["default"] = None
    complete = [
        {"part": None, "laps": None},
        {"part": {"note": None, "gear": -1}, "laps": []},
        {"part": {"note": "é", "gear": 0}, "laps": [7, 2**40]},
    ]
    incomplete = [None, {"part": {"note": "no gear"}}, {"laps": [None]}]
    arrow_type = to_arrow_type(to_spark_type(schema))
    bodies = apply_codec_function(
        spark, encode_avro, complete + incomplete, arrow_type, schema
    )
    assert bodies[3:] == [None] * 3

    avro = spark._jvm.org.apache.avro
    reader = avro.generic.GenericDatumReader(
        avro.Schema.Parser().parse(json.dumps(schema))
    )
    decoders = (
        avro.io.DecoderFactory.get().binaryDecoder(body, None) for body in bodies[:3]
    )
    assert [
        json.loads(reader.read(None, decoder).toString()) for decoder in decoders
    ] == complete

    # The last body is intentionally corrupt: its union branch index is out of range.
    external_bodies = [b"\x00\x02\x04\x00\x02\x06\x00", b"\x04\x00"]
    decoded = apply_codec_function(
        spark, decode_avro, bodies[:3] + external_bodies, pa.binary(), schema
    )
    assert decoded == [*complete, {"part": None, "laps": [None, 3]}, None]
    assert (
        apply_codec_function(spark, decode_avro, bodies[:1], pa.binary(), schema)
        == complete[:1]
    )


def test_encodes_events_with_nullable_schema_fields(spark, data):
    fields = [
        {"name": "Gear", "type": ["null", "int"], "default": None},
        {"name": "Note", "type": ["null", "string"], "default": None},
    ]
    data.add("schema_registry", [registration(PHYSICS.topic, 1, fields)])
    data.add(
        "telemetry_events",
        [event(1, physics={"Gear": 3}), event(2, physics={"Gas": 1.0})],
    )
    with_gear, without_gear = collect_rows(avro_wire_round_trip(spark, data.path))
    assert (with_gear[1], without_gear[1], with_gear[2] - without_gear[2]) == (
        "encoded",
        "encoded",
        1,
    )


def test_malformed_bodies_decode_to_null_without_affecting_other_rows(spark):
    schema = record_schema(text="string", numbers=array_schema("int"))
    # All but the first two bodies are intentionally corrupt.
    expected_by_body = {
        b"\x02a\x02\x02\x02\x04\x00": {"text": "a", "numbers": [1, 2]},
        b"\x00\x03\x04\x02\x04\x00": {"text": "", "numbers": [1, 2]},
        b"": None,
        b"\x02a\x02\x02": None,
        b"\x00\x00\x00": None,
        b"\x02\xff\x00": None,
        b"\x01\x00": None,
        encode_varint(2**62) + b"\x00": None,
        b"\x00" + encode_varint(-(2**63)) + b"\x00\x00": None,
        b"\x00\x02" + encode_varint(2**31) + b"\x00": None,
        b"\xff" * 30: None,
    }
    assert apply_codec_function(
        spark, decode_avro, list(expected_by_body), pa.binary(), schema
    ) == list(expected_by_body.values())


def expected_outcomes(data_dir):
    registry_table = pq.read_table(table_path(data_dir, "schema_registry")).sort_by(
        "schema_version"
    )
    schemas = {
        row["subject"]: json.loads(row["schema_text"])
        for row in registry_table.to_pylist()
    }
    for row in pq.read_table(table_path(data_dir, "telemetry_events")).to_pylist():
        schema = schemas.get(f"{row['topic']}-value")
        payload = row["physics"] or row["graphics"] or row["statics"]
        if not isinstance(schema, dict):
            yield row["record_id"], "no_schema", None, None
            continue
        try:
            body = encoded(row | {"payload": payload}, schema)
            yield row["record_id"], "encoded", len(body), hashlib.sha256(
                body
            ).hexdigest()
        except LookupError:
            yield row["record_id"], "incomplete", None, None


def test_sample_events_round_trip(spark, sample_dir):
    assert collect_rows(avro_wire_round_trip(spark, sample_dir)) == sorted(
        expected_outcomes(sample_dir)
    )


def test_edge_case_events_round_trip(spark, data):
    for table in ("telemetry_events", "schema_registry"):
        data.add(table, generate_edge_case_rows(table))
    data.add("telemetry_events", [event(-1, topic="plain", physics={})])
    outcomes = collect_rows(avro_wire_round_trip(spark, data.path))
    assert outcomes == sorted(expected_outcomes(data.path))
    assert {outcome for _, outcome, *_ in outcomes} == {
        "encoded",
        "incomplete",
        "no_schema",
    }


def test_round_trip_check_detects_tampered_message(spark, data):
    note_field = {"name": "Note", "type": "string", "default": "'\\"}
    fields = [{"name": "Gear", "type": "long"}, note_field]
    data.add("schema_registry", [registration(PHYSICS.topic, 1, fields)])
    data.add("telemetry_events", [event(i, physics={"Gear": i}) for i in (1, 2)])
    registry = read_registry(spark, data.path)
    messages_df = encode_events(
        read_table(spark, data.path, "telemetry_events"), registry
    )
    assert collect_values(messages_df, "msg_value")[0].endswith(b"\x02\x04'\\")

    replace_last_byte_sql = "concat(substr(msg_value, 1, length(msg_value) - 1), X'41')"
    tampered_value = expr(f"if(record_id = 2, {replace_last_byte_sql}, msg_value)")
    mismatches_df = find_round_trip_mismatches(
        messages_df.withColumn("msg_value", tampered_value), registry
    )
    assert collect_values(mismatches_df, "record_id") == [2]
