"""Tests for column functions, using Python's string, datetime and JSON handling as a reference."""

import json
import sys
from datetime import UTC, datetime, timedelta
from uuid import UUID

import pytest
from pyspark.sql.functions import array, col, lit, map_from_entries

from kerbstone.functions.columns import deterministic_uuid
from kerbstone.functions.envelopes import payload_to_json
from kerbstone.functions.frames import (
    encode_frame,
    extract_frame_body,
    extract_schema_id,
)
from kerbstone.functions.json_text import deduplicate_map_entries, parse_value_shapes
from kerbstone.functions.text import WHITESPACE, simple_lower, trim_whitespace
from kerbstone.functions.times import (
    extract_date_parts,
    floor_ms,
    format_iso,
    parse_iso,
    add_hours,
)
from kerbstone.plans.ingest.messages import decode_messages, envelope_decode
from kerbstone.session import setting
from kerbstone.sources.tables import read_table
from tests.builders import event, framed, message, collect_rows, collect_values

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@pytest.fixture
def evaluate(spark):
    """Yield a function that evaluates an expression on column ``x`` in a non-UTC session."""

    def evaluate_expression(expression, data_type, values):
        df = spark.createDataFrame(list(enumerate(values)), f"n int, x {data_type}")
        return [value for _, value in collect_rows(df.select("n", expression))]

    with setting(spark, "spark.sql.session.timeZone", "America/St_Johns"):
        yield evaluate_expression


def test_whitespace_matches_unicode_white_space_property():
    separators = "\x1c\x1d\x1e\x1f"
    python_whitespace = {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }
    assert set(WHITESPACE) == python_whitespace - set(separators)


def test_trim_preserves_inner_whitespace_and_non_whitespace_characters(evaluate):
    texts = [
        f"{WHITESPACE}a \tb{WHITESPACE}",
        "\x1fa\N{ZERO WIDTH SPACE}",
        WHITESPACE,
        None,
    ]
    assert evaluate(trim_whitespace("x"), "string", texts) == [
        "a \tb",
        texts[1],
        "",
        "",
    ]


def test_simple_lower_maps_code_points_one_to_one(evaluate):
    lowered = evaluate(simple_lower("x"), "string", ["İRİS", "ΟΔΟΣ@X", "ẞÉ"])
    assert lowered == ["iris", "οδοσ@x", "ßé"]


def test_date_arithmetic_uses_utc_and_handles_pre_epoch_timestamps(evaluate):
    epoch_millis = [
        0,
        -1,
        -420_001,
        1_735_689_599_999,
        1_735_689_600_000,
        951_782_400_000,
    ]
    datetimes = [EPOCH + timedelta(milliseconds=ms) for ms in epoch_millis]
    assert evaluate(floor_ms("x", 420_000), "bigint", epoch_millis) == [
        ms // 420_000 * 420_000 for ms in epoch_millis
    ]
    assert evaluate(
        array(*extract_date_parts("x").values()), "bigint", epoch_millis
    ) == [[dt.year, dt.month, dt.day, dt.hour] for dt in datetimes]
    assert evaluate(format_iso("x"), "bigint", epoch_millis) == [
        dt.isoformat(timespec="seconds") for dt in datetimes
    ]


def test_add_hours_uses_elapsed_time_across_dst_transition(evaluate):
    start = datetime(2025, 3, 1, tzinfo=UTC)
    assert evaluate(add_hours("x", 720), "timestamp", [start]) == [
        start + timedelta(hours=720)
    ]


def test_parse_iso_accepts_only_iso_timestamps(evaluate):
    noon = datetime(2025, 1, 1, 12, tzinfo=UTC)
    cases = {
        "2025-01-01T12:00:00Z": noon,
        "2025-01-01T09:00:00.000000001-03:00": noon,
        "2025-01-01 12:00:00": noon,
        "2025": None,
        "now": None,
        "2025-13-01T00:00:00Z": None,
    }
    assert evaluate(parse_iso("x"), "string", cases) == list(cases.values())


def test_frames_round_trip_unsigned_schema_ids(evaluate):
    schema_ids = [1, 255, 2**31, 2**32 - 1]
    frame = encode_frame("x", lit(b"\xffbody"))
    assert evaluate(frame, "bigint", schema_ids) == [
        framed(b"\xffbody", schema_id) for schema_id in schema_ids
    ]
    assert evaluate(extract_schema_id(frame), "bigint", schema_ids) == schema_ids
    assert evaluate(extract_frame_body(frame), "bigint", [1]) == [b"\xffbody"]


def test_value_shapes_distinguish_json_types(evaluate):
    json_text = (
        r'{"a": "7", "b": 7, "c": 7.0, "d": null, "e\":" : ["x\\", "y\":"], "b": true}'
    )
    shapes = map_from_entries(deduplicate_map_entries(parse_value_shapes("x")))
    assert dict(evaluate(shapes, "string", [json_text])[0]) == {
        "a": "",
        "b": "true",
        "c": "7.0",
        "d": None,
        'e":': '["",""]',
    }


def test_deterministic_uuid_is_repeatable_and_differs_by_input(evaluate):
    first, repeated, different = evaluate(
        deterministic_uuid("x", col("x")[0], col("x")[1]),
        "array<string>",
        [["a", "bc"], ["a", "bc"], ["ab", "c"]],
    )
    assert first == repeated != different
    assert UUID(first).version == 8


# Deliberately malformed bodies that lenient JSON parsers would accept.
INVALID_ENVELOPES = [
    "{} {}",
    "{},{}",
    "{}]",
    '{}],"complete":false',
    "{'event_id': 'a'}",
    '{"event_id": "a",}',
    '{"event_id": 5}',
    '{"event_id": {"a": 1, "a": 2}}',
    '{"event_time": 1.0}',
    '{"event_time": "1"}',
    '{"event_time": 9223372036854775808}',
    '{"payload": "{}"}',
    '{"payload": []}',
    '{"payload": {"Gas": NaN}}',
    '{"payload": {"Gas": 01}}',
    '{"username": "a\tb"}',
    "[{}]",
    b'{"username": "\xc3"}',
]
VALID_ENVELOPES = [
    "{}",
    ' {"payload" : null, "event_id": null, "Event_Time": "x"}\n',
    '{"payload":{"a":1},"extra":{"b":2}}',
    '{"extra":{"payload":{"b":2}},"payload":{"a":1}}',
    '{"payload":{"a":1},"x\\"payload":{"b":2}}',
    '{"note":"\\"payload\\":{","payload":{"a":"}{\\\\","b":[1.50,1e2]}}',
    '{"payload":{"a":1},"payload":{"a":{"b":[{}]}}}',
    '{"payload":{"a":1,"a":2,"text":"' + "é\\n" * 100_000 + '"}}',
]


def test_decodes_only_well_formed_and_correctly_typed_envelopes(spark, data):
    bodies = [*VALID_ENVELOPES, *INVALID_ENVELOPES]
    data.add(
        "topic_messages", [message(i, framed(body)) for i, body in enumerate(bodies)]
    )
    decoded_df = decode_messages(read_table(spark, data.path, "topic_messages"))
    _, reasons, payloads = zip(
        *collect_rows(decoded_df, "msg_offset", "reason", "payload")
    )

    assert reasons == (None,) * len(VALID_ENVELOPES) + ("bad_body",) * len(
        INVALID_ENVELOPES
    )
    expected = [json.loads(body).get("payload") or {} for body in VALID_ENVELOPES]
    assert [json.loads(text) for text in payloads[: len(VALID_ENVELOPES)]] == expected
    field_counts = collect_rows(
        envelope_decode(spark, data.path), "msg_offset", "payload_fields"
    )
    assert field_counts == list(enumerate(map(len, expected)))


def test_payload_to_json_nulls_non_finite_floats_and_preserves_strings(spark, data):
    nan, infinity = float("nan"), float("inf")
    graphics = {
        "Clock": nan,
        "CarCoordinates": [[infinity, 1.5, -infinity]],
        "Split": "NaN",
        "TrackStatus": ':"Infinity"',
    }
    data.add("telemetry_events", [event(1, graphics=graphics)])
    events_df = read_table(spark, data.path, "telemetry_events")
    (json_text,) = collect_values(
        events_df.withColumn("text", payload_to_json()), "text"
    )
    actual = {
        name: value for name, value in json.loads(json_text).items() if name in graphics
    }
    assert actual == graphics | {"Clock": None, "CarCoordinates": [[None, 1.5, None]]}
