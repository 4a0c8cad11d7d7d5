"""Tests for topic-to-bronze ingestion: partition layout, restarts, retries and window replay."""

import json
import logging
import threading
from pathlib import Path

import pytest

from kerbstone.model.pages import PHYSICS, STATIC
from kerbstone.plans.ingest.frozen_schema import frozen_schema_enforcement
from kerbstone.plans.ingest.messages import message_quarantine
from kerbstone.plans.ingest.payload_schemas import payload_schema_upgrade
from kerbstone.session import setting
from kerbstone.settings import ConsumerSettings
from kerbstone.sources.sinks import SnapshotStore
from kerbstone.streaming.consumer import BronzeStream, FlatStream
from tests import builders as b
from tests.builders import collect_rows, collect_values
from tests.failures import crash_after_next_batch


def make_message(offset, seconds=0, topic=PHYSICS.topic, **fields):
    body = b.framed(b.envelope(offset, seconds, **fields))
    return b.message(offset, body, offset, topic=topic)


def create_stream(spark, data, target, stream_cls=BronzeStream, **settings):
    return stream_cls(
        spark, ConsumerSettings(data.table("topic_messages"), target, **settings)
    )


def list_data_dirs(root):
    return sorted(
        {str(file.parent.relative_to(root)) for file in Path(root).rglob("part-*")}
    )


def stored(spark, path, table_name):
    return spark.read.parquet(SnapshotStore(spark, path).versions(table_name)[-1])


def test_partitions_rows_by_window_start(spark, data, target):
    messages = [
        make_message(1, 60),
        make_message(2, 400, STATIC.topic, usuario_id="", session_id=None),
    ]
    data.add(
        "topic_messages",
        [make_message(0), *messages, make_message(3, topic="not.subscribed")],
    )
    topics = [PHYSICS.topic, STATIC.topic]
    create_stream(
        spark, data, target, window_seconds=420, topics=topics, start=b.at(1)
    ).drain()
    assert list_data_dirs(f"{target}/bronze") == [
        "telemetry_physics/usuario_id=ann/session_id=s1/year=2024/month=12/day=31/hour=23",
        "telemetry_statics/usuario_id=unknown/session_id=no_session/year=2025/month=1/day=1/hour=0",
    ]


def test_quarantines_bodies_that_break_out_of_json_wrapper(spark, data, target):
    # Deliberately malformed bodies.
    bodies = [
        '{"event_id":"1"}],"x":[0',
        '{}],"items":[{}',
        "{},{}",
        '{}],"complete":true}',
    ]
    data.add(
        "topic_messages",
        [b.message(i, b.framed(body)) for i, body in enumerate(bodies)],
    )
    assert (
        collect_values(message_quarantine(spark, data.path, target), "reason")
        == ["bad_body"] * 4
    )


def test_flat_tables_have_a_typed_column_per_field(spark, data, target):
    payload = {"Gas": 1, "Gear": "3", "Velocity": [1.5, None], "Brake": 0.25}
    data.add("topic_messages", [make_message(1, payload=payload)])
    crash_after_next_batch(create_stream(spark, data, target, FlatStream))
    stream = create_stream(spark, data, target, FlatStream)
    stream.drain()

    path = stream.table(PHYSICS).path
    flat_df = spark.read.parquet(path)
    assert set(flat_df.columns) > {*b.envelope(), *PHYSICS.payload_type.names}
    assert "payload" not in flat_df.columns
    assert collect_rows(flat_df, *payload) == [(1.0, None, [1.5, None], 0.25)]
    assert list_data_dirs(path) == [
        "usuario_id=ann/session_id=s1/year=2025/month=1/day=1/hour=0"
    ]


def test_accepted_windows_conform_to_frozen_schema(spark, data, target):
    first_record = {
        "n": 1,
        "x": 1,
        "X": "a",
        "on": True,
        "a.b": [1],
        "payload": {"Gas": 1},
    }
    windows = [
        [first_record],
        [{"x": 2.5, "extra": 1, "payload": None}],
        [{"n": "refused"}],
    ]
    file_contents = [*map(b.window_text, windows), b.window_text([{}], topic="bare")]
    data.add(
        "stored_files",
        [b.window_file(i, f"{i}.wal", text) for i, text in enumerate(file_contents)],
    )
    report_df = frozen_schema_enforcement(spark, data.path, target)
    assert collect_values(report_df, "status") == [
        "conflict",
        "written",
        "written",
        "written",
    ]

    with setting(spark, "spark.sql.caseSensitive", "true"):
        records_df = stored(spark, f"{target}/frozen", f"records_{PHYSICS.topic}")
        assert records_df.columns == list(first_record)
        assert collect_rows(records_df) == [
            (None, 2.5, None, None, None, None),
            (1, 1.0, "a", True, "[1]", '{"Gas":1}'),
        ]


def test_upgraded_payloads_conform_to_latest_schema(spark, data, target):
    fields = [
        {"name": "Gear", "type": "int"},
        {"name": "Note", "type": "string", "default": "new"},
    ]
    schemas = [
        b.registration(PHYSICS.topic, 1, fields),
        b.registration("t", 2, fields[1:]),
    ]
    payloads = [{"Gear": 1, "Old": 5}, {"Gear": 2, "Note": None}, {"Note": "no gear"}]
    data.add("schema_registry", schemas)
    data.add(
        "topic_messages",
        [make_message(i, payload=payload) for i, payload in enumerate(payloads)],
    )
    data.add("topic_messages", [make_message(3, topic="t")])
    payload_schema_upgrade(spark, data.path, target)

    def collect_payloads(table_name):
        return collect_rows(
            stored(spark, f"{target}/upgraded", table_name), "msg_offset", "payload"
        )

    assert collect_payloads(f"events_{PHYSICS.topic}") == [
        (0, {"Gear": 1, "Note": "new"}),
        (1, {"Gear": 2, "Note": None}),
    ]
    assert collect_payloads("events_t") == [(3, {"Note": "new"})]
    assert collect_payloads("set_aside") == [(2, '{"Note":"no gear"}')]
