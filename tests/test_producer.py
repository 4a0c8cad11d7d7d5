"""Test publishing pages to topics: sessionization, identity, dead letters, reruns and restarts."""

import json
import struct
import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.functions import get_json_object, isnotnull, lit

from kerbstone.model.pages import GRAPHICS, PAGE_KINDS, PHYSICS, STATIC
from kerbstone.plans.capture.identity import build_new_identity_periods
from kerbstone.plans.capture.producer import Producer, capture_to_topics
from kerbstone.plans.capture.sessions import packet_reset_sessions
from kerbstone.plans.delivery.metrics import delivery_metrics_report, delivery_totals
from kerbstone.settings import ProducerSettings
from kerbstone.sources.bodies import AvroBodyCodec
from kerbstone.sources.registry import read_registry
from kerbstone.sources.tables import read_table
from kerbstone.sources.topics import FileTopics
from kerbstone.streaming.platform import capture_to_bronze_end_to_end
from kerbstone.streaming.producer import (
    EventStream,
    PageStream,
    capture_to_topics_stream,
)
from tests import builders as b
from tests.awkward import generate_edge_case_rows
from tests.builders import collect_rows, collect_values
from tests.failures import crash_after_next_batch
from tests.scans import files_opened


def read_published_messages(spark, target):
    return FileTopics(spark, f"{target}/topics").read()


@pytest.fixture
def run(data):
    """Create a capture run where Ann signs in after the first page and Bob before the last."""
    data.add(
        "stored_files",
        [
            b.file_snapshot(1, 1, b.user_file_text("ann", "ann", "bob")),
            b.file_snapshot(2, 4, b.user_file_text("bob", "ann", "bob")),
        ],
    )
    data.add(
        "page_captures",
        [
            b.capture(1, 0, PacketID=7),
            b.capture(2, 1, PacketID=8, SpeedKmh=88.5, Gas=float("nan")),
            b.capture(3, 2, GRAPHICS, PacketID=3, Split='{"}'),
            b.capture(4, 2, STATIC, Track="Ring"),
            b.capture(5, 3) | {"page_bytes": b"short"},
            b.capture(6, 4, PacketID=9),
        ],
    )
    return data


def test_new_session_starts_when_physics_packet_id_decreases(spark, data):
    packet_ids_by_run = {1: [1, 2, 3], 2: [1, 5, 2, 2, 3, 0], 3: [-1, 4], 4: [0, 0, 0]}
    pages = [
        b.capture(10 * run_id + step, step, run_id=run_id, PacketID=packet_id)
        for run_id, packet_ids in packet_ids_by_run.items()
        for step, packet_id in enumerate(packet_ids)
    ]
    pages += [b.capture(1, -1, GRAPHICS, run_id=3), b.capture(2, 2, GRAPHICS, run_id=2)]
    data.add("page_captures", pages)
    sessions_df = packet_reset_sessions(spark, data.path)

    assert collect_rows(
        sessions_df, "run_id", "session_ordinal", "physics_pages", "graphics_pages"
    ) == [
        (1, 0, 3, 0),
        (2, 0, 2, 0),
        (2, 1, 3, 1),
        (2, 2, 1, 0),
        (3, 0, 0, 1),
        (3, 1, 2, 0),
        (4, 0, 3, 0),
    ]
    assert len(set(collect_values(sessions_df, "session_id"))) == 7


def test_publishes_pages_as_keyed_framed_envelopes_idempotently(spark, run, target):
    run.add("schema_registry", b.full_registry([PHYSICS, GRAPHICS]))
    report = collect_rows(capture_to_topics(spark, run.path, target))
    assert collect_rows(capture_to_topics(spark, run.path, target)) == report

    messages = collect_rows(
        read_published_messages(spark, target),
        "msg_offset",
        "topic",
        "msg_key",
        "msg_value",
    )
    assert [(topic, key, value[:5]) for _, topic, key, value in messages] == [
        (PHYSICS.topic, b"ann:8", struct.pack(">BI", 0, 1)),
        (GRAPHICS.topic, b"ann:3", struct.pack(">BI", 0, 2)),
        (PHYSICS.topic, b"bob:9", struct.pack(">BI", 0, 1)),
    ]
    first, _, last = (json.loads(value[5:]) for *_, value in messages)
    payload = first.pop("payload")
    assert first == b.envelope(8, 1, session_id=last["session_id"])
    assert (len(payload), payload["SpeedKmh"], payload["Gas"]) == (51, 88.5, None)

    producer = Producer(spark, ProducerSettings(run.path, target))
    quarantined = collect_rows(producer.quarantine.table.read(), "capture_id", "reason")
    assert quarantined == [(1, "no_identity"), (5, "invalid_size")]
    dead_letters_df = producer.publisher.dead_letters.read()
    ((key, reason, body),) = collect_rows(
        dead_letters_df, "message_key", "reason", "payload"
    )
    assert (key, reason) == (f"ann:{json.loads(body)['event_id']}", "no_schema")
    assert key == report[2][-1]


def test_stream_output_matches_batch_across_restarts(spark, data, tmp_path):
    kind_order = {kind.name: index for index, kind in enumerate(PAGE_KINDS)}
    pages = generate_edge_case_rows("page_captures")
    pages.sort(
        key=lambda p: (
            p["captured_at"],
            kind_order.get(p["page_kind"], 0),
            p["capture_id"],
        )
    )
    data.add("stored_files", generate_edge_case_rows("stored_files"))
    data.add("schema_registry", b.full_registry([PHYSICS]))
    stream_dir = str(tmp_path / "streamed")
    batch_dir = str(tmp_path / "batched")

    data.add("page_captures", pages[:151])
    capture_to_topics_stream(spark, data.path, stream_dir)
    data.add("page_captures", pages[151:155])
    crash_after_next_batch(PageStream(spark, ProducerSettings(data.path, stream_dir)))
    data.add("page_captures", pages[155:])
    stream_counts_df = capture_to_topics_stream(spark, data.path, stream_dir)

    batch_report_df = capture_to_topics(spark, data.path, batch_dir)
    assert collect_rows(read_published_messages(spark, stream_dir)) == collect_rows(
        read_published_messages(spark, batch_dir)
    )
    group_keys = ["run_id", "session_ordinal", "usuario_id", "topic"]
    assert collect_rows(stream_counts_df, *group_keys, "messages") == collect_rows(
        batch_report_df.groupBy(*group_keys).count()
    )


def fail_topic(monkeypatch, failing_topic):
    original_write = FileTopics.write

    def failing_write(self, topic, framed):
        if topic == failing_topic:
            raise OSError("the broker is away")
        original_write(self, topic, framed)

    monkeypatch.setattr(FileTopics, "write", failing_write)


def test_idle_producer_retries_backlog_and_updates_journal(
    spark, data, target, monkeypatch
):
    monkeypatch.setattr("kerbstone.streaming.job.TEND_SECONDS", 0.1)
    data.add("schema_registry", b.full_registry())
    data.add("telemetry_events", [b.event(1)])
    stream = EventStream(spark, ProducerSettings(data.path, target))
    stop_event = threading.Event()
    original_write = FileTopics.write
    remaining_failures = iter(range(2))

    def fail_twice_then_write(self, topic, framed):
        if next(remaining_failures, None) is not None:
            raise OSError("the broker is away")
        original_write(self, topic, framed)
        stop_event.set()

    monkeypatch.setattr(FileTopics, "write", fail_twice_then_write)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(stream.follow, stop_event, 0.1)
        was_retried_while_running = stop_event.wait(120)
        stop_event.set()
        future.result()
    assert was_retried_while_running
    assert collect_values(read_published_messages(spark, target), "msg_offset") == [1]

    report_df = delivery_metrics_report(spark, target).drop("run_id", "buffer_errors")
    assert collect_rows(report_df)[-1][1:] == (1, 1, 1, 1, 1, 0)


def test_dead_letters_without_schema_are_not_read_until_registry_changes(
    spark, data, target, monkeypatch
):
    data.add("schema_registry", b.full_registry([PHYSICS]))
    data.add("telemetry_events", [b.event(1, topic=GRAPHICS.topic), b.event(2)])
    stream = EventStream(spark, ProducerSettings(data.path, target))
    with monkeypatch.context() as patch:
        fail_topic(patch, PHYSICS.topic)
        patch.setattr(stream, "tend", lambda: None)
        stream.drain()

    with files_opened() as opened_files:
        stream.tend()
    assert collect_values(read_published_messages(spark, target), "msg_offset") == [2]
    assert not [
        file
        for file in opened_files
        if GRAPHICS.topic in file or "delivery_log" in file
    ]

    data.add("schema_registry", b.full_registry([STATIC]))
    paths_before = set(Path(target).rglob("*"))
    stream.tend()
    assert set(Path(target).rglob("*")) == paths_before

    data.add("schema_registry", b.full_registry([GRAPHICS]))
    restarted_stream = EventStream(spark, stream.settings)
    restarted_stream.tend()
    assert collect_values(read_published_messages(spark, target), "msg_offset") == [
        1,
        2,
    ]
    assert restarted_stream.publisher.pending.lots() == []
    journal_totals = delivery_totals(restarted_stream.journal.read()).first().asDict()
    assert restarted_stream.counters() == journal_totals
    assert (journal_totals["retry_success"], journal_totals["backlog_size"]) == (2, 0)


def test_resumed_run_parses_only_new_user_files(spark, data):
    snapshots = [
        b.file_snapshot(i, 5 * i, b.user_file_text("ann", "ann")) for i in range(200)
    ]
    data.add(
        "stored_files",
        [*snapshots, b.file_snapshot(200, 1000, b.user_file_text("bob", "bob"))],
    )
    resume_state_df = spark.createDataFrame(
        [(1, b.at(990))], "run_id long, read_until timestamp"
    )
    periods_df, parsed_df = build_new_identity_periods(
        read_table(spark, data.path, "stored_files"), resume_state_df
    )
    assert collect_values(periods_df, "usuario_id") == ["bob"]
    assert collect_values(parsed_df, "read_at") == [b.at(990), b.at(995), b.at(1000)]


@pytest.mark.parametrize(
    "declared", [{"type": "int"}, {"type": ["null", "int"], "default": None}]
)
def test_long_is_narrowed_to_avro_int_only_within_range(spark, data, declared):
    schema = b.event_schema([{"name": "Gear", "type": "int"}])
    schema["fields"] = [{"name": "event_time"} | declared, schema["fields"][-1]]
    schema_override = {"schema_text": json.dumps(schema)}
    data.add(
        "schema_registry", [b.registration(PHYSICS.topic, 1, []) | schema_override]
    )
    event_times = [-(2**31) - 1, -(2**31), 2**31 - 1, 2**31]
    data.add(
        "telemetry_events",
        [b.event(1, event_time=t, physics={"Gear": 3}) for t in event_times],
    )

    codec = AvroBodyCodec(read_registry(spark, data.path))
    encoded_df = codec.encode(read_table(spark, data.path, "telemetry_events"))
    decoded_time = get_json_object(
        codec.as_json(lit(1), encoded_df.body), "$.event_time"
    )
    assert collect_rows(
        encoded_df, "event_time", decoded_time.cast("long"), isnotnull("event_json")
    ) == [
        (event_times[0], None, True),
        (event_times[1], event_times[1], False),
        (event_times[2], event_times[2], False),
        (event_times[3], None, True),
    ]
