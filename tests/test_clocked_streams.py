"""Tests for clock-based closing of windows and buckets across batches, restarts and idle periods."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbstone.plans.usage.timeliness import anchored_buckets
from kerbstone.sources.tables import stream_table
from kerbstone.streaming.open_buckets import OpenBuckets
from kerbstone.streaming.window_closing import WindowClosing
from tests import builders as b
from tests.builders import collect_rows
from tests.failures import crash_after_next_batch


def make_received_event(
    record_id, event_seconds, received_seconds, user_id="ann", **fields
):
    return b.event(record_id, event_seconds, usuario_id=user_id, **fields) | {
        "received_at": b.at(received_seconds)
    }


@pytest.fixture
def start(spark, data, target):
    """Return a factory for streaming jobs that read one file per micro-batch."""
    events_df = stream_table(spark, data.path, "telemetry_events", 1)
    return lambda stream_cls, **kwargs: stream_cls(events_df, target, **kwargs)


def run_until_announced(stream):
    original_announce = stream.announce
    stop_event = threading.Event()

    def announce_and_stop(closed_df):
        original_announce(closed_df)
        if not closed_df.where("topic IS NOT NULL").isEmpty():
            stop_event.set()

    stream.announce = announce_and_stop
    with ThreadPoolExecutor() as pool:
        future = pool.submit(stream.follow, stop_event, 0.1)
        future.add_done_callback(lambda _: stop_event.set())
        stopped_before_timeout = stop_event.wait(120)
        stop_event.set()
        future.result()
    assert stopped_before_timeout


def test_announces_each_window_once_and_retains_late_rows(data, start):
    def collect_announcements():
        columns = ("start_ms", "usuario_id", "records", "closed_by", "closed_at")
        return collect_rows(stream.announcements.read(), *columns)

    data.add(
        "telemetry_events",
        [
            make_received_event(1, 10, 11),
            make_received_event(2, 20, 299.999),
            make_received_event(3, 900, 30),
        ],
    )
    crash_after_next_batch(start(WindowClosing))
    # Bob's event closes Ann's window, so her next event is late. The pre-1970 event is late too.
    late_events = [
        make_received_event(5, 30, 301, physics={"Gear": 4}),
        make_received_event(6, 0, 302, "", event_time=-1),
    ]
    data.add(
        "telemetry_events", [make_received_event(4, 300, 300, "bob"), *late_events]
    )
    stream = start(WindowClosing)
    stream.drain()
    first_window = (b.epoch_ms(0), "ann", 2, "clock", b.at(300))
    assert collect_announcements() == [first_window]
    state_metrics = [
        p.stateOperators[0] for p in stream.stateful.recentProgress if p.stateOperators
    ]
    assert state_metrics[-1].numRowsTotal == 2

    # Record 7 was received on time, but reaches the stream after its window was announced.
    data.add(
        "telemetry_events",
        [make_received_event(7, 40, 41), make_received_event(8, 310, 311, "bob")],
    )
    start(WindowClosing).shut_down()
    shutdown_windows = [
        (b.epoch_ms(300), "bob", 2, "shutdown", None),
        (b.epoch_ms(900), "ann", 1, "shutdown", None),
    ]
    assert collect_announcements() == [first_window, *shutdown_windows]
    corrections = collect_rows(
        stream.corrections.read(), "record_id", "usuario_id", "physics.Gear"
    )
    assert corrections == [(5, "ann", 4), (6, "", None), (7, "ann", None)]


def test_live_clock_closes_idle_window_only_after_backlog_is_processed(data, start):
    data.add("telemetry_events", [make_received_event(1, 10, 11)])
    data.add(
        "telemetry_events",
        [make_received_event(2, 12, 13), make_received_event(3, 600, 14)],
    )
    stream = start(WindowClosing, live_clock=b.at(400).timestamp)
    run_until_announced(stream)
    columns = ("closed_by", "closed_at", "announced_records", "corrections")
    assert collect_rows(stream.status(), *columns) == [("clock", b.at(400), 2, 0)]


def test_streaming_buckets_match_batch_result(spark, data, start):
    batches = [
        [
            make_received_event(1, -900, 5),
            make_received_event(2, -900, 6),
            make_received_event(3, 10, 11),
            make_received_event(4, 700, 12, "bob"),
        ],
        [
            make_received_event(5, -900, 12, schema_version=2),
            make_received_event(6, 20, 301),
            make_received_event(7, 305, 306, "bob"),
        ],
        [
            make_received_event(8, 30, 307),
            make_received_event(9, 310, 311),
            make_received_event(10, 40, 312),
        ],
        [make_received_event(11, 0, 900, "bob")],
    ]
    data.add("telemetry_events", batches[0])
    crash_after_next_batch(start(OpenBuckets))
    for batch in batches[1:]:
        data.add("telemetry_events", batch)
    stream = start(OpenBuckets)
    stream.shut_down()
    assert collect_rows(stream.closed()) == collect_rows(
        anchored_buckets(spark, data.path)
    )
    assert collect_rows(
        stream.closed().where("records > 1"), "first_record_id", "schema_versions"
    ) == [
        (3, [1, 2]),
        (4, [1]),
        (9, [1]),
    ]


def test_idle_bucket_survives_restart_and_closes_on_timeout(data, start):
    data.add(
        "telemetry_events",
        [make_received_event(n, n / 100, n / 100) for n in range(5000)],
    )
    active_stream = start(OpenBuckets)
    active_stream.drain()
    assert active_stream.closed().isEmpty()
    assert (
        sum(progress.numInputRows for progress in active_stream.stateful.recentProgress)
        < 5
    )

    idle_stream = start(OpenBuckets, live_clock=b.at(300).timestamp)
    run_until_announced(idle_stream)
    assert collect_rows(idle_stream.closed(), "first_record_id", "records") == [
        (0, 5000)
    ]
