"""Tests that live tables converge regardless of input order, batch boundaries and restarts."""

import logging

import pytest

from kerbstone.plain_sql import load_query_sql
from kerbstone.queries import QUERIES
from kerbstone.settings import ConsumerSettings
from kerbstone.sources.tables import stream_table
from kerbstone.streaming.live_telemetry import DistinctEvents, window_summaries
from kerbstone.streaming.monitoring import ConsumptionCounters, SchemaAlerts
from tests import builders as b
from tests.awkward import generate_edge_case_rows
from tests.builders import collect_rows, collect_values
from tests.comparing import assert_matches_sql
from tests.failures import crash_after_next_batch

STREAMED_TABLES = {
    "stream_window_summary": "telemetry_events",
    "stream_live_driver_state": "telemetry_events",
    "stream_active_logins": "auth_requests",
    "stream_new_schema_alerts": "topic_messages",
    "topic_consumption_metrics": "topic_messages",
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_live_table_matches_reference_sql_after_each_restart(spark, data, target, name):
    for table in ("app_users", "schema_registry"):
        data.add(table, generate_edge_case_rows(table))
    rows = generate_edge_case_rows(STREAMED_TABLES[name], seed=1)
    for batch in (rows[::2], rows[1::2]):
        data.add(STREAMED_TABLES[name], batch)
        live_df = QUERIES[name](spark, data.path, target)
        assert assert_matches_sql(live_df, load_query_sql(name), data.path) > 0


def test_replayed_batch_is_not_double_counted(spark, data, target):
    stream = window_summaries(
        stream_table(spark, data.path, "telemetry_events"), target
    )
    data.add("telemetry_events", [b.event(1, 10), b.event(2, b.DAY)])
    crash_after_next_batch(stream)
    data.add("telemetry_events", [b.event(3, 20, received_at=b.at(2 * b.DAY))])
    stream.drain()
    assert collect_rows(
        stream.table.read(), "window_start", "records", "late_records"
    ) == [
        (b.at(0), 2, 1),
        (b.at(b.DAY), 1, 0),
    ]


def test_removes_duplicate_arriving_after_restart(spark, data, target):
    stream = DistinctEvents(
        stream_table(spark, data.path, "telemetry_events", 1), target
    )
    original = b.event(5, event_time=-1, physics={"Gear": 3})
    data.add("telemetry_events", [original, original | {"record_id": 6}])
    crash_after_next_batch(stream)
    data.add("telemetry_events", [b.event(7, 9 * b.DAY)])
    resampled = original | {"record_id": 8, "event_time": -2}
    data.add("telemetry_events", [original | {"record_id": 1}, resampled])
    stream.drain()
    assert collect_rows(stream.table.read(), "record_id", "physics.Gear") == [
        (5, 3),
        (7, None),
        (8, 3),
    ]


def test_far_future_event_time_in_later_batch_does_not_break_stream(
    spark, data, target
):
    microsecond_event = b.event(2, event_time=1000 * b.START_MS)
    for events in (
        [b.event(1)],
        [microsecond_event],
        [microsecond_event | {"record_id": 3}],
    ):
        data.add("telemetry_events", events)
        deduplicated_df = QUERIES["stream_redelivery_dedup"](spark, data.path, target)
    assert collect_values(deduplicated_df, "record_id") == [1, 2]


def test_alerts_once_per_new_schema_id(spark, data, target, caplog):
    stream = SchemaAlerts(spark, ConsumerSettings(data.table("topic_messages"), target))
    data.add("topic_messages", [b.message(5, b.framed("{}", 7), 5)])
    crash_after_next_batch(stream)
    earlier_message = b.message(1, b.framed("{}", 7), 1)
    malformed_message = b.message(2, b.framed("{", 9))
    data.add(
        "topic_messages",
        [earlier_message, malformed_message, b.message(6, b.framed("{}", 8))],
    )
    stream.drain()

    assert [m for m in caplog.messages if "new schema" in m] == [
        "new schema ids: [7]",
        "new schema ids: [8]",
    ]
    assert collect_values(stream.alerts.read(), "schema_id") == [7, 8]
    assert collect_rows(stream.sightings.read(), "schema_id", "msg_offset") == [
        (7, 1),
        (8, 6),
    ]


def test_logs_counters_for_every_batch(spark, data, target, caplog):
    caplog.set_level(logging.INFO, "kerbstone")
    for offset in (1, 2):
        data.add("topic_messages", [b.message(offset, b.framed("{}"))])
    settings = ConsumerSettings(data.table("topic_messages"), target, batch_limit=1)
    ConsumptionCounters(spark, settings).drain()
    reports = [
        record.args for record in caplog.records if "consumed so far" in record.msg
    ]
    assert [report["bytes_consumed"] for report in reports] == [7, 14]
