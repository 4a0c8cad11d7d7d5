"""Tests for compaction and the silver tables."""

from pathlib import Path

import pytest

from kerbstone.model.pages import GRAPHICS, PHYSICS
from kerbstone.plans.ingest.messages import deduplicate_readable
from kerbstone.plans.lake.catalog import silver_catalog
from kerbstone.plans.lake.daily_merge import (
    SilverEvents,
    compute_load_stats,
    merge_pending_days,
)
from kerbstone.plans.lake.gold import GoldTables, refresh_lake
from kerbstone.plans.lake.silver import silver_dedup
from kerbstone.sources.filesystem import FileSystem
from kerbstone.sources.sinks import SnapshotStore
from kerbstone.sources.tables import read_table
from tests import builders as b
from tests.builders import collect_rows, collect_values


def test_silver_has_a_flat_table_per_payload_type(spark, data, target):
    original = b.event(1, physics={"Gear": 1})
    duplicate = original | {"record_id": 2, "physics": {"Gear": 2}}
    data.add(
        "telemetry_events",
        [duplicate, original, b.event(3, graphics={"Flag": 2}), b.event(4)],
    )
    for _ in range(2):
        silver_dedup(spark, data.path, target)
        history = SnapshotStore(spark, f"{target}/silver").history()
        physics_df, graphics_df, no_payload_df = (
            spark.read.parquet(history[name][-1])
            for name in ("physics", "graphics", "without_payload")
        )
        assert set(physics_df.columns) > set(PHYSICS.payload_type.names)
        assert collect_rows(physics_df, "record_id", "copies", "Gear") == [(1, 2, 1)]
        assert collect_rows(graphics_df, "record_id", "Flag") == [(3, 2)]
        assert collect_values(no_payload_df, "record_id") == [4]


def test_catalog_is_queryable_from_other_sessions_and_stats_skip_null_wheels(
    spark, data, target
):
    points = [[1.0, 2.0, 3.0], None, [4.0, 5.0, 6.0], [7.0, 8.0, 9.0]]
    data.add("telemetry_events", [b.event(1, physics={"TyreContactPoint": points})])
    silver_catalog(spark, data.path, target, database="analysts")

    other_session = spark.newSession()
    assert collect_rows(
        other_session.table("analysts.silver_physics"), "record_id", "event_date"
    ) == [(1, b.START.date())]
    assert other_session.table("analysts.silver_graphics").count() == 0
    field_stats_df = other_session.table("analysts.silver_catalog").where(
        "field_name = 'TyreContactPoint'"
    )
    assert collect_rows(field_stats_df, "value_count", "min_value", "max_value") == [
        (9, 1.0, 9.0)
    ]


def test_daily_loads_upsert_and_are_idempotent(spark, data, tmp_path):
    def make_message(offset, event_id, day):
        body = b.envelope(event_id, payload={"TC": offset})
        return b.message(
            offset, b.framed(body), day * b.DAY + offset, topic=GRAPHICS.topic
        )

    def read_messages():
        return read_table(spark, data.path, "topic_messages")

    def collect_events(silver):
        return collect_rows(
            silver.table(GRAPHICS), "event_id", "TC", "copies", "last_seen"
        )

    incremental, full_load = (
        SilverEvents(spark, str(tmp_path / name)) for name in ("daily", "at_once")
    )
    data.add(
        "topic_messages",
        [make_message(1, 1, 0), make_message(1, 1, 0), make_message(2, 1, 0)],
    )
    merge_pending_days(read_messages(), incremental)
    assert collect_events(incremental) == [("1", 1, 2, b.at(2))]

    data.add(
        "topic_messages",
        [
            make_message(3, 2, 0),
            make_message(4, 1, 1),
            make_message(5, 3, 1),
            make_message(6, 3, 3),
        ],
    )
    merge_pending_days(read_messages(), incremental, loads_per_commit=1)
    incremental.apply(
        deduplicate_readable(read_messages()), compute_load_stats(read_messages())
    )
    merge_pending_days(read_messages(), full_load)
    assert collect_events(incremental) == [
        ("1", 1, 3, b.at(b.DAY + 4)),
        ("2", 3, 1, b.at(3)),
        ("3", 5, 2, b.at(3 * b.DAY + 6)),
    ]
    assert collect_events(full_load) == collect_events(incremental)
    assert collect_rows(full_load.ledger()) == collect_rows(incremental.ledger())
    assert dict(incremental.table(GRAPHICS).dtypes)["TC"] == "int"


def test_late_arriving_day_updates_silver_and_only_affected_gold_sessions(
    spark, data, target, monkeypatch
):
    def make_lap_message(offset, day, lap_no, last_lap_ms, session_id="s1"):
        payload = {
            "CompletedLaps": lap_no,
            "ILastTime": last_lap_ms,
            "IsValidLap": 1,
            "IsInPitLane": 0,
        }
        body = b.framed(b.envelope(lap_no, payload=payload, session_id=session_id))
        return b.message(offset, body, day * b.DAY, topic=GRAPHICS.topic)

    def refresh():
        return refresh_lake(read_table(spark, data.path, "topic_messages"), target)

    data.add(
        "topic_messages",
        [
            make_lap_message(1, 0, 0, 0),
            make_lap_message(2, 2, 1, 95),
            make_lap_message(3, 2, 0, 0, "other"),
        ],
    )
    refresh()
    data.add("topic_messages", [make_lap_message(4, 1, 1, 90)])
    with monkeypatch.context() as skip_gold_patch:
        skip_gold_patch.setattr(GoldTables, "refresh", lambda *_: None)
        refresh()
    pace_df = refresh().read("session_pace")

    assert collect_rows(pace_df, "session_id", "laps", "best_ms") == [
        ("other", 1, None),
        ("s1", 2, 90),
    ]
    silver_df = SilverEvents(spark, target).read()
    assert collect_rows(silver_df, "msg_offset", "copies") == [(1, 1), (3, 1), (4, 2)]
    rewritten_df = SnapshotStore(spark, f"{target}/gold_sessions").read(
        "sessions", "session_id string"
    )
    assert collect_values(rewritten_df, "session_id") == ["s1"]
