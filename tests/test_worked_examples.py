"""Query tests on small inputs with hand-computed expected results."""

import math

import pytest

from kerbstone import queries
from kerbstone.model.pages import GRAPHICS, STATIC
from tests import builders as b
from tests.builders import collect_rows

RING_TRACK_EVENT = b.event(999, topic=STATIC.topic, statics={"Track": "ring"})


def make_graphics_event(record_id, seconds, lap_no=0, **fields):
    defaults = {"CompletedLaps": lap_no, "IsValidLap": 1, "IsInPitLane": 0}
    return b.event(record_id, seconds, topic=GRAPHICS.topic, graphics=defaults | fields)


def test_lap_times_come_from_next_lap_and_rerun_overwrites_summary(spark, data, target):
    def run_lap_summary():
        laps = queries.lap_summary(spark, data.path, target)
        return collect_rows(
            laps, "lap_no", "track", "lap_ms", "is_valid", "used_pit_lane", "is_clean"
        )

    first_laps = [
        make_graphics_event(1, 0, 0, ILastTime=2**31 - 1),
        make_graphics_event(2, 90, 1, ILastTime=90_000),
    ]
    data.add("telemetry_events", [RING_TRACK_EVENT, *first_laps])
    assert run_lap_summary() == [
        (0, "ring", 90_000, True, False, True),
        (1, "ring", None, True, False, False),
    ]

    later_events = [
        make_graphics_event(3, 100, 1, IsInPitLane=None),
        make_graphics_event(4, 181, 2, ILastTime=91_000, IsValidLap=0),
    ]
    data.add(
        "telemetry_events", [*later_events, make_graphics_event(5, 5, 0, IsInPitLane=1)]
    )
    assert run_lap_summary() == [
        (0, "ring", 90_000, True, True, False),
        (1, "ring", 91_000, True, False, False),
        (2, "ring", None, False, False, False),
    ]


def test_pit_stop_ends_at_first_row_outside_pit_lane(spark, data):
    pit_states = [
        (0, 1, 0),
        (10, 0, 0),
        (20, 1, 0),
        (25, 1, 1),
        (33, 1, 0),
        (40, 0, 0),
        (50, 1, 1),
    ]
    data.add(
        "telemetry_events",
        [
            make_graphics_event(
                i,
                seconds,
                IsInPitLane=in_lane,
                IsInPit=stopped,
                CurrentTyreSet=seconds // 30,
            )
            for i, (seconds, in_lane, stopped) in enumerate(pit_states)
        ],
    )
    assert collect_rows(queries.pit_stops(spark, data.path)) == [
        (2, "s1", b.epoch_ms(20), 0, 20_000, 8_000, True),
        (6, "s1", b.epoch_ms(50), 0, None, 0, None),
    ]


def test_fuel_delta_is_attributed_to_lap_of_later_reading(spark, data):
    fuel_by_second = {1: 50, 2: 48, 3: 0, 11: 47, 12: 60, 13: 57}
    readings = [
        b.event(seconds, seconds, physics={"Fuel": fuel})
        for seconds, fuel in fuel_by_second.items()
    ]
    data.add(
        "telemetry_events",
        [make_graphics_event(100, 0, 0), make_graphics_event(101, 10, 1), *readings],
    )
    assert collect_rows(
        queries.lap_fuel_use(spark, data.path).drop("usuario_id", "session_id")
    ) == [
        (0, 2, 0, 48, 24),
        (1, 4, 13, 57, 14.25),
    ]


def test_lap_deltas_are_interpolated_at_each_track_mark(spark, data):
    def make_position_event(record_id, lap_no, position, elapsed_ms, **fields):
        progress_fields = {
            "NormalizedCarPosition": position,
            "ICurrentTime": elapsed_ms,
        }
        return make_graphics_event(
            record_id, record_id, lap_no, **progress_fields, **fields
        )

    rows = [
        make_position_event(1, 0, 0, 0),
        make_position_event(2, 0, 0.125, 12_000),
        make_position_event(3, 1, 0, 0, ILastTime=91),
    ]
    rows += [
        make_position_event(4, 1, 0.125, 10_000),
        make_graphics_event(5, 5, 2, ILastTime=90),
    ]
    data.add("telemetry_events", rows)
    deltas = queries.lap_delta_to_best(spark, data.path)
    assert collect_rows(deltas.drop("usuario_id", "session_id")) == [
        (0, 1, 6_000, 1, 1_000),
        (0, 2, 12_000, 1, 2_000),
        (1, 1, 5_000, 1, 0),
        (1, 2, 10_000, 1, 0),
    ]


def test_future_event_time_keeps_bucket_open(spark, data):
    event_time_by_arrival = {
        10: 700,
        310: 310,
        610: 610,
        905: 0,
        906: 1,
        907: 907,
        908: 2,
    }
    events = [
        b.event(arrival, event_time, received_at=b.at(arrival))
        for arrival, event_time in event_time_by_arrival.items()
    ]
    data.add("telemetry_events", events)
    buckets = queries.anchored_buckets(spark, data.path)
    assert collect_rows(
        buckets, "first_record_id", "window_start", "records", "misplaced"
    ) == [
        (10, b.at(600), 3, 1),
        (905, b.at(0), 1, 0),
        (906, b.at(0), 1, 0),
        (907, b.at(900), 2, 1),
    ]


def test_sessions_sharing_an_endpoint_count_as_concurrent(spark, data):
    spans = {
        "long": (0, 2 * b.HOUR),
        "early": (10, 20),
        "next": (20, 30),
        "late": (7300, 7300),
    }
    endpoints = [(name, seconds) for name, span in spans.items() for seconds in span]
    data.add(
        "telemetry_events",
        [b.event(i, seconds, session_id=s) for i, (s, seconds) in enumerate(endpoints)],
    )
    assert collect_rows(queries.peak_concurrent_sessions(spark, data.path)) == [
        (b.at(0), 3, 3, 3),
        (b.at(b.HOUR), 1, 0, 1),
        (b.at(2 * b.HOUR), 2, 1, 1),
    ]


def test_single_lap_pace_rating_shrinks_halfway_to_mean(spark, data):
    ann_events = [
        make_graphics_event(1, 0, 0),
        make_graphics_event(2, 80, 1, ILastTime=80_000),
    ]
    bob_events = [
        make_graphics_event(3, 0, 0),
        make_graphics_event(4, 125, 1, ILastTime=125_000),
    ]
    data.add(
        "telemetry_events",
        [
            RING_TRACK_EVENT,
            *ann_events,
            *(e | {"usuario_id": "bob"} for e in bob_events),
        ],
    )
    assert collect_rows(queries.driver_pace_ratings(spark, data.path)) == [
        ("ann", 1, pytest.approx(math.sqrt(0.8))),
        ("bob", 1, pytest.approx(math.sqrt(1.25))),
    ]


def test_race_results_include_only_live_events(spark, data):
    def make_race_event(seconds, position, gap, status=2):
        return make_graphics_event(
            seconds,
            seconds,
            3,
            Session=2,
            Status=status,
            Position=position,
            GapAhead=gap,
        )

    rows = [
        make_race_event(0, 4, 1000),
        make_race_event(10, 1, 5),
        make_race_event(15, 9, 5, status=3),
        make_race_event(30, 2, 1001),
    ]
    data.add("telemetry_events", [RING_TRACK_EVENT, *rows, make_race_event(70, 2, 1)])
    assert collect_rows(queries.race_results(spark, data.path)) == [
        ("s1", "ann", "ring", 4, 2, 1, 3, 3, 1, 20_000, 10_000)
    ]


def test_token_reuse_after_rotation_raises_alert(spark, data):
    data.add("machines", [b.machine("rig")])
    data.add("auth_sessions", [b.login_session("login", "ann", "rig")])
    data.add("refresh_tokens", [b.token("made-up", "login", "ann")])
    token_uses = [(1, "rig"), (2, "rig"), (3, "thief")]
    requests = [
        b.request(i, i, "refresh", refresh_token="made-up", machine_uid=m)
        for i, m in token_uses
    ]
    data.add("auth_requests", requests)
    assert collect_rows(queries.token_reuse_alerts(spark, data.path)) == [
        ("login", 2, 1, 1, b.at(2), b.at(3), True)
    ]


def test_catalog_counts_finite_values_of_deduplicated_events(spark, data, target):
    first_event = b.event(1, physics={"Gas": -0.0, "Velocity": [1, None, math.nan, 3]})
    other_events = [
        first_event | {"record_id": 2},
        b.event(3, physics={"Gas": 0.0}),
        RING_TRACK_EVENT,
    ]
    data.add("telemetry_events", [first_event, *other_events])
    entries = collect_rows(queries.silver_catalog(spark, data.path, target))
    catalog = {row[:2]: row[2:] for row in entries}
    assert len(catalog) == 162
    assert catalog["physics", "Gas"] == ("float", 2, 0, 2, 0, 0, 1)
    assert catalog["physics", "Velocity"] == ("array<float>", 2, 1, 2, 1, 3, 2)
    assert catalog["statics", "Track"] == ("string", 1, 0, 1, None, None, 1)
    assert catalog["graphics", "CarCoordinates"] == (
        "array<array<float>>",
        0,
        0,
        0,
        None,
        None,
        0,
    )
    assert collect_rows(spark.sql("SELECT Track FROM silver_statics")) == [("ring",)]


def test_corner_analysis_detects_corners_and_apex_speeds(spark, data):
    steering_by_segment = {10: 0.3, 11: 0.5, 12: -0.4, 13: 0.05, 63: 0.2}
    apex_speeds = [
        ("ann", 0, 80),
        ("ann", 1, 100),
        ("ann", 2, 95),
        ("bob", 0, 90),
        ("bob", 1, 70),
    ]
    static_fields = {"Track": "Ring"}
    events = [
        b.event(n, session_id=s, statics=static_fields)
        for n, s in enumerate(["ann", "bob"])
    ]
    for user, lap_no, apex_speed in apex_speeds:
        for segment, angle in steering_by_segment.items():
            n, identity_fields = len(events), {"usuario_id": user, "session_id": user}
            physics_fields = {
                "SpeedKmh": apex_speed + abs(segment - 11),
                "SteerAngle": angle,
            }
            position_fields = {
                "CompletedLaps": lap_no,
                "NormalizedCarPosition": segment / 64,
            }
            events += [
                b.event(n, n, physics=physics_fields, **identity_fields),
                b.event(
                    n + 1,
                    n,
                    physics=physics_fields | {"SpeedKmh": float("nan")},
                    **identity_fields,
                ),
                b.event(
                    n + 2,
                    n,
                    graphics=position_fields | {"Status": 2, "IsInPitLane": 0},
                    **identity_fields,
                ),
            ]
    data.add("telemetry_events", events)
    assert collect_rows(queries.corner_analysis(spark, data.path).drop("track")) == [
        (10, 11, 1, "ann", 3, 95, 95),
        (10, 11, 1, "bob", 2, 80, 95),
        (12, 12, -1, "ann", 3, 96, 96),
        (12, 12, -1, "bob", 2, 81, 96),
        (63, 63, 1, "ann", 3, 147, 147),
        (63, 63, 1, "bob", 2, 132, 147),
    ]
