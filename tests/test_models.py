"""Test that the models detect injected patterns, generalise to held-out data and handle sparse input."""

import math
from itertools import count
from random import Random

import numpy as np
import pytest

from kerbstone.model.pages import GRAPHICS, STATIC
from kerbstone.plans.models.anomalies import sensor_anomaly_detection
from kerbstone.plans.models.coaching import build_lap_traces, similar_laps
from kerbstone.plans.models.lap_times import build_lap_start_features, lap_time_model
from kerbstone.plans.models.styles import (
    FEATURES,
    assign_styles,
    driving_style_clusters,
)
from kerbstone.sources.tables import read_table
from tests import builders as b
from tests.awkward import generate_edge_case_rows
from tests.builders import collect_rows, collect_values

MODELS = [
    sensor_anomaly_detection,
    similar_laps,
    lap_time_model,
    driving_style_clusters,
]


class Session:
    """Builds the events of one session on one track."""

    record_ids = count()

    def __init__(self, session_id, user="ann", track="ring"):
        self.ids = {"session_id": session_id, "usuario_id": user}
        self.events = []
        self.add(0, topic=STATIC.topic, statics={"Track": track, "CarModel": "coupe"})

    def add(self, seconds, **fields):
        self.events.append(
            b.event(next(self.record_ids), seconds, **self.ids, **fields)
        )

    def show(self, seconds, lap_no, **fields):
        defaults = {
            "CompletedLaps": lap_no,
            "IsValidLap": 1,
            "IsInPitLane": 0,
            "ILastTime": 90_000,
        }
        self.add(seconds, topic=GRAPHICS.topic, graphics=defaults | fields)


@pytest.mark.parametrize("model", MODELS)
def test_empty_telemetry_returns_no_rows(spark, data, model):
    assert collect_rows(model(spark, data.path)) == []


@pytest.mark.parametrize("model", MODELS)
def test_edge_case_telemetry_returns_finite_values(spark, data, model):
    data.add("telemetry_events", generate_edge_case_rows("telemetry_events"))
    float_values = [
        x
        for row in collect_rows(model(spark, data.path))
        for x in row
        if isinstance(x, float)
    ]
    assert all(map(math.isfinite, float_values))


def test_lap_predictions_beat_track_mean_on_held_out_sessions(
    spark, large_sample_dir, target
):
    laps = lap_time_model(spark, large_sample_dir, target).toArrow().to_pandas()
    assert len(laps) >= 100
    assert laps.session_id.max() < "4"
    baseline_error = (laps.baseline_ms - laps.lap_ms).abs().mean(skipna=False)
    model_error = (laps.predicted_ms - laps.lap_ms).abs().mean(skipna=False)
    assert model_error < 0.5 * baseline_error
    (reported_metrics,) = collect_rows(
        spark.read.parquet(f"{target}/models/*/lap_time_errors")
    )
    assert reported_metrics == pytest.approx((len(laps), baseline_error, model_error))


def test_lap_features_do_not_leak_data_after_lap_start(spark, data):
    session = Session("s1")
    dry_conditions = {"RainIntensity": 0, "RainTyres": 0, "CurrentTyreSet": 2}
    session.show(0, 0, **dry_conditions, ILastTime=0, IsValidLap=0)
    session.add(89.5, physics={"Fuel": 40})
    session.show(90, 1, **dry_conditions, ILastTime=90_000)
    session.add(90.001, physics={"Fuel": 10})
    session.show(
        91, 1, RainIntensity=5, RainTyres=1, CurrentTyreSet=1, ILastTime=99_000
    )
    session.show(190, 2, ILastTime=100_000)
    data.add("telemetry_events", session.events)

    features_df = build_lap_start_features(
        read_table(spark, data.path, "telemetry_events")
    )
    features = collect_rows(
        features_df, "lap_ms", "weather", "fuel", "tyre_age", "previous_ms"
    )
    assert features == [(100_000, "0/0", 40, 1, 90_000)]


def test_style_clusters_are_compact_and_deterministic(spark, large_sample_dir, target):
    clustered_df = driving_style_clusters(spark, large_sample_dir, target)
    centroids_df = spark.read.parquet(f"{target}/models/*/style_centres")
    assert collect_rows(centroids_df, "style", "sessions") == collect_rows(
        clustered_df.groupBy("style").count()
    )
    sessions = clustered_df.toArrow().to_pandas()
    points = (sessions[list(FEATURES)] / sessions[list(FEATURES)].std()).to_numpy()
    centroids = np.array(
        [points[sessions["style"] == style].mean(axis=0) for style in range(3)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert (squared_distances.argmin(axis=1) == sessions["style"]).mean() >= 0.95
    squared_errors = squared_distances[np.arange(len(points)), sessions["style"]]
    assert squared_errors.sum() <= 0.7 * ((points - points.mean(axis=0)) ** 2).sum()
    assert collect_rows(
        assign_styles(clustered_df.drop("style").repartition(7), 3)
    ) == collect_rows(clustered_df)


@pytest.mark.parametrize(
    "throttles", [[0.5], [0.5] * 9 + [0.6], [0.1] * 40 + [0.1001, 0.9]]
)
def test_few_distinct_feature_vectors_get_one_cluster_each(spark, throttles):
    rows = [(str(i), gas, 0.2, 0.1) for i, gas in enumerate(throttles)]
    clustered_df = assign_styles(
        spark.createDataFrame(rows, ["session_id", *FEATURES]), 3
    )
    assert set(collect_rows(clustered_df, "style", "mean_gas")) == set(
        enumerate(sorted(set(throttles)))
    )


def test_similar_laps_match_other_drivers_by_braking_point(spark, data):
    def add_lap(session_id, user, braking_point, pace=1.0, track="ring"):
        session = Session(session_id, user, track)
        for step in range(32):
            is_braking = braking_point <= step < braking_point + 4
            speed = pace * (90 if is_braking else 220)
            session.add(
                step,
                physics={
                    "SpeedKmh": speed,
                    "Gas": 1.0 - is_braking,
                    "Brake": +is_braking,
                },
            )
            session.show(step, 0, NormalizedCarPosition=step / 32)
        session.show(40, 1, ILastTime=round(90_000 / pace))
        data.add("telemetry_events", session.events)

    add_lap("own", "ann", 4)
    add_lap("own again", "ann", 4)
    add_lap("elsewhere", "eve", 4, track="lake")
    add_lap("alike", "bob", 4, pace=1.02)
    add_lap("a little later", "cy", 6)
    add_lap("unlike", "dee", 20)
    matches_df = similar_laps(spark, data.path)
    assert collect_rows(
        matches_df.where("session_id = 'own'"), "place", "match_session_id", "gain_ms"
    ) == [
        (1, "alike", 1765),
        (2, "a little later", 0),
        (3, "unlike", 0),
    ]
    assert "elsewhere" not in collect_values(matches_df, "session_id")


def test_similar_laps_match_brute_force_search(spark, large_sample_dir):
    laps = build_lap_traces(
        read_table(spark, large_sample_dir, "telemetry_events")
    ).collect()
    traces = np.array([lap.trace for lap in laps])
    expected = []
    for lap in sorted(laps):
        candidate_mask = [
            x.track == lap.track and x[0] != lap[0] and x.lap_ms is not None
            for x in laps
        ]
        expected += sorted(np.linalg.norm(traces[candidate_mask] - lap.trace, axis=1))[
            :3
        ]
    matches_df = similar_laps(spark, large_sample_dir)
    distances = collect_rows(
        matches_df, "usuario_id", "session_id", "lap_no", "place", "distance"
    )
    assert [row[-1] for row in distances] == pytest.approx(expected)


def generate_faulty_session(session, num_steps, leak_steps=(), speed_spike_steps=()):
    """Generate events in which tyre pressure correlates with temperature, with optional faults.

    Rear-left pressure drops at ``leak_steps``, and speed is an outlier at ``speed_spike_steps``.
    """
    rng = Random(5)
    for step in range(num_steps):
        temperatures = [
            80 + 20 * math.cos(step * math.pi / 250) + rng.gauss() for _ in range(4)
        ]
        pressures = [
            18 + 0.11 * celsius + rng.gauss(0, 0.05) for celsius in temperatures
        ]
        if step in leak_steps:
            pressures[2] -= 3
        speed = 1e9 if step in speed_spike_steps else rng.uniform(60, 250)
        car_state = {
            "SpeedKmh": speed,
            "RPM": rng.randint(4000, 8000),
            "Gas": 1,
            "Brake": 0,
        }
        session.add(
            step,
            physics=car_state
            | {"TyreCoreTemp": temperatures, "WheelPressure": pressures},
        )
    return session.events


def test_flags_pressure_inconsistent_with_temperature(spark, data, tiny_slices):
    data.add(
        "telemetry_events",
        generate_faulty_session(Session("s1"), 3000, range(1000, 1008), [2000]),
    )
    anomalies_df = sensor_anomaly_detection(spark, data.path)
    assert collect_rows(
        anomalies_df, "start_time", "end_time", "samples", "channel"
    ) == [
        (b.epoch_ms(1000), b.epoch_ms(1007), 8, "WheelPressure_RL"),
        (b.epoch_ms(2000), b.epoch_ms(2000), 1, "SpeedKmh"),
    ]


def test_detects_anomaly_on_track_with_single_session(spark, data):
    leak_events = generate_faulty_session(
        Session("rare", track="lake"), 60, range(54, 60)
    )
    data.add(
        "telemetry_events",
        generate_faulty_session(Session("sound"), 3000) + leak_events,
    )
    anomalies_df = sensor_anomaly_detection(spark, data.path)
    assert collect_rows(anomalies_df, "session_id", "start_time", "samples") == [
        ("rare", b.epoch_ms(54), 6)
    ]


def test_detects_nan_readings_hot_brakes_and_faults_in_sessions_without_statics(
    spark, data
):
    events_with_statics = generate_faulty_session(Session("known"), 3000)
    for step, event in enumerate(events_with_statics[1:]):
        event["physics"]["BrakeTemp"] = [
            300 + step % 50 + 90 * (step == 700),
            300 + step % 50,
        ]
        event["physics"]["WaterTemp"] = math.nan if 100 <= step < 104 else None
    events_without_statics = generate_faulty_session(
        Session("nameless"), 60, range(57, 60)
    )[1:]
    data.add("telemetry_events", events_with_statics + events_without_statics)
    anomalies_df = sensor_anomaly_detection(spark, data.path)
    actual = collect_rows(
        anomalies_df, "session_id", "start_time", "samples", "channel"
    )
    assert [(*row[:3], row[3].split("_")[0]) for row in actual] == [
        ("known", b.epoch_ms(100), 4, "WaterTemp"),
        ("known", b.epoch_ms(700), 1, "BrakeTemp"),
        ("nameless", b.epoch_ms(57), 3, "WheelPressure"),
    ]
