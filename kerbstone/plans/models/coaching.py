"""Nearest-neighbour search for similar laps by other drivers."""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    map_from_entries,
    size,
    struct,
    to_json,
    try_element_at,
)

from kerbstone.operators.joins import lookup_join
from kerbstone.operators.neighbours import nearest_neighbours
from kerbstone.plans.racing.laps import LAP_KEY, get_lap_rows, build_laps
from kerbstone.plans.racing.samples import (
    join_graphics_with_physics,
    get_session_samples,
    get_session_attributes,
)
from kerbstone.plans.racing.traces import add_control_columns
from kerbstone.session import checkpoint
from kerbstone.sources.tables import read_table

NUM_SEGMENTS = 16
PCA_COMPONENTS = 6

# Per-channel scaling for the distance metric: 50 km/h has the same weight as 50% pedal travel.
CHANNEL_SCALES = {"speed": 50.0, "gas": 0.5, "brake": 0.5}


def build_lap_traces(events: DataFrame) -> DataFrame:
    """Build each lap's ``trace``: per-segment speed and pedal deviations from the track mean.

    Segments without samples are imputed with zero deviation; ``coverage`` is the fraction of
    segments that have samples.
    """
    samples = get_session_samples(
        events,
        physics=["SpeedKmh", "Gas", "Brake"],
        graphics=["CompletedLaps", "NormalizedCarPosition"],
    )
    lap_segments = (
        add_control_columns(
            get_lap_rows(join_graphics_with_physics(samples, events)), NUM_SEGMENTS
        )
        .groupBy(*LAP_KEY, "segment")
        .agg(
            *((avg(name) / scale).alias(name) for name, scale in CHANNEL_SCALES.items())
        )
    )
    tracks = get_session_attributes(events, track="Track").dropna()
    segments_with_track = checkpoint(
        lookup_join(lap_segments, tracks, "session_id", "inner")
    )
    segment_means = segments_with_track.groupBy("track", "segment").agg(
        *(avg(name).alias(f"usual_{name}") for name in CHANNEL_SCALES)
    )
    deviation = array(*(col(name) - col(f"usual_{name}") for name in CHANNEL_SCALES))
    deviation_by_segment = map_from_entries(collect_list(struct("segment", deviation)))
    zero_deviation = lit([0.0] * len(CHANNEL_SCALES))
    trace = [
        coalesce(try_element_at("driven", lit(i)), zero_deviation)
        for i in range(NUM_SEGMENTS)
    ]
    return (
        lookup_join(segments_with_track, segment_means, ["track", "segment"])
        .groupBy(*LAP_KEY, "track")
        .agg(deviation_by_segment.alias("driven"))
        .join(build_laps(events), list(LAP_KEY))
        .withColumn("coverage", size("driven") / NUM_SEGMENTS)
        .select(*LAP_KEY, "track", "lap_ms", "coverage", concat(*trace).alias("trace"))
    )


def add_pca_features(traces: DataFrame) -> DataFrame:
    """Add ``guide``, the trace's leading principal components, used to prune the search."""
    traces = checkpoint(traces).withColumn("features", array_to_vector(col("trace")))
    if len(traces.select("track").take(2)) < 2:
        return traces.withColumn("guide", col("trace"))
    model = PCA(k=PCA_COMPONENTS, inputCol="features", outputCol="components").fit(
        traces
    )
    return model.transform(traces).withColumn(
        "guide", vector_to_array(col("components"))
    )


def similar_laps(spark: SparkSession, data_dir: str, matches: int = 3) -> DataFrame:
    """For every lap with samples on a known track, list other drivers' most similar timed laps.

    ``distance`` is computed on the full traces, and the nearest-neighbour search is exact. A
    positive ``gain_ms`` means the matched lap was faster, making it a useful coaching reference.
    """
    traces = add_pca_features(
        build_lap_traces(read_table(spark, data_dir, "telemetry_events"))
    )
    traces = traces.withColumn("id", to_json(struct(*LAP_KEY)))
    points = traces.selectExpr(
        "id",
        "track AS group",
        "usuario_id AS owner",
        "trace AS vector",
        "guide",
        "isnotnull(lap_ms) AS is_candidate",
    )
    match_columns = [*LAP_KEY, "lap_ms", "coverage"]
    match_details = traces.selectExpr(
        "id AS neighbour", *(f"{name} AS match_{name}" for name in match_columns)
    )
    return (
        nearest_neighbours(points, matches)
        .join(traces, "id")
        .join(match_details, "neighbour")
        .selectExpr(
            *LAP_KEY,
            "place",
            "track",
            "lap_ms",
            "coverage",
            *(f"match_{name}" for name in match_columns),
            "distance",
            "lap_ms - match_lap_ms AS gain_ms",
        )
    )
