"""The lap table that underlies all pace analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    explode,
    expr,
    lit,
    timestamp_millis,
    try_subtract,
    when,
)

from kerbstone.functions.readings import lap_time_or_null
from kerbstone.model.keys import USER_SESSION_KEY
from kerbstone.operators.joins import lookup_join
from kerbstone.plans.racing.samples import filter_session_events, get_session_attributes
from kerbstone.session import resolve_output_dir
from kerbstone.sources.sinks import SnapshotStore
from kerbstone.sources.tables import read_table

LAP_KEY = (*USER_SESSION_KEY, "lap_no")


def get_lap_rows(events: DataFrame) -> DataFrame:
    """Return graphics rows with a known user, session and lap number, adding ``lap_no``."""
    return (
        filter_session_events(events)
        .withColumn("lap_no", col("graphics.CompletedLaps"))
        .where((col("usuario_id") != "") & col("lap_no").isNotNull())
    )


def build_laps(events: DataFrame, **extra: Column) -> DataFrame:
    """Return one row per lap, including unfinished laps, with any ``extra`` aggregates.

    The game only reports a lap's time during the next lap. A lap is *clean* if it is timed, valid
    throughout and known to be outside the pit lane throughout. Duplicate rows do not affect the
    metrics, so the input does not need to be deduplicated.
    """
    return derive_lap_times(aggregate_lap_metrics(events, **extra))


def aggregate_lap_metrics(events: DataFrame, **extra: Column) -> DataFrame:
    """Aggregate events into per-lap metrics; ``shown_ms`` holds the previous lap's time."""
    graphics = col("graphics")
    metrics = {
        "start_time": F.min("event_time"),
        "is_valid": bool_and(graphics["IsValidLap"].eqNullSafe(1)),
        "used_pit_lane": bool_or(graphics["IsInPitLane"].eqNullSafe(1)),
        "stayed_on_track": bool_and(graphics["IsInPitLane"].eqNullSafe(0)),
        "tyre_set": F.min(graphics["CurrentTyreSet"]),
        "rain": F.max(graphics["RainIntensity"]),
        **extra,
    }
    return (
        get_lap_rows(events)
        .groupBy(*LAP_KEY)
        .agg(
            F.max(lap_time_or_null(graphics["ILastTime"])).alias("shown_ms"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )


def merge_lap_metrics(partial_metrics: DataFrame, **extra: Column) -> DataFrame:
    """Merge partial aggregates from ``aggregate_lap_metrics`` into one row per lap."""
    merge_funcs = {
        "shown_ms": F.max,
        "start_time": F.min,
        "is_valid": bool_and,
        "used_pit_lane": bool_or,
        "stayed_on_track": bool_and,
        "tyre_set": F.min,
        "rain": F.max,
    }
    metrics = {
        name: merge_func(name) for name, merge_func in merge_funcs.items()
    } | extra
    return partial_metrics.groupBy(*LAP_KEY).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )


def derive_lap_times(lap_metrics: DataFrame) -> DataFrame:
    """Derive ``lap_ms`` and ``is_clean`` from the output of ``aggregate_lap_metrics``."""
    metric_columns = [
        name for name in lap_metrics.columns if name not in (*LAP_KEY, "shown_ms")
    ]
    # Explode each lap into two rows, keyed by its own and the previous lap number. Grouping these
    # by lap avoids both a session-wide window and a second scan.
    is_current_lap = col("laps_back") == 0
    return (
        lap_metrics.withColumn("laps_back", explode(lit([0, 1])))
        .groupBy(*USER_SESSION_KEY, try_subtract("lap_no", "laps_back").alias("lap_no"))
        .agg(
            F.max(when(~is_current_lap, col("shown_ms"))).alias("lap_ms"),
            *(
                F.max(when(is_current_lap, col(name))).alias(name)
                for name in metric_columns
            ),
        )
        .where(col("is_valid").isNotNull())
        .withColumn(
            "is_clean", expr("lap_ms IS NOT NULL AND is_valid AND stayed_on_track")
        )
        .drop("stayed_on_track")
    )


def get_clean_laps_with_track(events: DataFrame, **extra: Column) -> DataFrame:
    """Return clean laps from sessions with a known ``track``, with ``car_model`` if available."""
    session_attributes = get_session_attributes(
        events, track="Track", car_model="CarModel"
    )
    clean_laps = build_laps(events, **extra).where("is_clean")
    return lookup_join(
        clean_laps,
        session_attributes.where(col("track").isNotNull()),
        "session_id",
        "inner",
    )


def build_lap_table(events: DataFrame) -> DataFrame:
    """Return every lap with its track, time, validity, pit-lane use, tyre set and rain level."""
    return lookup_join(
        build_laps(events), get_session_attributes(events, track="Track"), "session_id"
    ).select(
        *LAP_KEY,
        "track",
        timestamp_millis("start_time").alias("started_at"),
        "lap_ms",
        "is_valid",
        "used_pit_lane",
        "is_clean",
        "tyre_set",
        "rain",
    )


def lap_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the gold lap table, replacing any previous snapshot."""
    gold_store = SnapshotStore(spark, f"{resolve_output_dir(spark, target)}/gold")
    return gold_store.replace(
        "laps", build_lap_table(read_table(spark, data_dir, "telemetry_events"))
    )
