"""Telemetry traces by time and track position: stream alignment, speed profiles and lap deltas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from kerbstone.functions.readings import finite_or_null
from kerbstone.functions.times import SECOND_MS, period_start
from kerbstone.model.keys import EVENT_ORDER, USER_SESSION_KEY
from kerbstone.model.labels import STATUS_LIVE
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.rows import first_per_key
from kerbstone.operators.timeline import Timeline, next_row
from kerbstone.plans.racing.laps import LAP_KEY, get_lap_rows, build_laps
from kerbstone.plans.racing.samples import (
    first_sample_value,
    last_sample_value,
    join_graphics_with_physics,
    get_session_samples,
    get_session_attributes,
)
from kerbstone.session import checkpoint
from kerbstone.sources.tables import read_table

TRACK_POSITION = "graphics.NormalizedCarPosition"


def physics_graphics_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each graphics event to the latest physics readings and report their age."""
    events = read_table(spark, data_dir, "telemetry_events")
    samples = get_session_samples(
        events,
        physics=["SpeedKmh", "Gas", "Brake", "Gear"],
        graphics=["CompletedLaps", "NormalizedCarPosition"],
    )
    return join_graphics_with_physics(samples, events).selectExpr(
        "record_id",
        "session_id",
        "event_time",
        "graphics.CompletedLaps AS lap_no",
        f"{TRACK_POSITION} AS track_position",
        "car.record_id AS physics_record_id",
        "event_time - car.event_time AS age_ms",
        "car.SpeedKmh AS speed_kmh",
        "car.Gas AS gas",
        "car.Brake AS brake",
        "car.Gear AS gear",
    )


def telemetry_downsample(
    spark: SparkSession, data_dir: str, seconds: int = 10
) -> DataFrame:
    """Downsample physics events to one row per user, session and time bucket, for dashboards."""
    events = read_table(spark, data_dir, "telemetry_events")
    bucket_start = period_start("event_time", seconds * SECOND_MS).alias("bucket_start")
    speed = finite_or_null("physics.SpeedKmh")
    return (
        get_session_samples(events, physics=["SpeedKmh", "Gas", "Brake", "RPM", "Gear"])
        .where(col("physics").isNotNull())
        .groupBy(*USER_SESSION_KEY, bucket_start)
        .agg(
            count("*").alias("samples"),
            F.min(speed).alias("min_speed"),
            avg(speed).alias("mean_speed"),
            F.max(speed).alias("max_speed"),
            avg(finite_or_null("physics.Gas")).alias("mean_gas"),
            avg(finite_or_null("physics.Brake")).alias("mean_brake"),
            F.max("physics.RPM").alias("max_rpm"),
            last_sample_value("physics.Gear").alias("last_gear"),
        )
    )


def track_segment(segments: int) -> Column:
    """Bin the track position into ``segments`` equal-width segments; null outside [0, 1]."""
    position = col(TRACK_POSITION).cast("double")
    segment_index = least(floor(position * segments), lit(segments - 1))
    return when(position.between(0, 1), segment_index.cast("int"))


def add_control_columns(aligned_samples: DataFrame, segments: int) -> DataFrame:
    """Add ``segment``, ``speed``, ``gas`` and ``brake``; drop rows with any null or non-finite."""
    columns = {
        "segment": track_segment(segments),
        "speed": finite_or_null("car.SpeedKmh"),
        "gas": finite_or_null("car.Gas"),
        "brake": finite_or_null("car.Brake"),
    }
    return aligned_samples.withColumns(columns).dropna(subset=list(columns))


def track_speed_profile(
    spark: SparkSession, data_dir: str, segments: int = 64
) -> DataFrame:
    """Aggregate speed, throttle and braking per track segment over all drivers' live samples."""
    events = read_table(spark, data_dir, "telemetry_events")
    samples = get_session_samples(
        events,
        physics=["SpeedKmh", "Gas", "Brake"],
        graphics=["Status", "IsInPitLane", "NormalizedCarPosition"],
        statics=["Track"],
    )
    segment_stats = (
        add_control_columns(join_graphics_with_physics(samples, events), segments)
        .where(
            (col("graphics.Status") == STATUS_LIVE) & (col("graphics.IsInPitLane") == 0)
        )
        .groupBy("session_id", "segment")
        .agg(
            count("*").alias("pairs"),
            F.sum("speed").alias("speed_sum"),
            F.max("speed").alias("top_speed"),
            F.sum("gas").alias("gas_sum"),
            count_if(col("brake") > 0).alias("braking"),
        )
    )
    tracks = get_session_attributes(samples, track="Track").dropna()
    return (
        lookup_join(segment_stats, tracks, "session_id", "inner")
        .groupBy("track", "segment")
        .agg(
            F.sum("pairs").alias("samples"),
            count("*").alias("sessions"),
            (F.sum("speed_sum") / F.sum("pairs")).alias("mean_speed"),
            F.max("top_speed").alias("max_speed"),
            (F.sum("gas_sum") / F.sum("pairs")).alias("mean_gas"),
            (F.sum("braking") / F.sum("pairs")).alias("braking_share"),
        )
    )


def interpolate_split_times(events: DataFrame, parts: int) -> DataFrame:
    """Interpolate the elapsed time at which each lap first crosses each ``mark / parts`` point."""
    points = (
        get_lap_rows(events)
        .select(
            *LAP_KEY,
            *EVENT_ORDER,
            finite_or_null(TRACK_POSITION).alias("position"),
            col("graphics.ICurrentTime").cast("double").alias("clock"),
        )
        .dropna()
    )
    intervals = Timeline(LAP_KEY, EVENT_ORDER, points).scan(
        points, after=next_row("position", "clock")
    )

    start = col("position")
    end = col("after.position")
    first_mark = floor(least(greatest(start, lit(0.0)), lit(1.0)) * parts) + 1
    last_mark = least(floor(greatest(end, lit(0.0)) * parts), lit(parts - 1))
    fraction = (col("mark") / parts - start) / (end - start)
    split_time = col("clock") + (col("after.clock") - col("clock")) * fraction
    return (
        intervals.where(end.isNotNull() & (first_mark <= last_mark))
        .withColumn(
            "mark", explode(sequence(first_mark.cast("int"), last_mark.cast("int")))
        )
        .groupBy(*LAP_KEY, "mark")
        .agg(first_sample_value(split_time).alias("elapsed_ms"))
    )


def lap_delta_to_best(spark: SparkSession, data_dir: str, parts: int = 16) -> DataFrame:
    """Compute each clean lap's time delta to the session's best lap at every split."""
    events = read_table(spark, data_dir, "telemetry_events")
    clean_laps = build_laps(events).where("is_clean").select(*LAP_KEY, "lap_ms")
    best_laps = first_per_key(clean_laps, USER_SESSION_KEY, ["lap_ms", "lap_no"])
    best_laps = best_laps.select(*USER_SESSION_KEY, col("lap_no").alias("best_lap_no"))
    splits = checkpoint(
        interpolate_split_times(events, parts).join(
            lookup_join(clean_laps, best_laps, USER_SESSION_KEY), [*LAP_KEY]
        )
    )
    best_splits = splits.where("lap_no = best_lap_no").select(
        *USER_SESSION_KEY, "mark", col("elapsed_ms").alias("best_ms")
    )
    return splits.join(best_splits, [*USER_SESSION_KEY, "mark"], "left").select(
        *LAP_KEY,
        "mark",
        "elapsed_ms",
        "best_lap_no",
        expr("elapsed_ms - best_ms AS delta_ms"),
    )
