"""Corner detection from all drivers' steering data, and apex speeds per corner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct, when

from kerbstone.functions.readings import finite_or_null
from kerbstone.model.keys import USER_SESSION_KEY
from kerbstone.model.labels import STATUS_LIVE
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.timeline import Timeline, row_number
from kerbstone.plans.racing.samples import (
    get_session_samples,
    get_session_attributes,
    join_latest_value,
)
from kerbstone.plans.racing.traces import TRACK_POSITION, track_segment
from kerbstone.session import checkpoint
from kerbstone.sources.tables import read_table

CORNER_KEY = ("track", "first_segment", "last_segment", "direction")


def aggregate_lap_segments(events: DataFrame, segments: int) -> DataFrame:
    """Compute the sample count, steering sum and minimum speed per lap and segment.

    Only live driving outside the pit lane on a known track is included.
    """
    samples = get_session_samples(
        events,
        physics=["SpeedKmh", "SteerAngle"],
        graphics=["CompletedLaps", "Status", "IsInPitLane", "NormalizedCarPosition"],
        statics=["Track"],
    )
    speed, steering = (
        finite_or_null(f"physics.{name}") for name in ("SpeedKmh", "SteerAngle")
    )
    controls = struct(speed.alias("speed"), steering.alias("steering"))
    valid_controls = when(speed.isNotNull() & steering.isNotNull(), controls)
    lap_segments = (
        join_latest_value(samples, events, "graphics", valid_controls, "car")
        .where(
            (col("graphics.Status") == STATUS_LIVE) & (col("graphics.IsInPitLane") == 0)
        )
        .where((col("usuario_id") != "") & (col(TRACK_POSITION) < 1))
        .withColumn("lap_no", col("graphics.CompletedLaps"))
        .withColumn("segment", track_segment(segments))
        .dropna(subset=["lap_no", "segment", "car"])
        .groupBy(*USER_SESSION_KEY, "lap_no", "segment")
        .agg(
            count("*").alias("samples"),
            F.sum("car.steering").alias("steering"),
            F.min("car.speed").alias("speed"),
        )
    )
    return lookup_join(
        lap_segments,
        get_session_attributes(samples, track="Track").dropna(),
        "session_id",
        "inner",
    )


def detect_track_corners(lap_segments: DataFrame, min_steering: float) -> DataFrame:
    """Map each turning ``segment`` to its ``CORNER_KEY``.

    A corner is a run of consecutive segments whose mean steering exceeds ``min_steering`` in the
    same direction.
    """
    mean_steering = F.sum("steering") / F.sum("samples")
    direction = (
        when(mean_steering > min_steering, 1)
        .when(mean_steering < -min_steering, -1)
        .alias("direction")
    )
    turning_segments = lap_segments.groupBy("track", "segment").agg(direction).dropna()
    segment_rank = F.row_number().over(
        Window.partitionBy("track", "direction").orderBy("segment")
    )
    corner_window = Window.partitionBy("track", "direction", "run")
    return turning_segments.withColumn("run", col("segment") - segment_rank).select(
        "track",
        "segment",
        F.min("segment").over(corner_window).alias("first_segment"),
        F.max("segment").over(corner_window).alias("last_segment"),
        "direction",
    )


def corner_analysis(
    spark: SparkSession, data_dir: str, segments: int = 64, min_steering: float = 0.1
) -> DataFrame:
    """Detect each track's corners and compare every driver's apex speed with the best per corner.

    A driver's ``apex_speed`` is the median of their minimum speeds across all ``passes``.
    """
    lap_segments = checkpoint(
        aggregate_lap_segments(
            read_table(spark, data_dir, "telemetry_events"), segments
        )
    )
    driver_corner_key = [*CORNER_KEY, "usuario_id"]
    order_by = ["speed", "session_id", "lap_no"]
    passes = checkpoint(
        lookup_join(
            lap_segments,
            detect_track_corners(lap_segments, min_steering),
            ["track", "segment"],
            "inner",
        )
        .groupBy(*driver_corner_key, "session_id", "lap_no")
        .agg(F.min("speed").alias("speed"))
    )
    # Compute the median by rank to avoid collecting a very active driver's passes in one task.
    ranked = Timeline(driver_corner_key, order_by, like=passes).scan(
        passes, rank=row_number()
    )
    apex_speeds = (
        lookup_join(
            ranked,
            passes.groupBy(*driver_corner_key).agg(count("*").alias("passes")),
            driver_corner_key,
        )
        .where("2 * rank BETWEEN passes AND passes + 2")
        .groupBy(*driver_corner_key, "passes")
        .agg(avg("speed").alias("apex_speed"))
    )
    best_apex_speeds = apex_speeds.groupBy(*CORNER_KEY).agg(
        F.max("apex_speed").alias("best_apex_speed")
    )
    return lookup_join(apex_speeds, best_apex_speeds, CORNER_KEY)
