"""Data quality reports for sensor readings and capture gaps."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from kerbstone.functions.readings import finite_or_null
from kerbstone.model.labels import WHEELS
from kerbstone.model.pages import PHYSICS
from kerbstone.operators.timeline import Timeline, previous_non_null
from kerbstone.plans.racing.samples import filter_session_events
from kerbstone.sources.tables import read_table

# Valid (min, max) range of each physics channel to validate.
CHANNEL_RANGES = {
    "Gas": (0.0, 1.0),
    "Brake": (0.0, 1.0),
    "Clutch": (0.0, 1.0),
    "SteerAngle": (-1.0, 1.0),
    "SpeedKmh": (0.0, math.inf),
    "Fuel": (0.0, math.inf),
    "WheelPressure": (0.0, math.inf),
    "PadLife": (0.0, math.inf),
    "TyreCoreTemp": (-math.inf, math.inf),
}

# An interval longer than this multiple of the median interval counts as a gap.
GAP_FACTOR = 3


def _explode_channel_readings() -> Column:
    """Unpivot a physics event into one row per reading to validate, with its channel's range."""
    per_wheel_channels = {field.name for field in PHYSICS.fields if field.shape}
    stack_rows = []
    for channel, (low, high) in CHANNEL_RANGES.items():
        field = f"physics.{channel}"
        wheel_exprs = [f"get({field}, {i})" for i in range(len(WHEELS))]
        for value_expr in wheel_exprs if channel in per_wheel_channels else [field]:
            stack_rows.append(
                f"'{channel}', {value_expr}, double('{low}'), double('{high}')"
            )
    return expr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (channel, reading, low, high)"
    )


def sensor_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, non-finite and out-of-range physics readings per channel and schema version."""
    # Adding 0.0 normalizes -0.0 to 0.0.
    value = finite_or_null("reading") + 0.0
    return (
        read_table(spark, data_dir, "telemetry_events")
        .where(col("physics").isNotNull())
        .select("schema_version", _explode_channel_readings())
        .groupBy("schema_version", "channel")
        .agg(
            count("*").alias("readings"),
            count_if(isnull("reading")).alias("null_readings"),
            (count("reading") - count(value)).alias("non_finite"),
            count_if(~value.between(col("low"), col("high"))).alias("out_of_range"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def capture_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median sampling interval and the time lost to gaps, per topic and session."""
    stream_key = ["topic", "session_id"]
    events = filter_session_events(read_table(spark, data_dir, "telemetry_events"))
    timestamp_counts = events.groupBy(*stream_key, "event_time").agg(
        count("*").alias("rows")
    )
    histogram = (
        Timeline(stream_key, ["event_time"], like=events)
        .scan(timestamp_counts, before=previous_non_null("event_time"))
        .groupBy(*stream_key, (col("event_time") - col("before")).alias("interval"))
        .agg(F.sum("rows").alias("rows"), count("before").alias("times"))
    )
    # Window partitions stay small: distinct intervals sum to at most the session's duration, so
    # even a year-long session has only about 250,000 of them.
    stream_window = Window.partitionBy(*stream_key)
    interval = col("interval")
    frequency = col("times")
    median_interval = col("usual")
    is_upper_half = 2 * F.sum(frequency).over(stream_window.orderBy(interval)) >= F.sum(
        frequency
    ).over(stream_window)
    gap_count = when(interval > GAP_FACTOR * median_interval, frequency).otherwise(0)
    return (
        histogram.withColumn("upper", when(is_upper_half, interval))
        .withColumn("usual", F.min("upper").over(stream_window))
        .groupBy(*stream_key)
        .agg(
            F.sum("rows").alias("records"),
            (F.sum(frequency) + 1).alias("instants"),
            F.max(median_interval).alias("usual_ms"),
            F.max(interval).alias("longest_ms"),
            F.sum(gap_count).alias("gaps"),
            coalesce(F.sum(gap_count * (interval - median_interval)), lit(0)).alias(
                "lost_ms"
            ),
        )
    )
