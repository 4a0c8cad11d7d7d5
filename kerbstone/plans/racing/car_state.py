"""Per-lap fuel, tyre and brake metrics, and tyre operating ranges per car."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    isnotnull,
    percentile_approx,
    try_divide,
    when,
)

from kerbstone.functions.readings import (
    posexplode_names,
    finite_or_null,
    positive_or_null,
)
from kerbstone.model.labels import WHEELS
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.timeline import previous_non_null
from kerbstone.plans.racing.laps import LAP_KEY
from kerbstone.plans.racing.samples import (
    last_sample_value,
    join_physics_with_lap,
    get_session_samples,
    get_session_attributes,
)
from kerbstone.sources.tables import read_table

TYRE_CHANNELS = ("TyreCoreTemp", "WheelPressure")

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def get_wheel_value(channel: str) -> Column:
    """Return a per-wheel physics channel's value at the index from ``posexplode_names``."""
    return get(f"physics.{channel}", "place")


def lap_fuel_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fuel used and added per lap, and estimate the laps of fuel remaining."""
    events = read_table(spark, data_dir, "telemetry_events")
    samples = get_session_samples(events, physics=["Fuel"], graphics=["CompletedLaps"])
    fuel = positive_or_null("physics.Fuel")
    fuel_delta = fuel - col("fuel_before")
    return (
        join_physics_with_lap(samples, events, fuel_before=previous_non_null(fuel))
        .where(fuel.isNotNull() & isnotnull("lap_no"))
        .groupBy(*LAP_KEY)
        .agg(
            F.sum(when(fuel_delta < 0, -fuel_delta).otherwise(0.0)).alias("fuel_used"),
            F.sum(when(fuel_delta > 0, fuel_delta).otherwise(0.0)).alias("fuel_added"),
            last_sample_value(fuel).alias("fuel_left"),
        )
        .withColumn("laps_left", try_divide("fuel_left", "fuel_used"))
    )


def lap_tyre_brake_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise tyre temperature, tyre pressure and brake wear per lap and wheel."""
    events = read_table(spark, data_dir, "telemetry_events")
    samples = get_session_samples(
        events,
        physics=[*TYRE_CHANNELS, "BrakeTemp", "PadLife"],
        graphics=["CompletedLaps"],
    )
    temperature = finite_or_null(get_wheel_value("TyreCoreTemp"))
    pad_life = positive_or_null(get_wheel_value("PadLife"))
    return (
        join_physics_with_lap(samples, events)
        .where(col("lap_no").isNotNull())
        .select(*LAP_KEY, "physics", posexplode_names(WHEELS, "wheel"))
        .groupBy(*LAP_KEY, "wheel")
        .agg(
            count("*").alias("samples"),
            avg(temperature).alias("mean_temp"),
            F.max(temperature).alias("max_temp"),
            avg(finite_or_null(get_wheel_value("WheelPressure"))).alias(
                "mean_pressure"
            ),
            F.max(finite_or_null(get_wheel_value("BrakeTemp"))).alias("max_brake_temp"),
            (F.max(pad_life) - F.min(pad_life)).alias("pad_wear"),
        )
    )


def get_tyre_samples(events: DataFrame) -> DataFrame:
    """Return session samples with the tyre channels and car model."""
    return get_session_samples(events, physics=TYRE_CHANNELS, statics=["CarModel"])


def tyre_operating_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tyre temperature and pressure percentiles (p05, p50, p95) per car and wheel."""
    samples = get_tyre_samples(read_table(spark, data_dir, "telemetry_events"))
    cars = get_session_attributes(samples, car_model="CarModel").dropna()
    physics = samples.select("session_id", "physics").where(col("physics").isNotNull())
    value_columns = [
        positive_or_null(get_wheel_value(channel)).alias(channel)
        for channel in TYRE_CHANNELS
    ]
    quantiles = percentile_approx("value", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (
        lookup_join(physics, cars, "session_id", "inner")
        .select("car_model", "physics", posexplode_names(WHEELS, "wheel"))
        .unpivot(["car_model", "wheel"], value_columns, "channel", "value")
        .where(col("value").isNotNull())
        .groupBy("car_model", "wheel", "channel")
        .agg(
            count("*").alias("readings"),
            *(quantiles[i].alias(name) for i, name in enumerate(("p05", "p50", "p95"))),
        )
    )
