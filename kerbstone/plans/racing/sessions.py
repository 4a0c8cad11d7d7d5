"""Driving session summaries and car specifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, timestamp_millis

from kerbstone.functions.readings import finite_or_null, lap_time_or_null
from kerbstone.model.keys import USER_SESSION_KEY
from kerbstone.operators.joins import lookup_join, broadcast_if_small
from kerbstone.plans.racing.samples import filter_session_events, get_session_attributes
from kerbstone.sources.tables import read_table


def driving_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each driving session: driver, track, car, time range, laps and top speed."""
    events = read_table(spark, data_dir, "telemetry_events")
    user_names = read_table(spark, data_dir, "app_users").selectExpr(
        "id AS usuario_id", "display_name"
    )
    session_stats = (
        filter_session_events(events)
        .groupBy(*USER_SESSION_KEY)
        .agg(
            timestamp_millis(F.min("event_time")).alias("started_at"),
            timestamp_millis(F.max("event_time")).alias("ended_at"),
            count_distinct("topic", "event_id").alias("events"),
            F.max("graphics.CompletedLaps").alias("completed_laps"),
            F.min(lap_time_or_null("graphics.IBestTime")).alias("best_lap_ms"),
            F.max(finite_or_null("physics.SpeedKmh")).alias("top_speed"),
        )
    )
    return (
        lookup_join(
            session_stats,
            get_session_attributes(events, track="Track", car_model="CarModel"),
            "session_id",
        )
        .join(user_names, "usuario_id", "left")
        .select(
            *USER_SESSION_KEY,
            "display_name",
            "started_at",
            "ended_at",
            "events",
            "track",
            "car_model",
            "completed_laps",
            "best_lap_ms",
            "top_speed",
        )
    )


def session_car_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each session to its car's specs. Coefficients are returned as is, not applied."""
    specs = read_table(spark, data_dir, "car_specs").drop("display_pages")
    return (
        filter_session_events(read_table(spark, data_dir, "telemetry_events"))
        .selectExpr("session_id", "statics.CarModel AS car_model")
        .where(col("car_model") != "")
        .distinct()
        .join(
            broadcast_if_small(specs.withColumn("listed", lit(True))),
            "car_model",
            "left",
        )
        .fillna({"listed": False})
        .select("session_id", "car_model", "listed", *specs.drop("car_model").columns)
    )
