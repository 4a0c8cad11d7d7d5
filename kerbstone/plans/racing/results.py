"""Driver results for each race session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from kerbstone.operators.joins import lookup_join
from kerbstone.operators.timeline import next_row
from kerbstone.plans.racing.samples import (
    first_sample_value,
    last_sample_value,
    get_session_samples,
    get_session_attributes,
    build_session_timeline,
)
from kerbstone.sources.tables import read_table

# Game codes for the race session type and the live status (as opposed to paused or replay).
RACE, LIVE = 2, 2

# Maximum gap to the car ahead that counts as chasing.
CHASING_GAP_MS = 1000


def race_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each race: start and final position, places gained and lost, and time leading."""

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(when(condition, zeroifnull(value)).otherwise(0))

    events = read_table(spark, data_dir, "telemetry_events")
    fields = ["Session", "Status", "Position", "CompletedLaps", "GapAhead"]
    samples = get_session_samples(events, graphics=fields, statics=["Track"])
    race_samples = samples.select("*", "graphics.*").drop("graphics", "statics")
    race_samples = race_samples.where(
        f"Session = {RACE} AND Status = {LIVE} AND Position > 0"
    )

    position = col("Position")
    timeline = build_session_timeline(events)
    position_gain = position - col("after.Position")
    duration_ms = col("after.event_time") - col("event_time")
    is_chasing = (position > 1) & col("GapAhead").between(1, CHASING_GAP_MS)
    metrics = {
        "start_position": first_sample_value(position),
        "final_position": last_sample_value(position),
        "best_position": F.min(position),
        "completed_laps": last_sample_value("CompletedLaps"),
        "places_gained": sum_if(position_gain, position_gain > 0),
        "places_lost": sum_if(-position_gain, position_gain < 0),
        "leading_ms": sum_if(duration_ms, position == 1),
        "chasing_ms": sum_if(duration_ms, is_chasing),
    }
    races = (
        timeline.scan(
            timeline.settle(race_samples), after=next_row("event_time", "Position")
        )
        .groupBy("session_id")
        .agg(
            last_sample_value("usuario_id").alias("usuario_id"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    races_with_track = lookup_join(
        races, get_session_attributes(samples, track="Track"), "session_id"
    )
    return races_with_track.select("session_id", "usuario_id", "track", *metrics)
