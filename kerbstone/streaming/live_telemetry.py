"""Live tables over the stream of decoded events.

None of them uses a watermark, because events can arrive days late and must still be included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    max_by,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from kerbstone.functions.readings import finite_or_null
from kerbstone.functions.times import extract_date_parts, ms_to_utc_date
from kerbstone.model.keys import EVENT_ORDER, RECORD_KEY, STREAM_KEY, USER_SESSION_KEY
from kerbstone.model.schemas import TABLE_DDLS
from kerbstone.operators.rows import first_per_key
from kerbstone.plans.ingest.windows import assign_windows, schema_versions
from kerbstone.plans.racing.samples import last_sample_value, project_payload
from kerbstone.session import resolve_output_dir
from kerbstone.sources.sinks import AppendTable
from kerbstone.sources.tables import stream_table
from kerbstone.streaming.job import StreamJob
from kerbstone.streaming.upserts import UpsertTable

# Cap compaction of window summaries at 8,000 batches, which is far longer than a window is open.
WINDOW_COMPACTION_LEVELS = 3

# The payload fields that make up a driver's state, mapped to their output column names.
STATE_FIELDS = {
    "physics": {"SpeedKmh": "speed_kmh", "Fuel": "fuel"},
    "graphics": {"CompletedLaps": "lap_no", "Position": "race_position"},
    "statics": {"Track": "track", "CarModel": "car_model"},
}


class LiveTableStream(StreamJob):
    """Materializes a streaming aggregation in ``table`` by upserting the keys that change."""

    output_mode = "update"

    def __init__(
        self,
        name: str,
        aggregate: DataFrame,
        key: Sequence[str],
        target: str,
        fold_levels: int | None = None,
    ) -> None:
        super().__init__(aggregate.sparkSession, target)
        self.name = name
        self.aggregate = aggregate
        self.table = UpsertTable(
            self.spark,
            f"{target}/{name}",
            aggregate.schema.toDDL(),
            key,
            fold_levels=fold_levels,
        )

    def rows(self) -> DataFrame:
        return self.aggregate

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)


def window_summaries(events: DataFrame, target: str) -> LiveTableStream:
    """Build five-minute summaries per topic, user and session; late rows update their window."""
    speed = finite_or_null("physics.SpeedKmh")
    summaries = (
        assign_windows(events)
        .groupBy(*STREAM_KEY, timestamp_millis("start_ms").alias("window_start"))
        .agg(
            count("*").alias("records"),
            count_if(unix_millis("received_at") >= col("end_ms")).alias("late_records"),
            schema_versions(),
            avg(speed).alias("mean_speed"),
            F.max(speed).alias("max_speed"),
        )
    )
    key = [*STREAM_KEY, "window_start"]
    return LiveTableStream(
        "window_summaries", summaries, key, target, WINDOW_COMPACTION_LEVELS
    )


def _latest(payload: str) -> Column:
    """Return an aggregate expression for the latest non-null value of a payload column."""
    return max_by(payload, when(isnotnull(payload), struct(*EVENT_ORDER))).alias(
        payload
    )


def driver_states(events: DataFrame, target: str) -> LiveTableStream:
    """Track each driver's latest car and race state by event time, regardless of arrival order."""
    payloads = [
        project_payload(payload, *fields) for payload, fields in STATE_FIELDS.items()
    ]
    columns = [
        col(f"{payload}.{field}").alias(name)
        for payload, fields in STATE_FIELDS.items()
        for field, name in fields.items()
    ]
    states = (
        events.where(col("usuario_id") != "")
        .select(*USER_SESSION_KEY, *EVENT_ORDER, *payloads)
        .groupBy("usuario_id")
        .agg(
            last_sample_value("session_id").alias("session_id"),
            F.max("event_time").alias("last_event_time"),
            *map(_latest, STATE_FIELDS),
        )
        .select(*USER_SESSION_KEY, "last_event_time", *columns)
    )
    return LiveTableStream("driver_states", states, ["usuario_id"], target)


class DistinctEvents(StreamJob):
    """Appends each event to ``table`` exactly once, however far apart its duplicates arrive.

    Tracking every event in the state store would cause unbounded state growth, so batches are
    deduplicated against the output table instead. Duplicates share an event time, so only the time
    range covered by the batch needs to be checked.
    """

    name = "distinct_events"

    def __init__(self, events: DataFrame, target: str) -> None:
        super().__init__(events.sparkSession, target)
        self.events = events
        self.table = AppendTable(
            self.spark,
            f"{target}/distinct_events",
            f"{TABLE_DDLS['telemetry_events']}, event_date date, event_hour bigint",
            key=RECORD_KEY,
            partition_by=["event_date", "event_hour"],
            many_partitions=True,
        )

    def rows(self) -> DataFrame:
        hour = extract_date_parts("event_time")["hour"]
        return self.events.withColumns(
            {"event_date": ms_to_utc_date("event_time"), "event_hour": hour}
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(
            first_per_key(self.table.missing(batch), RECORD_KEY, ["record_id"])
        )


def _stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "telemetry_events")


def stream_window_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain five-minute summaries per topic, user and session, with their schema versions."""
    stream = window_summaries(
        _stream_events(spark, data_dir), resolve_output_dir(spark, target)
    )
    stream.drain()
    return stream.table.read()


def stream_live_driver_state(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain a live table of every driver's latest car and race state."""
    stream = driver_states(
        _stream_events(spark, data_dir), resolve_output_dir(spark, target)
    )
    stream.drain()
    return stream.table.read()


def stream_redelivery_dedup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate redelivered events so that each is written exactly once."""
    stream = DistinctEvents(
        _stream_events(spark, data_dir), resolve_output_dir(spark, target)
    )
    stream.drain()
    return stream.table.read().select(*RECORD_KEY, "record_id", "received_at")
