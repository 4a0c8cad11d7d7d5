"""Reports comparing arrival time with event time: late events, latency and bucket assignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    percentile_approx,
    struct,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)

from kerbstone.functions.columns import null_as_false
from kerbstone.functions.times import (
    HOUR_MS,
    WINDOW_MS,
    floor_ms,
    period_index,
    period_start,
    ms_to_utc_date,
)
from kerbstone.model.keys import STREAM_KEY
from kerbstone.operators.joins import lookup_join, broadcast_if_small
from kerbstone.plans.ingest.windows import schema_versions, with_fallback_ids
from kerbstone.sources.tables import read_table

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events received after their window closed or before their event time."""
    received_ms = unix_millis("received_at")
    window_start = floor_ms("event_time", WINDOW_MS)
    lateness_ms = received_ms - window_start - WINDOW_MS
    is_late = lateness_ms >= 0
    reopened_window_key = when(
        is_late, struct("usuario_id", "session_id", window_start)
    )
    return (
        read_table(spark, data_dir, "telemetry_events")
        .groupBy("topic", period_start(received_ms, HOUR_MS).alias("hour_start"))
        .agg(
            count("*").alias("records"),
            count_if(is_late).alias("late_records"),
            count_if(received_ms < col("event_time")).alias("early_records"),
            count_distinct(reopened_window_key).alias("reopened_windows"),
            F.max(when(is_late, lateness_ms)).alias("max_lateness_ms"),
        )
    )


def ingest_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate capture-to-consumer latency percentiles per topic and day."""
    received_ms = unix_millis("received_at")
    latency_ms = received_ms - col("event_time")
    quantiles = percentile_approx(latency_ms, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        read_table(spark, data_dir, "telemetry_events")
        .groupBy("topic", ms_to_utc_date(received_ms).alias("received_date"))
        .agg(
            count("*").alias("records"),
            F.max(latency_ms).alias("max_ms"),
            *(
                quantiles[i].alias(name)
                for i, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))
            ),
        )
    )


def _track_open_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan arrival slots in order and assign each the bucket that is open when it ends.

    A bucket from an earlier slot stays open until arrival time passes the end of its window;
    otherwise the slot's first on-time row opens a new one. Each assignment depends on the previous
    one, so this cannot be expressed as a window function. A bucket only outlasts its slot when the
    producer's clock runs ahead, so the loop iterates over just those few slots.
    """
    carryover: list[pa.RecordBatch] = []
    for input_batch in batches:
        batch = pa.concat_batches([*carryover, input_batch])
        slots = batch["slot"].to_numpy()
        windows = (
            pc.struct_field(batch["bucket"], "window").fill_null(-(2**63)).to_numpy()
        )
        same_stream_as_next = np.all(
            [pc.equal(batch[name][1:], batch[name][:-1]) for name in STREAM_KEY], axis=0
        )
        stream_ends = np.flatnonzero(np.r_[~same_stream_as_next, True]) + 1
        bucket_indices = np.arange(len(batch))
        for i in np.flatnonzero(same_stream_as_next & (windows[:-1] >= slots[1:])):
            if bucket_indices[i] == i:
                remaining_slots = slots[
                    i : stream_ends[stream_ends.searchsorted(i, "right")]
                ]
                bucket_indices[
                    i : i + remaining_slots.searchsorted(windows[i], "right")
                ] = i
        bucket_field = batch.schema.field("bucket")
        output_batch = batch.drop_columns("bucket").append_column(
            bucket_field, batch["bucket"].take(bucket_indices)
        )
        yield output_batch.slice(len(carryover))
        carryover = [output_batch.slice(len(output_batch) - 1)]


def anchored_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group events by simulating a consumer that keeps one open bucket per stream.

    The first event sets the bucket's window. Later arrivals are added to the bucket until arrival
    time passes the end of that window, even if they belong to another window; ``misplaced`` counts
    those. Buckets close only on window boundaries, so the sequential step processes one row per
    stream and five-minute arrival slot, regardless of event volume.
    """
    events = with_fallback_ids(read_table(spark, data_dir, "telemetry_events")).select(
        *STREAM_KEY,
        "schema_version",
        period_index(unix_millis("received_at"), WINDOW_MS).alias("slot"),
        struct(
            unix_micros("received_at").alias("received"),
            "record_id",
            period_index("event_time", WINDOW_MS).alias("window"),
        ).alias("arrival"),
    )
    arrival = col("arrival")
    bucket = col("bucket")
    slots = events.groupBy(*STREAM_KEY, "slot").agg(
        F.min(when(arrival["window"] >= col("slot"), arrival)).alias("bucket")
    )
    open_buckets = (
        slots.repartition(*STREAM_KEY)
        .sortWithinPartitions(*STREAM_KEY, "slot")
        .mapInArrow(_track_open_buckets, slots.schema)
    )
    # A row that arrives while no bucket is open is late, so its own bucket closes immediately.
    first_arrival = when(null_as_false(bucket <= arrival), bucket).otherwise(arrival)
    window_start = first_arrival["window"] * WINDOW_MS
    return (
        lookup_join(events, broadcast_if_small(open_buckets), [*STREAM_KEY, "slot"])
        .groupBy(
            first_arrival["record_id"].alias("first_record_id"),
            *STREAM_KEY,
            timestamp_millis(window_start).alias("window_start"),
            timestamp_millis(window_start + WINDOW_MS).alias("window_end"),
        )
        .agg(
            count("*").alias("records"),
            count_if(arrival["window"] != first_arrival["window"]).alias("misplaced"),
            schema_versions(),
        )
    )
