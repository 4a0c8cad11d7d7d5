"""Stateful streams whose state is finalised by a global arrival-time clock shared by all keys.

These jobs run in two stages. The first advances the clock with each micro-batch of events and
pre-aggregates the rows into a few summaries per key, so hot keys do not cause task skew downstream.
It passes the summaries to a second, stateful query, along with a *tick* (a heartbeat row) for each
window boundary the clock has crossed. Only ticks advance the watermark, so the first stage always
knows the watermark's position and never emits a row that would be dropped as late.
"""

from __future__ import annotations

import threading
import time
from abc import abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from kerbstone.functions.times import SECOND_MS, WINDOW_MS, floor_ms, period_index
from kerbstone.operators.rows import union_by_name
from kerbstone.plans.ingest.windows import WINDOW_KEY, assign_windows
from kerbstone.session import checkpoint, staged
from kerbstone.sources.commits import Commit, CommitLog
from kerbstone.sources.filesystem import FileSystem
from kerbstone.sources.sinks import create_empty_df
from kerbstone.sources.tables import stream_files, stream_table
from kerbstone.streaming.job import StreamJob

# The live clock lags real time by this much, so that in-flight rows still count as on time.
GRACE_SECONDS = 10

# Shutdown advances the clock to this sentinel; no window is due after it.
_END_OF_TIME_MS = 10**15
_UNLIMITED_FILES_PER_BATCH = 2**31 - 1
_TICK_DDL = "due timestamp, is_tick boolean, first_arrival timestamp"


def wall_clock() -> float:
    """Return the live clock for a running consumer: epoch seconds minus the grace period."""
    return time.time() - GRACE_SECONDS


def to_watermark_time(epoch_ms: Column) -> Column:
    """Convert a clock time to the corresponding watermark timestamp, at one-second resolution.

    Watermarks start at the Unix epoch, so all times are shifted and scaled into the decades after it.
    """
    shifted_ms = least(epoch_ms, lit(_END_OF_TIME_MS)) + _END_OF_TIME_MS
    return timestamp_millis(period_index(shifted_ms, SECOND_MS)).alias("due")


def is_on_time() -> Column:
    """Return whether a row arrived before the end of its window and before any shutdown."""
    return (col("event_time") >= col("slot_ms")) & (col("slot_ms") < _END_OF_TIME_MS)


def stream_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``telemetry_events``. The files are unordered, so each batch reads all available ones."""
    return stream_table(spark, data_dir, "telemetry_events", _UNLIMITED_FILES_PER_BATCH)


class ClockedStream(StreamJob):
    """Base class for jobs over ``events`` whose micro-batches arrive in ``received_at`` order.

    The clock is monotonic: a row older than the clock is treated as arriving at the current clock
    time. With a ``live_clock``, it also advances while a continuously running job is idle. State
    survives failures and restarts; only ``shut_down`` force-closes state that is still open.
    """

    # DDL for the columns that ``reduce`` returns in addition to ``due``.
    summary_ddl: str

    def __init__(
        self,
        events: DataFrame,
        target: str,
        live_clock: Callable[[], float] | None = None,
        window_seconds: int = WINDOW_MS // SECOND_MS,
    ) -> None:
        super().__init__(events.sparkSession, target)
        self.events = events
        self.live_clock = live_clock
        self.window_ms = window_seconds * SECOND_MS
        self.handovers = CommitLog(self.spark, f"{target}/{self.name}/handovers")
        self.stateful: StreamingQuery | None = None
        self._inbox = f"{target}/{self.name}/inbox"
        self._files = FileSystem(self.spark, target)
        self._ticked_slot: int | None = None

    @abstractmethod
    def details(self) -> list[Column]:
        """Return the columns ``reduce`` needs in addition to the window key and timestamps.

        The full input row is available as the ``event`` struct.
        """

    @abstractmethod
    def reduce(self, arrivals_df: DataFrame, commit: Commit) -> DataFrame:
        """Pre-aggregate windowed rows into summaries.

        Rows include ``arrived_at`` and ``slot_ms``, the start of the arrival-time window. A
        summary's ``due`` must be later than the slot of its input rows.
        """

    @abstractmethod
    def close(self, summaries_df: DataFrame) -> DataFrame:
        """Apply the stateful transformation to the stream of summaries and ticks."""

    @abstractmethod
    def announce(self, closed_df: DataFrame) -> None:
        """Write a micro-batch of ``close`` output; the batch may be replayed after a failure."""

    def rows(self) -> DataFrame:
        return self.events

    def observed(self) -> dict[str, Column]:
        return {"events": count("*")}

    def write(self, batch: DataFrame, batch_id: int) -> None:
        commit_metadata = self.handovers.note()
        if batch_id <= commit_metadata.get("batch", -1):
            return
        clock = lit(commit_metadata.get("clock_micros")).cast("bigint")
        windowed_df = (
            assign_windows(batch.withColumn("event", struct("*")), self.window_ms)
            .withColumn("arrived_at", greatest("received_at", timestamp_micros(clock)))
            .withColumn("slot_ms", floor_ms(unix_millis("arrived_at"), self.window_ms))
            .select(*WINDOW_KEY, "event_time", "arrived_at", "slot_ms", *self.details())
        )
        with staged(windowed_df) as arrivals_df, self.handovers.committing() as commit:
            now_micros = arrivals_df.agg(
                greatest(F.max(unix_micros("arrived_at")), clock)
            ).first()[0]
            self._stage(commit, arrivals_df, self.reduce(arrivals_df, commit))
            commit.note.update(batch=batch_id, clock_micros=now_micros)
        self._hand_over()

    def idle(self) -> None:
        if self.live_clock:
            now_ms = int(self.live_clock() * 1000)
            if self._ticked_slot != (slot := now_ms // self.window_ms):
                self._tick(now_ms, timestamp_millis(lit(now_ms)))
                self._ticked_slot = slot

    def drain(self) -> None:
        with self._second_stage():
            super().drain()

    def follow(self, stop: threading.Event, interval_seconds: float = 1) -> None:
        with self._second_stage():
            super().follow(stop, interval_seconds)

    def shut_down(self) -> None:
        """Drain the input and permanently close all open state; any subsequent row counts as late."""
        with self._second_stage():
            self.drain()
            self._tick(_END_OF_TIME_MS + self.window_ms, lit(None).cast("timestamp"))

    def _tick(self, clock_ms: int, arrived_at: Column) -> None:
        slot = lit(clock_ms - clock_ms % self.window_ms).cast("bigint").alias("slot_ms")
        tick_df = self.spark.range(1, numPartitions=1).select(
            slot, arrived_at.alias("arrived_at")
        )
        with self.handovers.committing() as commit:
            self._stage(commit, tick_df, create_empty_df(self.spark, self.summary_ddl))
            prev_micros = commit.note.get("clock_micros")
            commit.note["clock_micros"] = (
                1000 * clock_ms
                if prev_micros is None
                else max(prev_micros, 1000 * clock_ms)
            )
        self._hand_over()

    def _stage(
        self, commit: Commit, arrivals_df: DataFrame, summaries_df: DataFrame
    ) -> None:
        ticks_df = arrivals_df.groupBy(to_watermark_time(col("slot_ms"))).agg(
            lit(True).alias("is_tick"), F.min("arrived_at").alias("first_arrival")
        )
        commit.write(
            staged=union_by_name(
                [ticks_df, summaries_df.withColumn("is_tick", lit(False))]
            )
        )

    def _hand_over(self) -> None:
        """Publish the latest commit to the second stage by atomic rename and wait until it is processed."""
        commit_id = self.handovers.last()
        if self._files.exists(
            staged_dir := f"{self.handovers.folder(commit_id)}/staged"
        ):
            self._files.move(staged_dir, f"{self._inbox}/{commit_id:010d}")
        self.stateful.processAllAvailable()

    @contextmanager
    def _second_stage(self) -> Iterator[None]:
        if self.stateful and self.stateful.isActive:
            yield
            return

        def write_batch(batch: DataFrame, _: int) -> None:
            if not (closed_df := checkpoint(batch)).isEmpty():
                self.announce(closed_df)

        self._files.create_folder(self._inbox)
        schema = f"{_TICK_DDL}, {self.summary_ddl}"
        input_df = stream_files(
            self.spark, self._inbox, schema, _UNLIMITED_FILES_PER_BATCH
        )
        ticks_df = input_df.where("is_tick").withWatermark("due", "0 seconds")
        self.stateful = (
            self.close(ticks_df.union(input_df.where("NOT is_tick")))
            .writeStream.outputMode("append")
            .option("checkpointLocation", f"{self.target}/progress/{self.name}_state")
            .foreachBatch(write_batch)
            .trigger(processingTime="200 milliseconds")
            .start()
        )
        try:
            self._hand_over()
            yield
        finally:
            self.stateful.stop()
