"""Base class for streaming jobs that process the available input or run until stopped."""

from __future__ import annotations

import logging
import threading
import time
from abc import ABC, abstractmethod
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

log = logging.getLogger(__name__)

TEND_SECONDS = 5
REPORT_SECONDS = 30
_POLL_SECONDS = 0.2


class StreamJob(ABC):
    """A streaming job that passes micro-batches to ``write`` and checkpoints under ``target``.

    Spark replays the last batch after a failure, so ``write`` must be idempotent. In both ``drain``
    and ``follow``, the job runs maintenance between batches and logs its ``counters`` every
    ``REPORT_SECONDS``, even during a batch.
    """

    name: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.spark = spark
        self.target = target
        self.seen: Counter[str] = Counter()

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""

    def observed(self) -> dict[str, Column]:
        """Return additive metrics to observe; only valid if ``write`` scans each batch once."""
        return {}

    def counters(self) -> dict[str, int]:
        """Return this instance's batch count and ``observed`` totals without running a Spark job."""
        return dict(self.seen)

    def tend(self) -> None:
        """Run deferred maintenance. Called every ``TEND_SECONDS`` between batches and at the end."""

    def idle(self) -> None:
        """Hook called several times a second during ``follow`` while no input is pending."""

    def drain(self) -> None:
        """Process all available input and return."""
        run = _QueryRun(self)
        run.until(threading.Event(), availableNow=True)
        self.tend()
        run.report()

    def follow(self, stop_event: threading.Event, interval_seconds: float = 1) -> None:
        """Process one batch per interval until ``stop_event`` is set, then drain remaining input.

        The in-flight batch is allowed to finish and commit, so a shutdown neither looks like a
        failed write nor replays a batch.
        """
        _QueryRun(self).until(
            stop_event, processingTime=f"{int(interval_seconds * 1000)} milliseconds"
        )
        self.drain()


class _QueryRun:
    """A single run of a job's streaming query, with its maintenance and reporting timers."""

    def __init__(self, job: StreamJob) -> None:
        self.job = job
        self.query: StreamingQuery | None = None
        self._writing = threading.Lock()
        self._counting = threading.Lock()
        self._halted = threading.Event()
        self._written = self._counted = -1
        self._tend_at = time.monotonic()
        self._report_at = time.monotonic() + REPORT_SECONDS

    def until(self, stop_event: threading.Event, **trigger: object) -> None:
        with self._writing:
            self.query = self._start(trigger)
        try:
            while not stop_event.is_set() and not self.query.awaitTermination(
                _POLL_SECONDS
            ):
                self._poll(is_following="processingTime" in trigger)
        finally:
            self._halted.set()
            with self._writing:
                while self.query.isActive and not self._count_recorded():
                    time.sleep(_POLL_SECONDS)
                self._count_recorded()
            self.query.stop()

    def report(self) -> None:
        log.info("%s: counters %s", self.job.name, self.job.counters())
        self._report_at = time.monotonic() + REPORT_SECONDS

    def _start(self, trigger: dict[str, object]) -> StreamingQuery:
        job, df = self.job, self.job.rows()
        if metrics := job.observed():
            df = df.observe(
                job.name, *(metric.alias(name) for name, metric in metrics.items())
            )
        return (
            df.writeStream.outputMode(job.output_mode)
            .option("checkpointLocation", f"{job.target}/progress/{job.name}")
            .foreachBatch(self._write)
            .trigger(**trigger)
            .start()
        )

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        with self._writing:
            if self._halted.is_set():
                raise InterruptedError(f"batch {batch_id} is left for the final drain")
            self._count_recorded()
            # Backlogged batches run back to back, which would starve maintenance in the poll loop.
            self._tend_if_due()
            self.job.write(batch, batch_id)
            self._written = batch_id
            log.info("%s: batch %d stored", self.job.name, batch_id)

    def _poll(self, is_following: bool) -> None:
        is_committed = self._count_recorded()
        if time.monotonic() >= self._report_at:
            self.report()
        if is_committed and self._writing.acquire(blocking=False):
            try:
                if is_following and self._is_caught_up():
                    self.job.idle()
                self._tend_if_due()
            finally:
                self._writing.release()

    def _tend_if_due(self) -> None:
        if time.monotonic() >= self._tend_at:
            self.job.tend()
            self._tend_at = time.monotonic() + TEND_SECONDS

    def _is_caught_up(self) -> bool:
        status = self.query.status
        return status["message"].startswith("Waiting") and not status["isDataAvailable"]

    def _count_recorded(self) -> bool:
        """Return whether Spark has committed the last written batch, and count its metrics once."""
        with self._counting:
            if self._counted < self._written and (
                progress := self._progress_of(self._written)
            ):
                metrics = progress.observedMetrics.get(self.job.name)
                observed = (
                    {name: metrics[name] or 0 for name in metrics.asDict()}
                    if metrics
                    else {}
                )
                self.job.seen.update(observed, batches=1)
                self._counted = progress.batchId
            return self._counted == self._written

    def _progress_of(self, batch_id: int) -> StreamingQueryProgress | None:
        """Return a batch's progress report, ignoring idle reports, which use the next batch's id."""
        latest = self.query.lastProgress
        reports = (
            self.query.recentProgress
            if latest and latest.batchId > batch_id
            else [latest]
        )
        executed = (
            p
            for p in reports
            if p and p.batchId == batch_id and "addBatch" in p.durationMs
        )
        return next(executed, None)
