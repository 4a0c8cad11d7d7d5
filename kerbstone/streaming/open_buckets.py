"""Stateful bucketing: one open bucket per stream, held in the state store and closed by a timer.

The first event determines a bucket's window. All later arrivals on the same stream are added to
it, regardless of their own event-time window, until the clock passes the end of that window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    timestamp_millis,
    try_add,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from kerbstone.functions.columns import null_as_false
from kerbstone.functions.times import ms_to_utc_date
from kerbstone.model.keys import STREAM_KEY
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.rows import union_by_name
from kerbstone.plans.ingest.windows import schema_versions
from kerbstone.session import checkpoint, resolve_output_dir
from kerbstone.sources.commits import Commit
from kerbstone.sources.sinks import AppendTable
from kerbstone.streaming.clock import (
    ClockedStream,
    to_watermark_time,
    is_on_time,
    stream_stored_events,
)

_SLOT_KEY = [*STREAM_KEY, "slot_ms"]
_STREAM_DDL = "topic string, usuario_id string, session_id string"
_BUCKET_DDL = (
    "slot_ms long, first_record_id long, start_ms long, records long, misplaced long, "
    "schema_versions array<int>"
)
_STATE_DDL = f"handover long, timer_ms long, {_BUCKET_DDL}"


class _Bucket(NamedTuple):
    """Aggregated rows of one stream, identified by the first. A null ``start_ms`` means all are late."""

    handover: int
    timer_ms: int
    slot_ms: int
    first_record_id: int
    start_ms: int | None
    records: int
    misplaced: int
    schema_versions: list[int]

    def joined_by(self, other: _Bucket) -> _Bucket:
        return self._replace(
            records=self.records + other.records,
            misplaced=self.misplaced
            + other.records * (other.start_ms != self.start_ms),
            schema_versions=sorted({*self.schema_versions, *other.schema_versions}),
        )


class _BucketProcessor(StatefulProcessor):
    """Merges a stream's summaries into its open bucket; late ones pass through if none is open."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("bucket", _STATE_DDL)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        summaries = [row for row in rows if not row.is_tick]
        bucket = _Bucket(*stored) if (stored := self.state.get()) else None
        for summary in sorted(
            summaries, key=itemgetter("handover", "arrived", "first_record_id")
        ):
            incoming = _Bucket(*itemgetter(*_Bucket._fields)(summary))
            if bucket and incoming.slot_ms > bucket.start_ms:
                yield _to_output_row(key, bucket)
                bucket = None
            if bucket:
                bucket = bucket.joined_by(incoming)
            elif incoming.start_ms is None:
                yield _to_output_row(key, incoming)
            else:
                bucket = incoming
        if bucket:
            self.state.update(tuple(bucket))
            self.handle.registerTimer(bucket.timer_ms)
        elif stored:
            self.state.clear()

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        bucket = _Bucket(*stored) if (stored := self.state.get()) else None
        if bucket and bucket.timer_ms <= expiredTimerInfo.getExpiryTimeInMs():
            self.state.clear()
            yield _to_output_row(key, bucket)


def _to_output_row(key: tuple, bucket: _Bucket) -> Row:
    return Row(**dict(zip(STREAM_KEY, key)), **bucket._asdict())


class OpenBuckets(ClockedStream):
    """Appends each bucket to ``table`` when it closes, even if its stream is idle.

    Events are pre-aggregated, so Python receives only one summary per stream, arrival slot and
    event window. *Leading* rows (late rows that precede a slot's first on-time row) each form their
    own bucket if none is open. That depends on the state, so they are staged in their ``handovers``
    commit until the stateful processor has resolved them as a group.
    """

    name = "open_buckets"
    summary_ddl = f"{_STREAM_DDL}, arrived long, {_STATE_DDL}"

    @cached_property
    def table(self) -> AppendTable:
        path = f"{self.target}/{self.name}/closed"
        schema = f"{_STREAM_DDL}, {_BUCKET_DDL}"
        return AppendTable(
            self.spark, path, f"{schema}, date date", ["first_record_id"], ["date"]
        )

    def rows(self) -> DataFrame:
        # Spark cannot prune columns across the micro-batch boundary, so drop the payloads first.
        return self.events.select(
            *STREAM_KEY, "event_time", "received_at", *self.details()
        )

    def details(self) -> list[Column]:
        return [col("record_id"), col("schema_version")]

    def reduce(self, arrivals: DataFrame, commit: Commit) -> DataFrame:
        arrival_order = expr(
            "struct(unix_micros(arrived_at) AS arrived, record_id AS first_record_id)"
        )
        df = arrivals.withColumns(
            {"place": arrival_order, "in_time": is_on_time()}
        ).select(*_SLOT_KEY, "start_ms", "schema_version", "place", "in_time")
        first_on_time = (
            df.where("in_time").groupBy(*_SLOT_KEY).agg(F.min("place").alias("opener"))
        )
        is_leading = ~null_as_false(col("opener") <= col("place"))
        df = checkpoint(
            lookup_join(df, first_on_time, _SLOT_KEY)
            .withColumn("leads", is_leading)
            .drop("opener")
        )
        singleton_exprs = [
            "1L AS records",
            "0L AS misplaced",
            "array(schema_version) AS schema_versions",
        ]
        commit.write(
            leading=df.where("leads").selectExpr(
                *_SLOT_KEY, "place.*", "start_ms", *singleton_exprs
            )
        )

        window_end = try_add("start_ms", lit(self.window_ms))
        return (
            df.groupBy(
                *_SLOT_KEY, "leads", when(df.in_time, df.start_ms).alias("start_ms")
            )
            .agg(
                F.min("place").alias("place"),
                count("*").alias("records"),
                schema_versions(),
            )
            .select(
                "*",
                "place.*",
                (
                    to_watermark_time(col("slot_ms")) + expr("INTERVAL 1 MILLISECOND")
                ).alias("due"),
                unix_millis(to_watermark_time(window_end)).alias("timer_ms"),
                lit(commit.number).cast("long").alias("handover"),
                lit(0).cast("long").alias("misplaced"),
            )
            .drop("leads", "place")
        )

    def close(self, summaries: DataFrame) -> DataFrame:
        by_stream = summaries.fillna("", STREAM_KEY).groupBy(*STREAM_KEY)
        output_schema = f"{_STREAM_DDL}, {_STATE_DDL}"
        return by_stream.transformWithState(
            _BucketProcessor(), output_schema, "append", "eventTime"
        )

    def announce(self, closed: DataFrame) -> None:
        unmatched = closed.where("start_ms IS NULL")
        schema = f"{_STREAM_DDL}, {_BUCKET_DDL}"
        singleton_buckets = [
            self.handovers.read(
                "leading", schema, commit_number - 1, commit_number
            ).join(
                unmatched.where(unmatched.handover == commit_number),
                _SLOT_KEY,
                "left_semi",
            )
            for (commit_number,) in unmatched.select("handover").distinct().collect()
        ]
        buckets = union_by_name(
            [closed.where("start_ms IS NOT NULL"), *singleton_buckets]
        )
        self.table.append_missing(buckets.withColumn("date", ms_to_utc_date("slot_ms")))

    def closed(self) -> DataFrame:
        """Return the closed buckets; ``misplaced`` counts the rows that belong in another window."""
        return self.table.read().select(
            "first_record_id",
            *STREAM_KEY,
            timestamp_millis("start_ms").alias("window_start"),
            timestamp_millis(col("start_ms") + self.window_ms).alias("window_end"),
            "records",
            "misplaced",
            "schema_versions",
        )


def stream_open_buckets(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain one open bucket per stream as events arrive, and return the closed buckets."""
    stream = OpenBuckets(
        stream_stored_events(spark, data_dir), resolve_output_dir(spark, target)
    )
    stream.shut_down()
    return stream.closed()
