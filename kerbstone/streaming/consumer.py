"""Streaming consumer that reads all topics as one stream and writes bronze or flat, typed tables."""

from __future__ import annotations

import logging
import threading
from abc import abstractmethod
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    octet_length,
    unix_millis,
    when,
)

from kerbstone.functions.envelopes import parse_payload, payload_columns
from kerbstone.functions.frames import get_frame_error
from kerbstone.functions.times import extract_date_parts, period_start
from kerbstone.model.keys import MESSAGE_POSITION_KEY
from kerbstone.model.pages import PAGE_KINDS, PageKind
from kerbstone.model.schemas import ENVELOPE, POSITION_DDL
from kerbstone.operators.rows import union_by_name
from kerbstone.plans.ingest.landing import Consumer
from kerbstone.plans.ingest.messages import is_readable
from kerbstone.plans.ingest.windows import (
    CALENDAR_COLUMNS,
    CALENDAR_DDL,
    PARTITION_COLUMNS,
    with_fallback_ids,
)
from kerbstone.session import resolve_output_dir, run_concurrently, staged
from kerbstone.settings import ConsumerSettings
from kerbstone.sources.sinks import WRITE_ERRORS, AppendTable
from kerbstone.sources.tables import table_path
from kerbstone.sources.topics import topic_index
from kerbstone.streaming.job import StreamJob

log = logging.getLogger(__name__)


class TopicStream(StreamJob):
    """Base class for jobs that read the messages selected by the consumer settings."""

    def __init__(self, spark: SparkSession, settings: ConsumerSettings) -> None:
        super().__init__(spark, settings.target)
        self.settings = settings
        self.consumer = Consumer(spark, settings)

    def rows(self) -> DataFrame:
        settings = self.settings
        return self.consumer.topics.stream(
            settings.topics, settings.start, settings.batch_limit
        )


class LandingStream(TopicStream):
    """Decodes each micro-batch and passes it to ``store``.

    Messages held for an unknown schema are reprocessed once that schema is registered.
    """

    @abstractmethod
    def store(self, decoded_df: DataFrame) -> None:
        """Write a staged batch of decoded messages, quarantining the unreadable ones."""

    def observed(self) -> dict[str, Column]:
        has_value = isnotnull("msg_value")
        return {
            "polled": count("*"),
            "bytes": F.sum(octet_length("msg_value")),
            "tombstones": count_if(~has_value),
            "bad_frames": count_if(
                has_value & get_frame_error("msg_value").isNotNull()
            ),
        }

    def write(self, batch: DataFrame, batch_id: int) -> None:
        # Stage by destination, so the write to each table or the quarantine skips unrelated files.
        destination_index = when(
            is_readable(), topic_index(self.settings.tables)
        ).otherwise(-1)
        with staged(self.consumer.decode(batch), destination_index) as decoded_df:
            self.store(decoded_df)

    def tend(self) -> None:
        self.consumer.release_held(self.store)


class BronzeStream(LandingStream):
    """Appends every readable message to its bronze table.

    There is no in-memory window state and no watermark: each event is written directly to its
    window's partition, however late it arrives. Windows saved for retry are replayed at startup
    and at shutdown.
    """

    name = "bronze"

    def store(self, decoded_df: DataFrame) -> None:
        self.consumer.store(decoded_df)

    def drain(self) -> None:
        self._replay()
        super().drain()

    def follow(self, stop: threading.Event, interval_seconds: float = 1) -> None:
        self._replay()
        super().follow(stop, interval_seconds)

    def _replay(self) -> None:
        try:
            self.consumer.replay_saved()
        except WRITE_ERRORS:
            log.exception("saved windows could not be replayed and stay pending")


class FlatStream(LandingStream):
    """Appends each page kind's topic to a table with one typed column per payload field.

    Windows are assigned by broker time, while partitions are derived from event time.
    """

    name = "flat"

    def table(self, kind: PageKind) -> AppendTable:
        envelope_ddl = [
            f"{name} {ENVELOPE[name]}" for name in _get_unshadowed_envelope_fields(kind)
        ]
        payload_ddl = [
            f"{field.name} {field.data_type.simpleString()}" for field in kind.fields
        ]
        column_ddl = [
            POSITION_DDL,
            "window_start timestamp",
            *envelope_ddl,
            *payload_ddl,
            CALENDAR_DDL,
        ]
        path = f"{self.target}/flat/{kind.table}"
        schema = ", ".join(column_ddl)
        return AppendTable(
            self.spark,
            path,
            schema,
            MESSAGE_POSITION_KEY,
            PARTITION_COLUMNS,
            many_partitions=True,
        )

    def store(self, decoded_df: DataFrame) -> None:
        self.consumer.set_aside(decoded_df)
        events_df = with_fallback_ids(decoded_df.where(is_readable()))
        run_concurrently(
            self.spark, [partial(self._append, kind, events_df) for kind in PAGE_KINDS]
        )

    def _append(self, kind: PageKind, events_df: DataFrame) -> None:
        window_start = period_start(unix_millis("broker_ts"), self.settings.window_ms)
        topics = [
            topic
            for topic, table in self.settings.tables.items()
            if table == kind.table
        ]
        self.table(kind).append_missing(
            events_df.where(col("topic").isin(topics))
            .withColumns(extract_date_parts("event_time"))
            .withColumn("typed", parse_payload("payload", kind.fields))
            .select(
                *MESSAGE_POSITION_KEY,
                window_start.alias("window_start"),
                *_get_unshadowed_envelope_fields(kind),
                *payload_columns("typed", kind.fields),
                *CALENDAR_COLUMNS,
            )
        )


def _get_unshadowed_envelope_fields(kind: PageKind) -> list[str]:
    """Return a flat table's envelope fields, excluding any whose name collides with a payload field."""
    payload_names = {field.name.lower() for field in kind.fields}
    return [name for name in ENVELOPE if name not in payload_names]


def build_table_consumer_settings(
    spark: SparkSession, data_dir: str, target: str | None, **overrides: object
) -> ConsumerSettings:
    """Build the settings for consuming the ``topic_messages`` table in ``data_dir``."""
    source_path = table_path(data_dir, "topic_messages")
    return ConsumerSettings(source_path, resolve_output_dir(spark, target), **overrides)


def topics_to_bronze_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest all topics into the partitioned bronze tables and return their contents."""
    stream = BronzeStream(spark, build_table_consumer_settings(spark, data_dir, target))
    stream.drain()
    bronze_df = stream.consumer.bronze.read()
    return bronze_df.select(
        *MESSAGE_POSITION_KEY, "bronze_table", *ENVELOPE, "payload", *CALENDAR_COLUMNS
    )


def landed_offset_ranges(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest all topics and return the contiguous offset ranges in bronze, per the consumer's ledger."""
    stream = BronzeStream(spark, build_table_consumer_settings(spark, data_dir, target))
    stream.drain()
    return stream.consumer.reports.ledger().selectExpr(
        "topic", "partition_no", "first AS first_offset", "last AS last_offset"
    )


def flattened_bronze_landing(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest the three telemetry topics into flat tables and return a subset of their columns."""
    topics = [kind.topic for kind in PAGE_KINDS]
    stream = FlatStream(
        spark, build_table_consumer_settings(spark, data_dir, target, topics=topics)
    )
    stream.drain()
    return union_by_name(
        run_concurrently(spark, [stream.table(kind).read for kind in PAGE_KINDS])
    ).selectExpr(
        *MESSAGE_POSITION_KEY,
        "usuario_id",
        "session_id",
        "window_start",
        *CALENDAR_COLUMNS,
        "PacketID AS packet_id",
        "SpeedKmh AS speed_kmh",
        "CompletedLaps AS completed_laps",
        "Track AS track",
    )
