"""Streaming producers that publish raw pages or decoded events."""

from __future__ import annotations

import time
from abc import abstractmethod
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, from_json, isnull, octet_length

from kerbstone.functions.frames import extract_frame_body
from kerbstone.functions.times import SECOND_MS, period_index
from kerbstone.operators.joins import broadcast_if_small
from kerbstone.operators.rows import repartition_if_few_splits, union_by_name
from kerbstone.plans.capture.identity import build_new_identity_periods
from kerbstone.plans.capture.producer import Producer, build_page_envelopes
from kerbstone.plans.capture.sessions import (
    RUN_STATE_DDL,
    attribute_pages,
    compute_run_states,
)
from kerbstone.plans.delivery.dead_letters import retry_own_letters
from kerbstone.plans.delivery.journal import DeliveryJournal
from kerbstone.plans.delivery.metrics import delivery_totals
from kerbstone.plans.delivery.pending import Lot
from kerbstone.plans.delivery.publisher import Publisher, Recorder
from kerbstone.session import cached, checkpoint, resolve_output_dir, run_concurrently
from kerbstone.settings import ProducerSettings
from kerbstone.sources.tables import stream_table
from kerbstone.sources.topics import MessageOrigin
from kerbstone.streaming.job import StreamJob
from kerbstone.streaming.upserts import UpsertTable

MESSAGE_COUNT_KEY = ("run_id", "session_ordinal", "usuario_id", "topic")
MESSAGE_COUNT_DDL = (
    "run_id bigint, session_ordinal bigint, usuario_id string, topic string, messages bigint, "
    "first_at timestamp, last_at timestamp"
)


class PublishingStream(StreamJob):
    """Publishes the rows of ``source`` and records the deliveries in ``journal``.

    Dead letters rejected by the broker are retried between batches, even when no input arrives.
    Those without a compatible schema are not retried until their topic has a new one.
    """

    source: str

    def __init__(self, publisher: Publisher, settings: ProducerSettings) -> None:
        super().__init__(publisher.spark, settings.target)
        self.settings = settings
        self.publisher = publisher
        self.journal = DeliveryJournal(self.spark, settings.target)

    @abstractmethod
    def publish(self, batch: DataFrame, batch_id: int, record: Recorder) -> None:
        """Publish one micro-batch. Calling the publisher must be the last write for the batch."""

    def rows(self) -> DataFrame:
        data_dir = self.settings.data_dir
        max_files = self.settings.files_per_batch
        return stream_table(self.spark, data_dir, self.source, max_files)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        if not self.journal.has(entry_id := f"{self.name}-{batch_id}"):
            self.publish(batch, batch_id, partial(self.journal.record_batch, entry_id))

    def counters(self) -> dict[str, int]:
        return super().counters() | self.journal.totals()

    def tend(self) -> None:
        if retry_batches := self.publisher.due_lots():
            self._retry(retry_batches)

    def delivery_status(self) -> DataFrame:
        """Return the journal's delivery totals per run and topic."""
        return delivery_totals(self.journal.read(), "run_id", "topic")

    def _retry(self, retry_batches: list[Lot]) -> None:
        """Retry the given dead-letter batches, replacing them with the messages that fail again."""
        publisher = self.publisher
        pending = self.publisher.pending
        failed = retry_own_letters(publisher, retry_batches).where(
            col("outcome") != "republished"
        )
        # This also records retries that were acknowledged, but not journalled, before a crash.
        self.journal.record_acknowledged(
            pending.read(publisher.acknowledgements, retry_batches)
        )
        if not failed.isEmpty():
            self.journal.record_failed_retry(failed, time.time_ns() // 1000)
        pending.enter(failed, "outcome", publisher.registry, replacing=retry_batches)


class PageStream(PublishingStream):
    """Runs the producer as a stream. Each run's pages must arrive in capture order.

    The state between batches is one row per run: its session ordinal, last packet counter and
    identity. Storing it in a table rather than a stateful operator lets a batch spread one
    high-volume run over many tasks. Each batch parses only the user files that its runs have read
    since the previous batch.
    """

    name = "producer"
    source = "page_captures"

    def __init__(self, spark: SparkSession, settings: ProducerSettings) -> None:
        self.producer = Producer(spark, settings)
        super().__init__(self.producer.publisher, settings)
        self.runs = UpsertTable(spark, f"{self.target}/runs", RUN_STATE_DDL, ["run_id"])
        self.tallies = UpsertTable(
            spark, f"{self.target}/sent", MESSAGE_COUNT_DDL, MESSAGE_COUNT_KEY
        )

    def observed(self) -> dict[str, Column]:
        return {"pages": count("*"), "page_bytes": F.sum(octet_length("page_bytes"))}

    def publish(self, batch: DataFrame, batch_id: int, record: Recorder) -> None:
        with cached(batch) as captures:
            run_ids = broadcast_if_small(captures.select("run_id").distinct())
            # The range predicate lets the scans skip files that contain only old runs.
            in_run_range = col("run_id").between(
                *run_ids.agg(F.min("run_id"), F.max("run_id")).first()
            )
            files, previous_states, previous_counts = (
                df.where(in_run_range).join(run_ids, "run_id", "left_semi")
                for df in (
                    self.producer.table("stored_files"),
                    self.runs.read(batch_id - 1),
                    self.tallies.read(batch_id - 1),
                )
            )
            identities, file_reads = build_new_identity_periods(files, previous_states)
            pages = checkpoint(attribute_pages(captures, identities, previous_states))
            run_concurrently(
                self.spark,
                [
                    partial(self.producer.set_aside, captures, pages),
                    partial(
                        self.runs.upsert,
                        compute_run_states(pages, previous_states, file_reads),
                        batch_id,
                    ),
                    partial(
                        self.tallies.upsert,
                        self._tallies(pages, previous_counts),
                        batch_id,
                    ),
                ],
            )
            self.producer.publish(captures, pages, record)

    def messages_on_topics(self) -> DataFrame:
        """Count the pages read back from file-based topics per run and topic, as ``on_topic``."""
        run_lookup = self.producer.table("page_captures").selectExpr(
            "capture_id AS msg_offset", "run_id"
        )
        published = self.publisher.topics.read().where(
            col("partition_no") == MessageOrigin.PAGES.value
        )
        grouped = published.join(run_lookup, "msg_offset").groupBy("run_id", "topic")
        return grouped.agg(count("*").alias("on_topic"))

    def _tallies(self, pages: DataFrame, previous_counts: DataFrame) -> DataFrame:
        increments = build_page_envelopes(pages, self.settings.topic_names).selectExpr(
            *MESSAGE_COUNT_KEY,
            "1L AS messages",
            "captured_at AS first_at",
            "captured_at AS last_at",
        )
        return (
            union_by_name([increments, previous_counts])
            .groupBy(*MESSAGE_COUNT_KEY)
            .agg(
                F.sum("messages").alias("messages"),
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
            )
        )


class EventStream(PublishingStream):
    """Publishes each decoded event to its topic, or stores it as a dead letter."""

    name = "publisher"
    source = "telemetry_events"

    def __init__(self, spark: SparkSession, settings: ProducerSettings) -> None:
        super().__init__(Publisher(spark, settings), settings)

    def publish(self, batch: DataFrame, batch_id: int, record: Recorder) -> None:
        self.publisher.publish(
            repartition_if_few_splits(batch),
            MessageOrigin.EVENTS,
            sequence="record_id",
            time="received_at",
            record=record,
            in_lanes=True,
        )


def capture_to_topics_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the producer as a stream, and count its messages per session, user and topic."""
    stream = PageStream(
        spark, ProducerSettings(data_dir, resolve_output_dir(spark, target))
    )
    stream.drain()
    return stream.tallies.read()


def publish_with_dead_letters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream events to topics, and count published and dead-lettered ones per topic and second."""
    stream = EventStream(
        spark, ProducerSettings(data_dir, resolve_output_dir(spark, target))
    )
    stream.drain()
    publisher = stream.publisher
    published = publisher.topics.read().select(
        "topic", extract_frame_body("msg_value").alias("payload")
    )
    dead_letters = publisher.pending_letters().select("topic", "payload", "reason")
    event_time = from_json(col("payload").cast("string"), "event_time bigint")[
        "event_time"
    ]
    return (
        union_by_name([published, dead_letters])
        .select("topic", "reason", event_time.alias("event_time"))
        .groupBy("topic", period_index("event_time", SECOND_MS).alias("batch_second"))
        .agg(
            publisher.registry.latest_id("topic").alias("schema_id"),
            count_if(isnull("reason")).alias("published"),
            count("reason").alias("dead_lettered"),
        )
    )
