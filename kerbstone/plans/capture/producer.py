"""Producer that converts raw pages into keyed, framed topic messages."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, unix_millis, when

from kerbstone.functions.columns import map_lookup, deterministic_uuid
from kerbstone.functions.pages import decode_page
from kerbstone.model.pages import PAGE_KINDS, TOPIC_NAMES
from kerbstone.operators.joins import broadcast_if_small
from kerbstone.operators.rows import repartition_if_few_splits
from kerbstone.plans.capture.identity import build_identity_periods
from kerbstone.plans.capture.pages import PageQuarantine, page_error_reason
from kerbstone.plans.capture.sessions import attribute_pages
from kerbstone.plans.capture.spans import with_attributes
from kerbstone.plans.delivery.publisher import Publisher, Recorder, message_key
from kerbstone.session import checkpoint, resolve_output_dir, run_concurrently
from kerbstone.settings import ProducerSettings
from kerbstone.sources.tables import read_table
from kerbstone.sources.topics import MessageOrigin

# Quarantine reason for a valid page captured before any user signed in during its run.
NO_IDENTITY = "no_identity"


def decode_page_payloads() -> dict[str, Column]:
    """Return the event table's payload columns, decoded from ``page_bytes``."""
    return {
        kind.column: decode_page(
            when(col("page_kind") == kind.name, col("page_bytes")), kind
        )
        for kind in PAGE_KINDS
    }


def build_page_envelopes(
    pages: DataFrame, topic_names: Mapping[str, str] = TOPIC_NAMES
) -> DataFrame:
    """Add topic and envelope columns to attributed pages, dropping those without an identity."""
    captured_ms = unix_millis("captured_at")
    packet_id_str = col("packet_id").cast("string")
    envelope_columns = {
        "topic": map_lookup("page_kind", topic_names),
        "event_id": coalesce(packet_id_str, deterministic_uuid("page", "capture_id")),
        "event_time": captured_ms,
        "ingestion_time": captured_ms,
        "usuario_id": col("identity.usuario_id"),
        "username": col("identity.username"),
        "source": map_lookup(
            "page_kind", {kind.name: kind.source for kind in PAGE_KINDS}
        ),
    }
    return pages.where(col("identity").isNotNull()).withColumns(envelope_columns)


class Producer:
    """Publishes or quarantines pages. Reprocessing the same pages is idempotent."""

    def __init__(self, spark: SparkSession, settings: ProducerSettings) -> None:
        self.spark = spark
        self.settings = settings
        self.quarantine = PageQuarantine(spark, settings.target)
        self.publisher = Publisher(spark, settings)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.settings.data_dir, name)

    def set_aside(self, captures: DataFrame, pages: DataFrame) -> None:
        """Quarantine invalid or anonymous captures; ``pages`` comes from ``attribute_pages``."""
        anonymous_pages = pages.where(isnull("identity")).select(
            "capture_id", lit(NO_IDENTITY).alias("reason")
        )
        classified = captures.join(
            broadcast_if_small(anonymous_pages), "capture_id", "left"
        ).withColumn("reason", coalesce(page_error_reason(), "reason"))
        self.quarantine.add(classified)

    def publish(
        self, captures: DataFrame, pages: DataFrame, record: Recorder | None = None
    ) -> None:
        """Publish the ``captures`` that are valid and have an identity."""
        attributed = with_attributes(repartition_if_few_splits(captures), pages)
        events = build_page_envelopes(
            attributed, self.settings.topic_names
        ).withColumns(decode_page_payloads())
        self.publisher.publish(
            events,
            MessageOrigin.PAGES,
            sequence="capture_id",
            time="captured_at",
            record=record,
        )

    def produce(self) -> DataFrame:
        """Publish or quarantine all captured pages, and return each event's envelope and key."""
        captures = self.table("page_captures")
        pages = checkpoint(
            attribute_pages(
                captures, build_identity_periods(self.table("stored_files"))
            )
        )
        steps = [
            partial(step, captures, pages) for step in (self.publish, self.set_aside)
        ]
        run_concurrently(self.spark, steps)
        return build_page_envelopes(pages, self.settings.topic_names).select(
            "capture_id",
            "run_id",
            "topic",
            self.publisher.registry.latest_id("topic").alias("schema_id"),
            "session_ordinal",
            "usuario_id",
            "username",
            "event_time",
            "packet_id",
            "event_id",
            message_key().alias("message_key"),
        )


def capture_to_topics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish raw pages as topic messages enriched with their driving session and user."""
    return Producer(
        spark, ProducerSettings(data_dir, resolve_output_dir(spark, target))
    ).produce()
