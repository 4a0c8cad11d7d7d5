"""Topic stores backed by a Kafka-compatible broker or by files. Both return ``topic_messages`` rows."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import IntEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from kerbstone.functions.times import timestamp_to_utc_date
from kerbstone.model.schemas import TABLE_DDLS
from kerbstone.operators.rows import collect_bounded
from kerbstone.sources.filesystem import FileSystem, encode_table_dir_name
from kerbstone.sources.sinks import AppendTable, create_empty_df
from kerbstone.sources.tables import stream_files

log = logging.getLogger(__name__)

KAFKA_SCHEME = "kafka://"
MAX_TOPICS = 10_000
MESSAGES_PER_BATCH = 10_000_000

# Starting position for a new consumer: 'earliest', 'latest' or a broker timestamp.
StartPosition = str | datetime


class MessageOrigin(IntEnum):
    """The source tables whose rows are published as messages."""

    PAGES = 0
    EVENTS = 1
    JOURNAL = 2


@dataclass(frozen=True)
class FileTopics:
    """Topics stored as Parquet files, with one subdirectory per published topic.

    A message's ``origin`` and ``sequence`` are used as its partition and offset, which makes
    publishing idempotent.
    """

    spark: SparkSession
    path: str

    def read(self, topics: Sequence[str] = ()) -> DataFrame:
        """Read the retained messages of the given topics (default: all)."""
        if not FileSystem(self.spark, self.path).exists(self.path):
            return create_empty_df(self.spark, TABLE_DDLS["topic_messages"])
        reader = self.spark.read.schema(TABLE_DDLS["topic_messages"])
        return _filter_by_topics(
            reader.parquet(self.path, recursiveFileLookup=True), topics
        )

    def stream(
        self,
        topics: Sequence[str] = (),
        start: StartPosition = "earliest",
        batch_limit: int | None = None,
    ) -> DataFrame:
        """Stream the given topics (default: all), with at most ``batch_limit`` files per batch."""
        if not FileSystem(self.spark, self.path).exists(self.path):
            log.warning("nothing has been published to %s yet", self.path)
        messages_df = stream_files(
            self.spark, self.path, TABLE_DDLS["topic_messages"], batch_limit
        )
        if isinstance(start, datetime):
            messages_df = messages_df.where(col("broker_ts") >= start)
        return _filter_by_topics(messages_df, topics)

    def write(self, topic: str, framed_df: DataFrame) -> None:
        """Publish framed messages to a topic."""
        topic_table = AppendTable(
            self.spark,
            f"{self.path}/{encode_table_dir_name(topic)}",
            f"{TABLE_DDLS['topic_messages']}, date date",
            key=["partition_no", "msg_offset"],
            partition_by=["date"],
        )
        columns = {
            "partition_no": col("origin"),
            "msg_offset": col("sequence"),
            "broker_ts": col("created_at"),
            "msg_key": col("message_key").cast("binary"),
            "date": timestamp_to_utc_date("created_at"),
        }
        topic_table.append_missing(framed_df.withColumns(columns))


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a broker, with at-least-once publishing. Requires the Spark Kafka connector."""

    spark: SparkSession
    brokers: str

    def read(self, topics: Sequence[str] = ()) -> DataFrame:
        """Read the retained messages of the given topics (default: all)."""
        reader = self.spark.read.format("kafka").options(**self.source_options(topics))
        return from_kafka_records(reader.load())

    def stream(
        self,
        topics: Sequence[str] = (),
        start: StartPosition = "earliest",
        batch_limit: int | None = None,
    ) -> DataFrame:
        """Stream the given topics (default: all), with at most ``batch_limit`` messages per batch."""
        options = self.source_options(topics, start, batch_limit)
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def write(self, topic: str, framed_df: DataFrame) -> None:
        """Publish framed messages to a topic, waiting for acks from all in-sync replicas."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "kafka.acks": "all",
            "kafka.request.timeout.ms": "4000",
            "kafka.delivery.timeout.ms": "5000",
            "topic": topic,
        }
        records_df = framed_df.selectExpr("message_key AS key", "msg_value AS value")
        records_df.write.format("kafka").options(**options).save()

    def source_options(
        self,
        topics: Sequence[str],
        start: StartPosition = "earliest",
        batch_limit: int | None = None,
    ) -> dict[str, str]:
        # minPartitions spreads reads across all cores, even with only a few hot Kafka partitions.
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        options |= (
            {"subscribe": ",".join(topics)}
            if topics
            else {"subscribePattern": "[^_].*"}
        )
        if isinstance(start, datetime):
            options["startingTimestamp"] = str(int(start.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = start
        options["maxOffsetsPerTrigger"] = str(batch_limit or MESSAGES_PER_BATCH)
        return options


TopicStore = FileTopics | KafkaTopics


def open_topic_store(spark: SparkSession, location: str) -> TopicStore:
    """Open a Kafka store for ``kafka://host:port[,host:port...]``, or a file store for other paths."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaTopics(spark, location.removeprefix(KAFKA_SCHEME))
    return FileTopics(spark, location)


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    return records_df.selectExpr(
        "topic",
        "partition AS partition_no",
        "offset AS msg_offset",
        "timestamp AS broker_ts",
        "key AS msg_key",
        "value AS msg_value",
    )


def collect_topic_names(df: DataFrame, column: str = "topic") -> list[str]:
    """Collect the distinct topic names (or topic-derived table names) in ``column``, sorted."""
    topic_rows = collect_bounded(df.select(column).distinct(), MAX_TOPICS, "topics")
    return sorted(row[column] for row in topic_rows)


def topic_index(known_topics: Iterable[str]) -> Column:
    """Return the 1-based index of a row's ``topic`` in ``known_topics``, or 0 if it is not listed."""
    return array_position(lit(list(known_topics)).cast("array<string>"), col("topic"))


def _filter_by_topics(messages_df: DataFrame, topics: Sequence[str]) -> DataFrame:
    return messages_df.where(col("topic").isin(*topics)) if topics else messages_df
