"""Topic monitoring: consumption metrics and alerts for new schema ids."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct

from kerbstone.model.keys import MESSAGE_POSITION_KEY
from kerbstone.model.schemas import POSITION_DDL
from kerbstone.operators.rows import union_by_name
from kerbstone.plans.ingest.messages import is_readable
from kerbstone.session import cached
from kerbstone.settings import ConsumerSettings
from kerbstone.sources.sinks import AppendTable
from kerbstone.streaming.consumer import TopicStream, build_table_consumer_settings
from kerbstone.streaming.upserts import UpsertTable

log = logging.getLogger(__name__)

# Maximum number of rows logged per batch; the tables still store every row.
MAX_LOGGED_ROWS = 100

COUNTER_COLUMNS = ("consumed", "bytes_consumed", "tombstones", "errors")
COUNTERS_DDL = ", ".join(
    ["topic string, partition_no int", *(f"{n} bigint" for n in COUNTER_COLUMNS)]
)
SCHEMA_FIRST_SEEN_DDL = f"schema_id bigint, {POSITION_DDL}, first_seen timestamp, subject string, schema_version int"


class ConsumptionCounters(TopicStream):
    """Counts polled messages per topic, with one state row per topic partition.

    As in ``SchemaAlerts``, each batch is decoded independently, so new schemas need no restart.
    """

    name = "consumption"

    def __init__(self, spark: SparkSession, settings: ConsumerSettings) -> None:
        super().__init__(spark, settings)
        key = ["topic", "partition_no"]
        self._partitions = UpsertTable(
            spark, f"{self.target}/consumption", COUNTERS_DDL, key
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        increments = self.consumer.decode_polls(batch).selectExpr(
            *self._partitions.key,
            "bigint(reason IS NULL) AS consumed",
            "if(reason IS NULL, octet_length(msg_value), 0L) AS bytes_consumed",
            "bigint(msg_value IS NULL) AS tombstones",
            "bigint(reason IS NOT NULL AND msg_value IS NOT NULL) AS errors",
        )
        grouped = union_by_name(
            [increments, self._partitions.read(batch_id - 1)]
        ).groupBy(*self._partitions.key)
        self._partitions.upsert(
            grouped.agg(*(F.sum(n).alias(n) for n in COUNTER_COLUMNS)), batch_id
        )
        for counters in self.read(batch_id).take(MAX_LOGGED_ROWS):
            log.info("consumed so far: %s", counters.asDict())

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Return the per-topic counters as of ``batch_id`` (default: the last committed batch)."""
        consumed, bytes_consumed, *skipped_counts = (
            F.sum(name).alias(name) for name in COUNTER_COLUMNS
        )
        partitions_seen = count_if(col("consumed") > 0).alias("partitions_seen")
        return (
            self._partitions.read(batch_id)
            .groupBy("topic")
            .agg(consumed, bytes_consumed, partitions_seen, *skipped_counts)
        )


class SchemaAlerts(TopicStream):
    """Appends one row per new schema id to ``alerts`` and its earliest message to ``sightings``.

    ``sightings`` is updated if an earlier message arrives late; an alert is never repeated.
    """

    name = "schema_alerts"

    def __init__(self, spark: SparkSession, settings: ConsumerSettings) -> None:
        super().__init__(spark, settings)
        key = ["schema_id"]
        self.sightings = UpsertTable(
            spark, f"{self.target}/schema_sightings", SCHEMA_FIRST_SEEN_DDL, key
        )
        self.alerts = AppendTable(
            spark, f"{self.target}/schema_alerts", SCHEMA_FIRST_SEEN_DDL, key
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        readable = self.consumer.decode_polls(batch).where(is_readable())
        occurrences = readable.selectExpr(
            "schema_id", "broker_ts AS first_seen", *MESSAGE_POSITION_KEY
        )
        earliest = (
            union_by_name([occurrences, self.sightings.read(batch_id - 1)])
            .groupBy("schema_id")
            .agg(F.min(struct("first_seen", *MESSAGE_POSITION_KEY)).alias("first"))
            .select(
                "schema_id",
                "first.*",
                self.consumer.registry.subject("schema_id").alias("subject"),
                self.consumer.registry.version("schema_id").alias("schema_version"),
            )
        )
        with cached(earliest) as first_occurrences:
            self.sightings.upsert(first_occurrences, batch_id)
            new_schemas = self.alerts.missing(first_occurrences)
            if sample_rows := new_schemas.take(MAX_LOGGED_ROWS):
                self.alerts.append(new_schemas)
                log.warning(
                    "new schema ids: %s", sorted(row.schema_id for row in sample_rows)
                )


def topic_consumption_metrics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain per-topic counters of consumed messages, bytes and errors while the stream runs."""
    stream = ConsumptionCounters(
        spark, build_table_consumer_settings(spark, data_dir, target)
    )
    stream.drain()
    return stream.read()


def stream_new_schema_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Alert on each schema id when it first appears, with its registry subject and version."""
    stream = SchemaAlerts(
        spark,
        build_table_consumer_settings(spark, data_dir, target, registry_dir=data_dir),
    )
    stream.drain()
    return stream.sightings.read()
