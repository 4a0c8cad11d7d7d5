"""Read and write the ``delivery_log`` table of a running producer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, timestamp_micros, xxhash64

from kerbstone.model.schemas import TABLE_DDLS
from kerbstone.operators.joins import broadcast_if_small
from kerbstone.operators.rows import union_by_name
from kerbstone.plans.delivery.metrics import total_counters
from kerbstone.plans.delivery.publisher import is_undelivered
from kerbstone.session import checkpoint
from kerbstone.sources.commits import CommitLog
from kerbstone.sources.filesystem import FileSystem, literal_path
from kerbstone.sources.sinks import COMMIT_MARKER, create_empty_df
from kerbstone.sources.small_files import create_append_writer
from kerbstone.sources.tables import table_path
from kerbstone.sources.topics import collect_topic_names

_MESSAGE_KEY = ("run_id", "topic", "message_id")


class DeliveryJournal:
    """Stores ``delivery_log`` under ``target``, so reports can use ``target`` as a data directory.

    An *entry* holds the rows of one batch or one retry. The rows depend only on persisted data, so
    rewriting an entry after a crash appends exact duplicates, which all journal readers ignore.
    Counters are collected with an ``Observation`` while an entry is written, and the entry is
    complete once the updated totals are committed.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.spark = spark
        self.path = table_path(target, "delivery_log")
        self._files = FileSystem(spark, self.path)
        self._totals = CommitLog(spark, f"{target}/delivery_totals")

    def has(self, entry_id: str) -> bool:
        return (
            self._files.exists(self._marker(entry_id))
            or self._totals.note().get("entry") == entry_id
        )

    def read(self) -> DataFrame:
        if not self._files.exists(self.path):
            return create_empty_df(self.spark, TABLE_DDLS["delivery_log"])
        reader = self.spark.read.schema(TABLE_DDLS["delivery_log"])
        return reader.parquet(literal_path(self.path), recursiveFileLookup=True)

    def totals(self) -> dict[str, int]:
        """Return cumulative counters and backlog across restarts, without scanning any entries."""
        return self._totals.note().get("totals", {})

    def record_batch(
        self, entry_id: str, messages: DataFrame, failed_keys: DataFrame
    ) -> None:
        """Log a batch of staged messages; ``failed_keys`` holds the distinct keys that failed."""
        messages = messages.withColumnRenamed("created_at", "logged_at")
        join_keys = failed_keys.columns
        failed_keys = broadcast_if_small(failed_keys)
        counts = checkpoint(
            messages.join(
                failed_keys.withColumn("is_dead", lit(True)), join_keys, "left"
            )
            .groupBy("run_id", "topic", "problem", "is_dead")
            .agg(F.max("logged_at").alias("logged_at"), count("*").alias("messages"))
        )
        sent_counts = counts.where(isnull("is_dead"))
        failed_counts = counts.where("is_dead")
        # Includes topics that were rejected in an earlier attempt of this batch.
        rejected_topics = collect_topic_names(failed_counts.where(isnull("problem")))
        dead_letters = messages.where(is_undelivered(rejected_topics)).join(
            failed_keys, join_keys, "left_semi"
        )
        self._write(
            entry_id,
            _build_batch_rows(counts, "enqueue", F.sum("messages")),
            _build_batch_rows(sent_counts, "publish_ok", F.sum("messages")),
            _build_batch_rows(failed_counts, "publish_error", F.sum("messages")),
            _build_message_rows(dead_letters, "buffered", "message_key", "payload"),
        )

    def record_acknowledged(self, acknowledgements: DataFrame) -> None:
        """Log the successful dead-letter retries since the last logged one, oldest first."""
        acked_micros = col("acked_micros")
        unlogged_micros = []
        while True:
            latest_micros = (
                acknowledgements.where(~acked_micros.isin(unlogged_micros))
                .agg(F.max(acked_micros))
                .first()[0]
            )
            if latest_micros is None or self.has(f"retried-{latest_micros}"):
                break
            unlogged_micros.append(latest_micros)
        timestamped_acks = acknowledgements.withColumn(
            "logged_at", timestamp_micros(acked_micros)
        )
        for retry_micros in reversed(unlogged_micros):
            entry_id = f"retried-{retry_micros}"
            acks = timestamped_acks.where(acked_micros == retry_micros)
            self._write(
                entry_id,
                _build_batch_rows(acks, "retry_ok"),
                _build_message_rows(acks, "ack"),
            )

    def record_failed_retry(self, dead_letters: DataFrame, retry_micros: int) -> None:
        attempted = dead_letters.withColumn(
            "logged_at", timestamp_micros(lit(retry_micros))
        )
        self._write(
            f"failed-{retry_micros}", _build_batch_rows(attempted, "retry_error")
        )

    def _write(self, entry_id: str, *dfs: DataFrame) -> None:
        rows = union_by_name(
            [create_empty_df(self.spark, TABLE_DDLS["delivery_log"]), *dfs]
        )
        log_id = xxhash64(lit(entry_id), "event_kind", *_MESSAGE_KEY)
        observation = Observation()
        rows = rows.withColumn("log_id", log_id).hint("rebalance")
        create_append_writer(rows.observe(observation, *total_counters())).parquet(
            f"{self.path}/entry={entry_id}"
        )
        with self._totals.committing() as commit:
            if "entry" in commit.note:
                self._files.mark(self._marker(commit.note["entry"]))
            previous_totals = commit.note.get("totals", {})
            totals = {
                name: previous_totals.get(name, 0) + (delta or 0)
                for name, delta in observation.get.items()
            }
            commit.note.update(entry=entry_id, totals=totals)

    def _marker(self, entry_id: str) -> str:
        return f"{self.path}/entry={entry_id}/{COMMIT_MARKER}"


def _build_batch_rows(
    messages: DataFrame, event_kind: str, count_expr: Column | None = None
) -> DataFrame:
    return messages.groupBy("run_id", "topic").agg(
        lit(event_kind).alias("event_kind"),
        F.max("logged_at").alias("logged_at"),
        (count("*") if count_expr is None else count_expr).alias("messages"),
    )


def _build_message_rows(
    messages: DataFrame, event_kind: str, *extra_columns: str
) -> DataFrame:
    event_columns = lit(event_kind).alias("event_kind"), lit(1).alias("messages")
    return messages.select(*_MESSAGE_KEY, "logged_at", *extra_columns, *event_columns)
