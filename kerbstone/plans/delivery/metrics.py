"""Compute delivery counters and publish outages from the producers' journal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    max_by,
    min_by,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from kerbstone.functions.times import SECOND_MS, floor_ms
from kerbstone.operators.timeline import Timeline, next_row, previous_non_null
from kerbstone.sources.tables import read_table

JOURNAL_ORDER = ("logged_at", "log_id")


def _count_messages(*event_kinds: str) -> Column:
    return F.sum(
        when(col("event_kind").isin(*event_kinds), col("messages")).otherwise(0)
    )


def _count_batches(event_kind: str) -> Column:
    return count_if(col("event_kind") == event_kind)


def delivery_counters() -> dict[str, Column]:
    """Return aggregate expressions by counter name, for use on deduplicated journal rows."""
    return {
        "enqueued": _count_messages("enqueue"),
        "dequeued": _count_messages("publish_ok", "retry_ok"),
        "publish_errors": _count_batches("publish_error"),
        "buffer_errors": _count_messages("buffer_error"),
        "retry_success": _count_messages("retry_ok"),
        "retry_errors": _count_batches("retry_error"),
        "backlog_size": (
            _count_messages("enqueue", "buffered")
            - _count_messages("publish_ok", "publish_error", "ack")
        ),
    }


def total_counters() -> list[Column]:
    """Return ``delivery_counters`` and the ``buffered`` message count as aliased columns."""
    counters = delivery_counters() | {"buffered": _count_messages("buffered")}
    return [counter.alias(name) for name, counter in counters.items()]


def delivery_totals(journal: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate the journal and aggregate ``total_counters`` by ``keys``."""
    deduplicated = journal.select(*keys, "log_id", "event_kind", "messages").distinct()
    return deduplicated.groupBy(*keys).agg(*total_counters())


def delivery_metrics_report(
    spark: SparkSession, data_dir: str, seconds: int = 30
) -> DataFrame:
    """Report each producer's cumulative delivery counters and backlog at the end of each period."""
    period_ms = seconds * SECOND_MS
    report_at = timestamp_millis(
        floor_ms(unix_millis("logged_at"), period_ms) + period_ms
    )
    counters = delivery_counters()
    # Rows are pre-aggregated, so the window has one row per run and period regardless of log volume.
    cumulative_window = Window.partitionBy("run_id").orderBy("report_at")
    return (
        read_table(spark, data_dir, "delivery_log")
        .select("run_id", *JOURNAL_ORDER, "event_kind", "messages")
        .distinct()
        .groupBy("run_id", report_at.alias("report_at"))
        .agg(*(counter.alias(name) for name, counter in counters.items()))
        .withColumns({name: F.sum(name).over(cumulative_window) for name in counters})
    )


def publish_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a producer could not publish to a topic."""
    attempts = (
        read_table(spark, data_dir, "delivery_log")
        .where(col("event_kind").isin("publish_ok", "publish_error"))
        .select("run_id", "topic", *JOURNAL_ORDER, "event_kind", "messages")
    )
    is_failure = col("event_kind") == "publish_error"
    sort_key = struct(*JOURNAL_ORDER)
    # All failures in an outage follow the same success, so its `log_id` is the grouping key.
    last_success_id = previous_non_null(when(~is_failure, col("log_id")))
    return (
        Timeline(["run_id", "topic"], JOURNAL_ORDER, like=attempts)
        .scan(attempts.distinct(), outage=last_success_id, after=next_row("logged_at"))
        .where(is_failure)
        .groupBy("run_id", "topic", "outage")
        .agg(
            min_by("log_id", sort_key).alias("first_log_id"),
            F.min("logged_at").alias("started_at"),
            max_by("after.logged_at", sort_key).alias("recovered_at"),
            count("*").alias("failed_batches"),
            F.sum("messages").alias("failed_messages"),
        )
        .selectExpr("first_log_id", "* EXCEPT (first_log_id, outage)")
    )
