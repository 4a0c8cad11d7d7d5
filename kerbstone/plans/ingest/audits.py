"""Audit topics for offset completeness and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    sort_array,
    when,
)

from kerbstone.functions.text import empty_to_null
from kerbstone.model.keys import MESSAGE_POSITION_KEY
from kerbstone.operators.timeline import Timeline, previous_non_null
from kerbstone.plans.ingest.messages import is_readable, read_decoded
from kerbstone.sources.registry import read_registry
from kerbstone.sources.tables import read_table


def partition_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer progress, offset gaps and duplicate reads per topic partition."""
    partition_key = ["topic", "partition_no"]
    messages = read_table(spark, data_dir, "topic_messages")
    offsets = messages.groupBy(*MESSAGE_POSITION_KEY).agg(count("*").alias("polls"))
    gap_size = coalesce(col("msg_offset") - col("offset_before") - 1, lit(0))
    coverage = (
        Timeline(partition_key, ["msg_offset"], like=messages)
        .scan(offsets, offset_before=previous_non_null("msg_offset"))
        .groupBy(*partition_key)
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count("*").alias("messages"),
            F.sum(col("polls") - 1).alias("rereads"),
            count_if(gap_size > 0).alias("gaps"),
            F.sum(gap_size).alias("missing_offsets"),
            F.max(gap_size).alias("largest_gap"),
        )
    )
    last_readable_offset = F.max(when(is_readable(), col("msg_offset"))).alias(
        "last_consumed_offset"
    )
    progress = (
        read_decoded(spark, data_dir).groupBy(*partition_key).agg(last_readable_offset)
    )
    return coverage.join(progress, partition_key)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema versions seen on each topic, with their time ranges and user counts."""
    schema_version = read_registry(spark, data_dir).version("schema_id")
    return (
        read_decoded(spark, data_dir)
        .where(is_readable())
        .select(*MESSAGE_POSITION_KEY, "broker_ts", "schema_id", "usuario_id")
        .distinct()
        .groupBy("topic", schema_version.alias("schema_version"))
        .agg(
            count("*").alias("messages"),
            sort_array(collect_set("schema_id")).alias("schema_ids"),
            count_distinct(empty_to_null("usuario_id")).alias("drivers"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
    )
