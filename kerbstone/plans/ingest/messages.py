"""Decode broker messages and quarantine the unreadable ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    isnull,
    json_object_keys,
    octet_length,
    size,
    when,
)

from kerbstone.functions.columns import pushdown_barrier
from kerbstone.functions.envelopes import (
    ENVELOPE_FIELDS,
    extract_envelope_fields,
    is_valid_envelope,
    extract_payload_json,
)
from kerbstone.functions.frames import (
    extract_frame_body,
    get_frame_error,
    extract_schema_id,
)
from kerbstone.functions.json_text import unwrap_document, parse_document
from kerbstone.functions.text import empty_to_null, try_decode_utf8
from kerbstone.functions.times import timestamp_to_utc_date
from kerbstone.model.keys import MESSAGE_POSITION_KEY
from kerbstone.model.schemas import ENVELOPE, TABLE_DDLS
from kerbstone.operators.rows import repartition_if_few_splits
from kerbstone.session import resolve_output_dir
from kerbstone.sources.bodies import BodyCodec, JsonBodyCodec
from kerbstone.sources.registry import read_registry
from kerbstone.sources.sinks import AppendTable
from kerbstone.sources.tables import read_table

# The order in which a topic's messages reached the broker.
ARRIVAL_ORDER = ("broker_ts", "partition_no", "msg_offset")


def decode_messages(messages: DataFrame, codec: BodyCodec | None = None) -> DataFrame:
    """Add each message's ``schema_id``, its envelope fields and its ``payload`` as JSON text.

    ``reason`` holds the decode error, or null for a readable message; malformed messages never fail
    the job. Also supports streaming DataFrames. ``codec`` decodes the bodies and defaults to JSON.
    """
    frame_error = get_frame_error("msg_value")
    body = when(frame_error.isNull(), extract_frame_body("msg_value"))
    body_json = (codec or JsonBodyCodec()).as_json(col("schema_id"), body)
    envelope = col("envelope")
    return (
        messages.withColumn(
            "schema_id", when(frame_error.isNull(), extract_schema_id("msg_value"))
        )
        .withColumn("text", pushdown_barrier(body_json))
        .withColumn("parsed", pushdown_barrier(parse_document("text", ENVELOPE_FIELDS)))
        .withColumn("envelope", unwrap_document(col("parsed")))
        .withColumns(
            {
                "reason": coalesce(
                    frame_error, when(~is_valid_envelope(envelope), "bad_body")
                ),
                **extract_envelope_fields(envelope),
                "payload": extract_payload_json("text"),
            }
        )
        .drop("text", "parsed", "envelope")
    )


def read_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode every row of ``topic_messages``, including duplicate deliveries."""
    return decode_messages(
        repartition_if_few_splits(read_table(spark, data_dir, "topic_messages"))
    )


def is_readable() -> Column:
    return isnull("reason")


def deduplicate_readable(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by broker position, decode them and keep the readable ones."""
    return decode_messages(messages.dropDuplicates(list(MESSAGE_POSITION_KEY))).where(
        is_readable()
    )


def payload_keys() -> Column:
    return array_distinct(json_object_keys("payload"))


class MessageQuarantine:
    """Stores unreadable messages with their original key and value, and the failure reason."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.table = AppendTable(
            spark,
            f"{target}/quarantine/messages",
            f"{TABLE_DDLS['topic_messages']}, reason string, schema_id bigint, date date",
            key=MESSAGE_POSITION_KEY,
            partition_by=["date"],
        )

    def add(self, decoded: DataFrame) -> None:
        """Append the unreadable messages in ``decoded`` to the quarantine table."""
        rejected = decoded.where(~is_readable()).dropDuplicates(
            list(MESSAGE_POSITION_KEY)
        )
        self.table.append_missing(
            rejected.withColumn("date", timestamp_to_utc_date("broker_ts"))
        )


def message_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine the broker messages that cannot be decoded, recording the reason."""
    quarantine = MessageQuarantine(spark, resolve_output_dir(spark, target))
    quarantine.add(read_decoded(spark, data_dir))
    value_bytes = octet_length("msg_value").alias("value_bytes")
    return quarantine.table.read().select(
        *MESSAGE_POSITION_KEY, "reason", value_bytes, "schema_id"
    )


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode broker messages into flat envelope records with their key and schema metadata."""
    registry = read_registry(spark, data_dir)
    return (
        read_decoded(spark, data_dir)
        .where(is_readable())
        .select(
            *MESSAGE_POSITION_KEY,
            empty_to_null(try_decode_utf8("msg_key")).alias("message_key"),
            "schema_id",
            registry.subject("schema_id").alias("subject"),
            registry.version("schema_id").alias("schema_version"),
            *ENVELOPE,
            size(payload_keys()).alias("payload_fields"),
        )
        .distinct()
    )
