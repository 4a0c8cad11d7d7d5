"""Round-trip validation of events in the Avro wire format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, octet_length, sha2, xxhash64

from kerbstone.functions.columns import first_matching_rule
from kerbstone.functions.frames import (
    encode_frame,
    extract_frame_body,
    extract_schema_id,
)
from kerbstone.operators.rows import require_empty, union_by_name
from kerbstone.session import resolve_output_dir
from kerbstone.sources.bodies import AvroBodyCodec, decode_avro_body
from kerbstone.sources.registry import SchemaRegistry, read_registry
from kerbstone.sources.sinks import SnapshotStore
from kerbstone.sources.tables import read_table
from kerbstone.sources.topics import collect_topic_names


def encode_events(events: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Encode each event as framed Avro, with an ``outcome`` and a ``fingerprint`` of its data."""
    codec = AvroBodyCodec(registry)
    outcome = first_matching_rule(
        {
            "no_schema": ~col("topic").isin(*codec.by_topic),
            "incomplete": isnull("body"),
        },
        otherwise="encoded",
    )
    msg_value = encode_frame(registry.latest_id("topic"), "body").alias("msg_value")
    return codec.encode(events).select(
        "record_id", "topic", outcome.alias("outcome"), msg_value, "fingerprint"
    )


def find_round_trip_mismatches(
    messages: DataFrame, registry: SchemaRegistry
) -> DataFrame:
    """Return ``encode_events`` rows whose fingerprint differs when decoded by their schema ID."""
    encoded = messages.where(col("outcome") == "encoded")
    schema_id = extract_schema_id("msg_value")
    body = extract_frame_body("msg_value")
    mismatches = [encoded.limit(0)]
    for topic in collect_topic_names(encoded):
        decoded_hash = xxhash64(
            decode_avro_body(registry.by_topic[topic], schema_id, body)
        )
        mismatches.append(
            encoded.where(
                (col("topic") == topic) & (decoded_hash != col("fingerprint"))
            )
        )
    return union_by_name(mismatches)


def avro_wire_round_trip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write events as framed Avro using their topic's latest schema, and read them back.

    Fails if any written message does not decode to the data that was encoded.
    """
    registry = read_registry(spark, data_dir)
    encoded = encode_events(read_table(spark, data_dir, "telemetry_events"), registry)
    written = SnapshotStore(spark, f"{resolve_output_dir(spark, target)}/wire").replace(
        "messages", encoded
    )
    require_empty(
        find_round_trip_mismatches(written, registry).select("record_id"),
        "changed on the wire",
    )
    body = extract_frame_body("msg_value")
    return written.select(
        "record_id",
        "outcome",
        octet_length(body).alias("body_bytes"),
        sha2(body, 256).alias("body_sha256"),
    )
