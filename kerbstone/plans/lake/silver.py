"""Full batch build of the silver layer from decoded deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, timestamp_millis, when

from kerbstone.functions.envelopes import NO_PAYLOAD, payload_kind
from kerbstone.functions.times import ms_to_utc_date
from kerbstone.model.keys import EVENT_KEY
from kerbstone.model.pages import PAGE_KINDS
from kerbstone.operators.rows import first_per_key, union_by_name
from kerbstone.plans.ingest.windows import with_fallback_ids
from kerbstone.session import checkpoint, resolve_output_dir
from kerbstone.sources.sinks import SnapshotStore
from kerbstone.sources.small_files import create_append_writer
from kerbstone.sources.tables import read_table

# Each date partition is written in chunks of this many consecutive record ids.
DELIVERIES_PER_CHUNK = 2**19


def get_first_deliveries(events: DataFrame) -> DataFrame:
    """Return each event's first delivery without its payload, with ``payload_kind`` and ``copies``.

    Packet numbers repeat across sessions, so events without a session are also keyed by their
    event time.
    """
    headers = events.withColumns(
        {
            "payload_kind": payload_kind(),
            "apart": when(col("session_id") == "", col("event_time")),
        }
    ).drop(*(kind.column for kind in PAGE_KINDS))
    first_deliveries = first_per_key(
        headers, [*EVENT_KEY, "apart"], ["record_id"], copies=count("*")
    )
    return _to_storage_format(first_deliveries).drop("apart")


def build_silver_tables(
    events: DataFrame, first_deliveries: DataFrame
) -> dict[str, DataFrame]:
    """Build a flat table per payload kind, plus ``without_payload``, partitioned for daily writes.

    Each table reads only its own payload column, and payloads are excluded from the deduplication
    sort. They are shuffled once, into the chunks that become output files, where they are matched
    to the record ids of the first deliveries.
    """
    deliveries = _to_storage_format(events.withColumn("payload_kind", payload_kind()))
    header_columns = first_deliveries.drop("copies").columns
    delivery_window = Window.partitionBy("event_date", "lot", "record_id")
    without_payload = first_deliveries.where(col("payload_kind") == NO_PAYLOAD)
    tables = {"without_payload": without_payload.hint("rebalance", "event_date")}
    for kind in PAGE_KINDS:
        is_of_kind = col("payload_kind") == kind.column
        payloads = deliveries.where(is_of_kind).select(*header_columns, kind.column)
        first_delivery_ids = first_deliveries.where(is_of_kind).select(
            "event_date", "record_id", "copies"
        )
        tables[kind.column] = (
            union_by_name([payloads, first_delivery_ids])
            .withColumn("lot", expr(f"record_id div {DELIVERIES_PER_CHUNK}"))
            .repartition("event_date", "lot")
            .withColumn("copies", F.max("copies").over(delivery_window))
            .where(is_of_kind & isnotnull("copies"))
            .select(*first_deliveries.columns, f"{kind.column}.*")
        )
    return tables


def _to_storage_format(deliveries: DataFrame) -> DataFrame:
    time_columns = {
        "event_ts": timestamp_millis("event_time"),
        "event_date": ms_to_utc_date("event_time"),
    }
    return with_fallback_ids(deliveries).withColumns(time_columns)


def build_silver(events: DataFrame, target: str) -> tuple[SnapshotStore, DataFrame]:
    """Write the silver tables and return their store and the first delivery of each event."""
    first_deliveries = checkpoint(get_first_deliveries(events))
    silver = SnapshotStore(events.sparkSession, f"{target}/silver")
    tables = build_silver_tables(events, first_deliveries).items()
    writers = {
        name: create_append_writer(df).partitionBy("event_date").parquet
        for name, df in tables
    }
    silver.commit(**writers)
    return silver, first_deliveries


def silver_dedup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the silver tables with one flat, typed row per event, and return those events."""
    events = read_table(spark, data_dir, "telemetry_events")
    _, first_deliveries = build_silver(events, resolve_output_dir(spark, target))
    return first_deliveries.select(
        "record_id", *EVENT_KEY, "event_ts", "payload_kind", "copies"
    )
