"""Run the producer and consumer end to end, and reconcile every captured page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    unix_millis,
    when,
    xxhash64,
)

from kerbstone.functions.times import HOUR_MS, period_start
from kerbstone.model.pages import PAGE_KINDS
from kerbstone.operators.rows import (
    require_empty,
    repartition_if_few_splits,
    union_by_name,
)
from kerbstone.plans.capture.pages import CAPTURE_COLUMNS
from kerbstone.plans.capture.producer import NO_IDENTITY, Producer, decode_page_payloads
from kerbstone.plans.ingest.bronze import BronzeStore
from kerbstone.session import checkpoint, resolve_output_dir
from kerbstone.settings import ConsumerSettings, ProducerSettings
from kerbstone.sources.topics import MessageOrigin
from kerbstone.streaming.consumer import BronzeStream

PAGE_OUTCOMES = ("invalid", "no_identity", "dead_lettered", "landed")


def reconcile_page_outcomes(producer: Producer, bronze: BronzeStore) -> DataFrame:
    """Return one row per captured page, with a count for each of ``PAGE_OUTCOMES``.

    ``altered`` is true if the payload in bronze differs from the decoded page.
    """
    captured = repartition_if_few_splits(producer.table("page_captures")).withColumns(
        decode_page_payloads()
    )
    bodies = producer.publisher.bodies
    topics = producer.settings.topic_names
    expected_payloads = [
        when(
            col("page_kind") == kind.name,
            bodies.carried_payload(topics[kind.name], kind),
        )
        for kind in PAGE_KINDS
    ]
    dead_letters = producer.publisher.pending_letters()
    stage_dfs = [
        captured.select(
            *CAPTURE_COLUMNS, xxhash64(coalesce(*expected_payloads)).alias("decoded")
        ),
        producer.quarantine.table.read().selectExpr(
            "capture_id", f"if(reason = '{NO_IDENTITY}', reason, 'invalid') AS fate"
        ),
        dead_letters.where(col("origin") == MessageOrigin.PAGES.value).selectExpr(
            "sequence AS capture_id", "'dead_lettered' AS fate"
        ),
        bronze.read()
        .where(col("partition_no") == MessageOrigin.PAGES.value)
        .selectExpr(
            "msg_offset AS capture_id",
            "'landed' AS fate",
            "xxhash64(payload) AS stored",
        ),
    ]
    return (
        union_by_name(stage_dfs)
        .groupBy("capture_id")
        .agg(
            F.max("run_id").alias("run_id"),
            F.max("captured_at").alias("captured_at"),
            (F.max("stored") != F.max("decoded")).alias("altered"),
            *(
                count_if(col("fate") == outcome).alias(outcome)
                for outcome in PAGE_OUTCOMES
            ),
        )
        .where(isnotnull("run_id"))
    )


def run_platform(
    spark: SparkSession, data_dir: str, target: str, body_format: str = "json"
) -> DataFrame:
    """Publish all pages, consume them into bronze, and count their outcomes per run and hour.

    Both the producer and the consumer resume after an interrupted run. Fails unless each page has
    exactly one outcome and each bronze payload matches its source page.
    """
    producer = Producer(
        spark, ProducerSettings(data_dir, target, body_format=body_format)
    )
    topics_location = producer.settings.topics_location
    consumer = BronzeStream(
        spark,
        ConsumerSettings(
            topics_location, target, registry_dir=data_dir, body_format=body_format
        ),
    )
    producer.produce()
    consumer.drain()

    outcomes = checkpoint(reconcile_page_outcomes(producer, consumer.consumer.bronze))
    require_empty(
        outcomes.where(f"altered OR {' + '.join(PAGE_OUTCOMES)} <> 1"),
        "lost, repeated or altered",
    )
    hour_start = period_start(unix_millis("captured_at"), HOUR_MS).alias("hour_start")
    return outcomes.groupBy("run_id", hour_start).agg(
        count("*").alias("captured"),
        *(F.sum(outcome).alias(outcome) for outcome in PAGE_OUTCOMES),
    )


def capture_to_bronze_end_to_end(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the full pipeline, from pages through topics to bronze, and reconcile each page."""
    return run_platform(spark, data_dir, resolve_output_dir(spark, target))


def capture_to_bronze_over_avro(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the full pipeline with binary Avro message bodies, and reconcile each page."""
    return run_platform(
        spark, data_dir, resolve_output_dir(spark, target), body_format="avro"
    )
