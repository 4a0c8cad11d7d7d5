"""Export bronze telemetry per driver."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from kerbstone.functions.times import timestamp_to_utc_date
from kerbstone.model.keys import MESSAGE_POSITION_KEY, USER_SESSION_KEY
from kerbstone.plans.ingest.bronze import BRONZE_DDL
from kerbstone.plans.ingest.landing import Consumer
from kerbstone.plans.ingest.published import BronzeViews
from kerbstone.session import resolve_output_dir
from kerbstone.settings import ConsumerSettings
from kerbstone.sources.sinks import AppendTable, SnapshotStore
from kerbstone.sources.tables import read_table, table_path

# The last full day before the account database was exported.
LAST_EXPORTED_DAY = date(2025, 1, 7)


def export_telemetry(bronze_df: DataFrame, target: str) -> DataFrame:
    """Write complete bronze rows partitioned by driver, and return the written data.

    Each call creates a new version under ``<target>/driver_exports``, replacing the previous one.
    """

    def open_table(path: str) -> AppendTable:
        table_args = BRONZE_DDL, MESSAGE_POSITION_KEY, ["usuario_id"]
        return AppendTable(
            bronze_df.sparkSession, path, *table_args, many_partitions=True
        )

    store = SnapshotStore(bronze_df.sparkSession, f"{target}/driver_exports")
    store.commit(telemetry=lambda path: open_table(path).append(bronze_df))
    return open_table(store.versions("telemetry")[-1]).read()


def driver_bronze_export(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    day: date = LAST_EXPORTED_DAY,
    database: str | None = None,
) -> DataFrame:
    """Register the bronze views and export the telemetry of drivers who logged in on ``day``.

    The views are created in ``database``, which defaults to 'bronze'. A trial run without a
    ``target`` defaults to a unique database, so it cannot repoint the shared views at its temporary
    directory.
    """
    database = database or ("bronze" if target else f"bronze_{uuid.uuid4().hex}")
    source = table_path(data_dir, "topic_messages")
    target = resolve_output_dir(spark, target)
    consumer = Consumer(spark, ConsumerSettings(source, target, database=database))
    consumer.load_retained()

    logins = read_table(spark, data_dir, "auth_sessions").where(
        timestamp_to_utc_date("created_at") == day
    )
    accounts = read_table(spark, data_dir, "app_users")
    drivers = accounts.join(
        logins, accounts.id == logins.user_id, "left_semi"
    ).selectExpr("id AS usuario_id", "display_name")
    exported = export_telemetry(
        BronzeViews(spark, database).of_drivers(drivers), target
    )
    return (
        exported.groupBy(
            *USER_SESSION_KEY, consumer.bronze.table_name().alias("bronze_table")
        )
        .agg(
            count("*").alias("records"),
            count_distinct("event_id").alias("events"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
        .join(drivers, "usuario_id")
        .select(
            *USER_SESSION_KEY,
            "bronze_table",
            "display_name",
            "records",
            "events",
            "first_event_time",
            "last_event_time",
        )
    )
